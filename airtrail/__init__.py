"""airtrail: air-quality sensor time series on Apache Spark.

The package loads comma-separated analyzer readings into sorted Parquet
tables, reshapes them between wide readings and versioned key-value cells,
filters them by pollutant, site and quality flag, and computes hourly means,
forward rolling averages with explicit incompleteness, daily and yearly
compliance figures and data-quality audits.  Every job is a DataFrame plan of
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and aggregates partially before each shuffle.
"""

__all__ = ["schema", "functions", "operators", "sources", "plans", "streaming"]
