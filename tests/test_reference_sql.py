"""Every query with a DuckDB formulation returns the same rows as it."""

from __future__ import annotations

import pytest

from airtrail.plans import queries as Q
from airtrail.plans.reference_sql import ORACLES
from tests.frames import diff, duck, duck_rows, spark_rows


# Indexes and lags often end in exactly half of the sixth decimal.
DIGITS = {"daily_air_quality_index": 9, "store_import_lag": 9}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    data_dir = str(data_root / folder)
    got = getattr(Q, name)(spark, data_dir)
    digits = DIGITS.get(name, 6)
    want = duck_rows(duck(data_dir), ORACLES[name], got.columns, digits)
    have = spark_rows(got, digits)
    assert have == want, diff(have, want)


def test_import_matches_split_lines_and_keys(spark, sf001):
    from pyspark.sql import functions as F

    from airtrail.plans.reference_sql import READ_READINGS_SQL
    got = Q.import_reading_files(spark, sf001, "b7")
    fields = [c for c in got.columns if c not in ("batch_id", "salt", "row_key")]
    want = duck_rows(duck(sf001), READ_READINGS_SQL, fields)
    assert spark_rows(got.select(*fields)) == want
    key = F.concat(F.col("salt"), F.concat_ws("", "year", F.lit("/"), "month", F.lit("/"), "day",
                                              F.lit("-"), "hour", F.lit(":"), "minute", F.lit("-"),
                                              "region", F.lit("-"), "param_id", F.lit("-"), "site",
                                              F.lit("-"), "cams"))
    bad = got.where((F.col("row_key") != key) | (F.length("salt") < 4)
                    | ~F.col("salt").cast("int").between(1, 10000) | (F.col("batch_id") != "b7"))
    assert bad.count() == 0


def test_bulk_load_cells_law(spark, sf001):
    from pyspark.sql import functions as F
    cells = Q.bulk_load_cells(spark, sf001, 77)
    readings = Q.import_reading_files(spark, sf001)
    assert cells.count() == 12 * readings.count()
    assert cells.where(F.col("value").isNull() | (F.col("version") != 77)).count() == 0
    per_key = cells.groupBy("row_key", "family", "qualifier").count()
    dup_lines = readings.groupBy("row_key").count().where("count > 1").count()
    assert per_key.where("count > 1").select("row_key").distinct().count() == dup_lines
