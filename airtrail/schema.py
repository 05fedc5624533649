"""Schemas, field layout and fixed constants of the reading data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve positional fields of a reading line, in line order.
READING_FIELDS = (
    "year", "month", "day", "hour", "minute", "region",
    "param_id", "param_name", "site", "cams", "value", "flag",
)
N_FIELDS = len(READING_FIELDS)

# Column family of each field in the key-value cell store.
FAMILY_OF = {
    "year": "date", "month": "date", "day": "date", "hour": "date", "minute": "date",
    "region": "location", "site": "location",
    "cams": "data", "param_id": "data", "param_name": "data", "value": "data", "flag": "data",
}

# Order of the columns of a wide store reading (export of the cell store).
WIDE_FIELDS = (
    "year", "month", "day", "hour", "minute", "region", "site",
    "cams", "param_id", "param_name", "value", "flag",
)

# The 34 core ozone sites of the hourly job, as text: "08" does not match "8".
CORE_SITES = (
    "1", "8", "18", "22", "26", "35", "48", "51", "53", "81", "108", "110",
    "139", "146", "150", "154", "169", "181", "235", "240", "404", "405",
    "406", "407", "409", "410", "411", "671", "673", "695", "697", "698",
    "699", "1001",
)

# Parameter names are exported with their quote characters; an unflagged
# reading carries a flag of exactly two double-quote characters.
OZONE = '"o3"'
CARBON_MONOXIDE = '"co"'
UNFLAGGED = '""'
HEADER_FIRST_FIELD = "year"

# Parameter ids of the main pollutants, as written in readings.
POLLUTANT_IDS = {"o3": "1", "co": "2", "no2": "3", "so2": "4", "pm25": "5"}

# Mean earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

CELLS_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Rows of the stored readings table.  Batch ids are text: `01` and `1` are two batches.
STORED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    *[T.StructField(name, T.StringType()) for name in READING_FIELDS],
    T.StructField("salt", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])

IMPORT_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("lines_loaded", T.LongType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("hour_ts", T.TimestampNTZType()),
    T.StructField("mean", T.DoubleType()),
])
