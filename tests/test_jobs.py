"""Jobs that write files: imports, reports, cell loads, resumes, merges, streams.

Every line and log row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtrail.plans import hourly as H
from airtrail.plans import imports as I
from airtrail.plans import jobs as J
from airtrail.schema import IMPORT_LOG_SCHEMA, LINES_SCHEMA
from airtrail.sources.lines import read_text_lines, split_readings
from airtrail.sources.text_io import read_hourly


def _dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _lines(spark, n_hours=12, files=("landing/a.csv", "landing/b.csv"), extra=()):
    rows = []
    for f_i, f in enumerate(files):
        for h in range(n_hours):
            day, hour = 3 + h // 24, h % 24
            rows.append((f, len(rows) + 1,
                         f'2011,2,{day},{hour},{f_i * 5},12,1,"o3",8,17,{10 + h + f_i},""',
                         dt.datetime(2011, 2, 6, 1)))
    for t in extra:
        rows.append((files[0], len(rows) + 1, t, dt.datetime(2011, 2, 6, 1)))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _sorted_within_files(folder: str, keys: list[str]) -> bool:
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                t = pq.read_table(os.path.join(root, name), columns=keys).to_pylist()
                vals = [tuple(r[k] for k in keys) for r in t]
                if vals != sorted(vals):
                    return False
    return True


def test_import_batches_replace_and_sort(spark):
    base = _dir()
    src, table, quarantine = f"{base}/lines", f"{base}/readings", f"{base}/quarantine"
    _lines(spark, extra=("", "short,line")).write.parquet(src)
    I.import_reading_files(spark, src, table, "b1", 3, quarantine)
    I.import_reading_files(spark, src, table, "b2", 3, quarantine)
    I.import_reading_files(spark, src, table, "b1", 2, quarantine)
    stored = spark.read.parquet(table)
    assert stored.where("batch_id = 'b1'").count() == 24
    assert stored.where("batch_id = 'b2'").count() == 24
    assert len([n for n in os.listdir(f"{table}/batch_id=b1") if n.endswith(".parquet")]) == 2
    assert _sorted_within_files(table, ["row_key"])
    assert spark.read.parquet(quarantine).where("batch_id = 'b1'").count() == 2
    salts = stored.select(F.length("salt").alias("n"), F.col("salt").cast("int").alias("s")).collect()
    assert all(r.n >= 4 and 1 <= r.s <= 10000 for r in salts)


def test_report_job_keeps_hourly_and_reruns_rolling_stage(spark):
    base = _dir()
    readings = split_readings(_lines(spark))
    cells = I.cells_of_lines(_lines(spark), 1000)
    cells.write.parquet(f"{base}/store")
    J.rolling_report_job(spark, f"{base}/store", f"{base}/hourly", f"{base}/report")
    hourly = read_hourly(spark, f"{base}/hourly")
    assert sorted(hourly.collect()) == sorted(H.hourly_report(readings).collect())
    text = [r.value for r in spark.read.text(f"{base}/report").collect()]
    assert text[0].startswith("8\t2011/2/2-15:00:00\t")
    assert text[-1] == "8\t2011/2/3-10:00:00\tNA"
    numeric = [t for t in text if not t.endswith("NA")]
    assert len(numeric) == 12 - 8
    J.rolling_stage(spark, f"{base}/hourly", f"{base}/report2")
    assert [r.value for r in spark.read.text(f"{base}/report2").collect()] == text


def test_bulk_load_appends_sorted_cells(spark):
    base = _dir()
    _lines(spark, extra=("bad",)).write.parquet(f"{base}/lines")
    I.bulk_load_cells(spark, f"{base}/lines", f"{base}/store", 1, 2)
    I.bulk_load_cells(spark, f"{base}/lines", f"{base}/store", 2, 2)
    store = spark.read.parquet(f"{base}/store")
    assert store.count() == 2 * 12 * 24
    assert store.where(F.col("value").isNull()).count() == 0
    assert _sorted_within_files(f"{base}/store", ["row_key", "family", "qualifier"])


def test_resume_imports_only_unfinished_files(spark):
    base = _dir()
    _lines(spark, files=("f1", "f2", "f3")).write.parquet(f"{base}/lines")
    log = [(1, "b0", "f1", dt.datetime(2011, 2, 6, 2), dt.datetime(2011, 2, 6, 3), "done", 12),
           (2, "b0", "f2", dt.datetime(2011, 2, 6, 2), None, "failed", None),
           (3, "b0", "gone", dt.datetime(2011, 2, 6, 2), dt.datetime(2011, 2, 6, 3), "done", 5)]
    spark.createDataFrame(log, IMPORT_LOG_SCHEMA).write.parquet(f"{base}/log")
    for _ in range(2):
        J.resume_import(spark, f"{base}/lines", f"{base}/log", f"{base}/readings", f"{base}/runs",
                        "b1", 2)
    stored = spark.read.parquet(f"{base}/readings")
    assert sorted(r.source_file for r in stored.select("source_file").distinct().collect()) == ["f2", "f3"]
    runs = spark.read.parquet(f"{base}/runs").collect()
    assert sorted((r.source_file, r.status, r.lines_loaded) for r in runs) == [
        ("f2", "done", 12), ("f3", "done", 12)]
    assert min(r.run_id for r in runs) == 4
    assert all(r.started_at <= r.finished_at for r in runs)


def test_later_resumes_skip_what_earlier_ones_imported(spark):
    base = _dir()
    _lines(spark, files=("f1", "f2")).write.parquet(f"{base}/lines")
    spark.createDataFrame([], IMPORT_LOG_SCHEMA).write.parquet(f"{base}/log")
    for batch_id in ("b1", "b2"):
        J.resume_import(spark, f"{base}/lines", f"{base}/log", f"{base}/readings", f"{base}/runs", batch_id, 2)
    stored = J.stored_readings(spark, f"{base}/readings").groupBy("batch_id").count().collect()
    assert [tuple(r) for r in stored] == [("b1", 24)]


def test_upsert_merges_into_the_table(spark):
    base = _dir()
    old = _lines(spark, files=("old",))
    march = old.withColumn("line", F.regexp_replace("line", "^2011,2,", "2011,3,"))
    old.union(march).write.parquet(f"{base}/l1")
    later = old.where("line_no <= 3").withColumn("source_file", F.lit("v2")).withColumn(
        "landed_at", F.lit(dt.datetime(2011, 3, 1))).withColumn("line", F.regexp_replace("line", r",[0-9]+,\"\"$", ",99,\"\""))
    later.write.parquet(f"{base}/l2")
    I.upsert_readings(spark, f"{base}/l1", f"{base}/t", 2)
    untouched = sorted(os.listdir(f"{base}/t/month=2011-03"))
    for source in ("l2", "l2", "l1"):
        I.upsert_readings(spark, f"{base}/{source}", f"{base}/t", 2)
        if source == "l2":
            assert sorted(os.listdir(f"{base}/t/month=2011-03")) == untouched
        table = spark.read.parquet(f"{base}/t")
        assert table.count() == 24 and table.where("value = '99'").count() == 3
    assert _sorted_within_files(f"{base}/t", ["site", "cams", "param_id", "reading_ts"])


def test_upsert_merge_is_idempotent_and_latest_wins(spark):
    first = _lines(spark, files=("old",))
    later = first.withColumn("source_file", F.lit("v2")).withColumn(
        "landed_at", F.lit(dt.datetime(2011, 3, 1))).withColumn(
        "line", F.regexp_replace("line", r",[0-9]+,\"\"$", ",99,\"\""))
    current = I.current_readings(first)
    merged = I.merge_current(current, later)
    again = I.merge_current(merged, later)
    assert sorted(merged.collect()) == sorted(again.collect())
    assert {r.value for r in merged.collect()} == {"99"}
    assert merged.count() == 12


def test_text_lines_have_exact_numbers(spark):
    base = _dir()
    os.makedirs(f"{base}/landing")
    lines = [f"line {i}" for i in range(5000)]
    with open(f"{base}/landing/a.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, f"{base}/landing").select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, t) for i, t in enumerate(lines)]


def test_command_line_jobs(spark):
    from airtrail.__main__ import main
    base = _dir()
    I.cells_of_lines(_lines(spark), 1000).write.parquet(f"{base}/store")
    main(["export-wide", f"{base}/store", f"{base}/wide", "2"])
    wide = spark.read.parquet(f"{base}/wide")
    assert wide.count() == 24 and _sorted_within_files(f"{base}/wide", ["row_key"])
    main(["hourly", f"{base}/store", f"{base}/hourly"])
    main(["rolling", f"{base}/hourly", f"{base}/report"])
    J.rolling_report_job(spark, f"{base}/store", f"{base}/hourly2", f"{base}/report2")
    assert ([r.value for r in spark.read.text(f"{base}/report").collect()]
            == [r.value for r in spark.read.text(f"{base}/report2").collect()])


def test_refresh_equals_full_recompute(spark):
    base = _dir()
    first = _lines(spark, n_hours=30, files=("f1",))
    second = _lines(spark, n_hours=30, files=("f2", "f3")).withColumn(
        "line", F.regexp_replace("line", "^2011,2,3,", "2011,2,4,"))
    first.write.parquet(f"{base}/l1")
    second.write.parquet(f"{base}/l2")
    I.import_reading_files(spark, f"{base}/l1", f"{base}/t", "b1", 2)
    J.keep_report_state(spark, f"{base}/t", f"{base}/h1", f"{base}/r1")
    I.import_reading_files(spark, f"{base}/l2", f"{base}/t", "b2", 2)
    J.refresh_outputs(spark, f"{base}/t", "b2", f"{base}/h1", f"{base}/r1", f"{base}/h2",
                      f"{base}/r2", f"{base}/r2text")
    full = H.rolling_from_hourly(H.hourly_report(J.stored_readings(spark, f"{base}/t")))
    got = {(r.site, r.label_ts): (r.n_hours, r.mean) for r in spark.read.parquet(f"{base}/r2").collect()}
    want = {(r.site, r.label_ts): (r.n_hours, r.mean) for r in full.collect()}
    assert got.keys() == want.keys()
    for k, (n, m) in want.items():
        assert got[k][0] == n and (got[k][1] is None) == (m is None)
        if m is not None:
            assert abs(got[k][1] - m) < 1e-9
    assert spark.read.text(f"{base}/r2text").count() == len(want)


def test_read_readings_from_text(spark):
    from pyspark.errors import PySparkException

    from airtrail.sources.lines import read_readings
    base = _dir()
    os.makedirs(f"{base}/landing")
    text = ['2011,2,3,9,0,12,1,"o3",8,8,10.0,""\r', 'year,month,day,hour,minute,region,param_id,'
            'param_name,site,cams,value,flag', '2011,2,3,9,5,12,1,"o3",8,8,,"",note, with comma', "",
            "2011,2,3"]
    with open(f"{base}/landing/a.csv", "w", newline="") as fh:
        fh.write("\n".join(text) + "\n")
    got = sorted(read_readings(spark, f"{base}/landing").collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in got] == [1, 2, 3]
    assert got[0].flag == '""\r' and got[1].year == "year" and got[2].value == ""
    with pytest.raises(PySparkException):
        read_readings(spark, f"{base}/landing", strict=True).collect()


def test_stored_readings_hides_superseded_batches(spark):
    base = _dir()
    _lines(spark, files=("f1", "f2")).write.parquet(f"{base}/l12")
    _lines(spark, files=("f2",)).write.parquet(f"{base}/l2")
    I.import_reading_files(spark, f"{base}/l12", f"{base}/t", "b1", 2)
    assert J.stored_readings(spark, f"{base}/t").count() == 24
    I.import_reading_files(spark, f"{base}/l2", f"{base}/t", "b2", 2)
    got = J.stored_readings(spark, f"{base}/t")
    assert sorted((r.source_file, r.batch_id, r["count"]) for r in
                  got.groupBy("source_file", "batch_id").count().collect()) == [
        ("f1", "b1", 12), ("f2", "b2", 12)]


def test_lines_report_job_writes_batch_hourly_and_report(spark):
    base = _dir()
    _lines(spark, extra=("", "2011,2")).write.parquet(f"{base}/lines")
    J.lines_report_job(spark, f"{base}/lines", f"{base}/t", "b9", 2, f"{base}/hourly",
                       f"{base}/report", f"{base}/q")
    assert spark.read.parquet(f"{base}/t").where("batch_id = 'b9'").count() == 24
    assert spark.read.parquet(f"{base}/q").count() == 2
    readings = split_readings(_lines(spark))
    assert sorted(read_hourly(spark, f"{base}/hourly").collect()) == sorted(
        H.hourly_report(readings).collect())
    J.rolling_stage(spark, f"{base}/hourly", f"{base}/report2")
    assert _sorted_text(spark, f"{base}/report") == _sorted_text(spark, f"{base}/report2")


def _sorted_text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]
