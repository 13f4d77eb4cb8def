"""Operational behaviour of the jobs: schema checks, load rejection, reruns and stream restarts."""

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import ingest, quality, retail
from shelfcast.sources.tables import SALES_SCHEMA, read_feed, read_table
from tests.compare import assert_same, diff
from shelfcast.plans import sql as job_sql


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_missing_column_is_named(spark, sf0001):
    folder = _fresh("shelfcast-missing-")
    spark.read.parquet(os.path.join(sf0001, "sales_train.parquet")).drop("sales") \
        .write.parquet(os.path.join(folder, "sales_train.parquet"))
    with pytest.raises(ValueError, match="'sales'"):
        read_table(spark, os.path.join(folder, "sales_train.parquet"), SALES_SCHEMA)


def test_declared_types(spark, sf0001):
    report = ingest.load_retail_tables(spark, sf0001)
    assert [f.dataType.simpleString() for f in report.schema.fields] == ["string", "bigint", "bigint"]


def test_quality_limits_reject_load(spark, sf0001):
    with pytest.raises(quality.LoadRejected, match="negative_sales"):
        quality.sales_quality_report(spark, sf0001, limits={"negative_sales": 0.0})
    quality.sales_quality_report(spark, sf0001, limits={"negative_sales": 1.0})


def test_quarantine_tables(spark, sf0001):
    out = _fresh("shelfcast-quarantine-")
    tagged = quality.quarantine_bad_sales(spark, sf0001, output=out)
    clean, rejected = quality.clean_and_quarantine_tables(spark, out)
    assert clean.count() + rejected.count() == tagged.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert clean.columns == list(SALES_SCHEMA.names)


def test_store_partitions_rerun(spark, sf0001):
    out = _fresh("shelfcast-by-store-")
    retail.monthly_features_by_store(spark, sf0001, output=out)
    again = retail.monthly_features_by_store(spark, sf0001, output=out)
    assert_same(again, sf0001, job_sql.statement("monthly_features_by_store"))
    assert all(p.startswith("store_id=") or p.startswith("_") for p in os.listdir(out))


def _stage_feed(spark, directory, feed_dir, parts=4):
    # The feed is split into several files here so that it arrives over several micro-batches.
    events = read_feed(spark, directory).withColumn("_u", F.unix_micros("ingest_ts"))
    cuts = events.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_u") > lo
        if hi is not None:
            cond &= F.col("_u") <= hi
        events.where(cond).drop("_u").coalesce(1).write.mode("append").parquet(feed_dir)
        time.sleep(1.1)


def _run_stopped_then_resumed(start, **kw):
    q = start(max_files_per_trigger=1, available_now=False, processing_time="1 second", **kw)
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 1
                                      or q.status["isTriggerActive"]):
        time.sleep(0.2)
    q.stop()
    start(max_files_per_trigger=1, **kw)
    # A second restart with no new input must leave the table as it is.
    start(**kw)
