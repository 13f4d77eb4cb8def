"""The command-line runner lists the jobs and runs one to a Parquet folder."""

import os
import subprocess
import sys

from shelfcast.catalog import JOBS
from shelfcast.sources.tables import load_tables
from shelfcast.sources.text import write_csv
from tests.compare import diff, rows_of

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_every_job():
    out = subprocess.run([sys.executable, "-m", "shelfcast", "list"], cwd=ROOT, capture_output=True,
                         text=True, timeout=120, check=True).stdout.split()
    assert out == sorted(JOBS)


def test_run_writes_parquet(spark, sf0001, tmp_path):
    target = str(tmp_path / "rollup")
    subprocess.run([sys.executable, "-m", "shelfcast", "monthly_rollup", sf0001, target], cwd=ROOT,
                   capture_output=True, text=True, timeout=600, check=True,
                   env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"})
    assert spark.read.parquet(target).count() == JOBS["monthly_rollup"](spark, sf0001).count()


def _run(args, **env):
    subprocess.run([sys.executable, "-m", "shelfcast", *args], cwd=ROOT, capture_output=True, text=True, timeout=600,
                   check=True, env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell", **env})


def test_monthly_job_from_csv_for_another_store_in_a_plain_session(spark, sf0001, tmp_path):
    for df, name in zip(load_tables(spark, sf0001), ("calendar_days", "sales_train", "sell_prices")):
        write_csv(df, str(tmp_path / f"{name}.csv"))
    store = load_tables(spark, sf0001)[1].where("store_id rlike '^(CA|TX)_[0-9]+$'").agg({"store_id": "min"}).first()[0]
    (tmp_path / "conf").mkdir()
    _run(["store_monthly_features", str(tmp_path), str(tmp_path / "out"), "--store", store, "--format", "csv"],
         SPARK_CONF_DIR=str(tmp_path / "conf"))
    expected = JOBS["store_monthly_pipeline"](spark, sf0001, store=store)
    missing, extra = diff(rows_of(expected), rows_of(spark.read.parquet(str(tmp_path / "out"))))
    assert expected.count() and not missing and not extra
