"""Refreshing one warehouse several times from staged history and stored responses."""

import os

from pyspark.sql import functions as F

from seriesvault.plans.history import history_fact
from seriesvault.plans.responses import extract_rows, latest_complete_runs, refresh_warehouse, run_dataset
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from seriesvault.sources.tables import Inputs
from tests.conftest import TABLES


def _content(wh):
    return sorted(map(str, wh.read("fact").collect())), sorted(map(str, wh.read("archive").collect()))


def test_repeated_refresh_changes_nothing_and_late_runs_keep_newer_values(spark, data_dir, tmp_path):
    # The same inputs, but the first complete run with responses still counts as running.
    runs = spark.read.parquet(f"{data_dir}/load_runs.parquet")
    answered = spark.read.parquet(f"{data_dir}/responses.parquet").select("run_id").distinct()
    late = (runs.where("status = 'complete'").join(answered, "run_id", "left_semi")
            .orderBy("started_at", "run_id").first().run_id)
    for t in TABLES:
        if t != "load_runs":
            os.symlink(f"{data_dir}/{t}.parquet", tmp_path / f"{t}.parquet")
    status = F.when(F.col("run_id") == late, "running").otherwise(F.col("status"))
    runs.withColumn("status", status).write.parquet(str(tmp_path / "load_runs.parquet"))

    wh = Warehouse(spark, new_work_dir(spark, "test-refresh"))
    refresh_warehouse(wh, str(tmp_path))
    ids = {(r.series, r.date): r.fact_id for r in wh.read("fact").collect()}
    refresh_warehouse(wh, data_dir)
    once = _content(wh)
    assert ids.items() <= {(r.series, r.date): r.fact_id for r in wh.read("fact").collect()}.items()
    refresh_warehouse(wh, data_dir)
    assert _content(wh) == once

    whole = Warehouse(spark, new_work_dir(spark, "test-refresh"))
    refresh_warehouse(whole, data_dir)
    values = ["series", "date", "data"]
    assert sorted(wh.read("fact").select(values).collect(), key=str) == sorted(
        whole.read("fact").select(values).collect(), key=str)
    revisions = ["series", "date", "archivedate"]
    assert wh.read("archive").select(revisions).distinct().count() == len(once[1])
    assert whole.read("archive").select(revisions).exceptAll(wh.read("archive").select(revisions)).count() == 0


def test_ids_stay_when_an_early_run_brings_new_cells(spark, data_dir, tmp_path):
    # The dataset's newest answers now belong to the very first run, so its new cells come before all others.
    runs = spark.read.parquet(f"{data_dir}/load_runs.parquet")
    last = latest_complete_runs(Inputs(spark, data_dir), "WH").first().run_id
    for t in TABLES:
        if t not in ("load_runs", "observations"):
            os.symlink(f"{data_dir}/{t}.parquet", tmp_path / f"{t}.parquet")
    new = extract_rows(Inputs(spark, data_dir), "WH", (2025, 2026)).agg(F.min("series")).first()[0]
    spark.read.parquet(f"{data_dir}/observations.parquet").where(F.col("series") != new).write.parquet(str(tmp_path / "observations.parquet"))
    early = F.when(F.col("run_id") == last, F.lit("2001-01-01").cast("timestamp")).otherwise(F.col("started_at"))
    runs.withColumn("started_at", early).write.parquet(str(tmp_path / "load_runs.parquet"))
    ids = lambda df: {(r.series, r.date): r.fact_id for r in df.select("series", "date", "fact_id").collect()}
    before, after = ids(history_fact(spark, str(tmp_path))), ids(run_dataset(spark, str(tmp_path), "WH"))
    assert len(after) > len(before) and before.items() <= after.items()
    assert min(v for k, v in after.items() if k not in before) > max(before.values())
