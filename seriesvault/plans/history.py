"""Jobs over the staged history: fact, archive, calendar and vintages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.functions.columns import nan_to_null
from seriesvault.operators.revisions import collapse_staging as collapse
from seriesvault.operators.revisions import revision_log as log_of
from seriesvault.operators.revisions import is_value_revision
from seriesvault.operators.runs import complete_runs, earliness, runs_with_rows, with_runs
from seriesvault.plans.model import HistoryModel
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from seriesvault.sources.tables import Inputs


def history_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact implied by every complete staged run (computed, not written)."""
    return HistoryModel(Inputs(spark, root)).fact


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Fold every complete staged run into a new warehouse and return its fact."""
    return build_history(spark, root, "history").read("fact")


def build_history(spark: SparkSession, root: str, label: str, inputs: Inputs | None = None) -> Warehouse:
    """A new warehouse with every complete staged run folded into it.

    The warehouse run writes, in order: dimensions, the archive of revised
    values, the extended calendar, and the fact last, which commits the run.
    The fact is laid out by series for key lookups.
    """
    model = HistoryModel(inputs or Inputs(spark, root)).materialise()
    wh = Warehouse(spark, new_work_dir(spark, label))
    run = wh.next_run()
    try:
        for name, df in model.code_dims.tables().items():
            wh.write(name, df, run)
        wh.write("archive", model.archive, run)
        wh.write("dim_date", model.dim_date, run)
        wh.commit_fact(model.applied_fact, run)
    finally:
        model.release()
    return wh


def revision_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each old value a later complete run revised, with the cell's keys."""
    return HistoryModel(Inputs(spark, root)).archive


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows for the months complete runs staged, numbered run by run."""
    return HistoryModel(Inputs(spark, root)).dim_date


def collapse_staging(spark: SparkSession, root: str) -> DataFrame:
    """All complete staged runs as one staging, one value per cell, last one winning."""
    rows = HistoryModel(Inputs(spark, root)).rows
    return collapse(rows, ["started_at", "run_id", "batch_id", "line_no", "earliness"])


def vintage_values(spark: SparkSession, root: str) -> DataFrame:
    """The real-time data set: each complete run's value per cell it restated."""
    cells = HistoryModel(Inputs(spark, root)).cells
    return cells.select("run_id", "started_at", "series", "date", "data")


def revision_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a value between consecutive complete runs restating it."""
    return log_of(HistoryModel(Inputs(spark, root)).pairs)


def null_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Cells whose value disappeared or appeared between consecutive runs."""
    log = revision_log(spark, root)
    one_null = F.col("old_data").isNull() != F.col("new_data").isNull()
    kind = F.when(F.col("new_data").isNull(), "to_null").otherwise("from_null")
    return log.where(one_null).select("series", "date", "run_id", "prev_run_id",
                                      kind.alias("kind"), "old_data", "new_data", "revised_at")


def first_vs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: first and latest published value, runs holding it and its changes."""
    model = HistoryModel(Inputs(spark, root))
    pairs = model.pairs
    changed = ~F.col("data").eqNullSafe(F.col("prev_data")) & F.col("prev_run_id").isNotNull()
    order = F.struct("started_at", "run_id")
    agg = pairs.groupBy("series", "date").agg(
        F.min_by("data", order).alias("first_data"),
        F.min("started_at").alias("first_at"),
        F.max_by("data", order).alias("latest_data"),
        F.max("started_at").alias("latest_at"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(changed, 1)).alias("changes"),
        F.max(F.when(changed, F.col("started_at"))).alias("last_change_at"))
    return agg.select("series", "date", "first_data", "first_at", "latest_data", "latest_at",
                      "runs", "changes", "last_change_at",
                      (F.col("latest_data") - F.col("first_data")).alias("total_change"))


AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def snapshot_as_of(rows: DataFrame, as_of) -> DataFrame:
    """Each cell's value from the last complete run started by ``as_of``."""
    before = rows.where(F.col("started_at") <= F.lit(as_of))
    order = F.struct("started_at", "run_id", "batch_id", "line_no", "earliness")
    agg = before.groupBy("series", "date").agg(F.max_by(F.struct("data", "run_id"), order).alias("_v"))
    return agg.select("series", "date", F.col("_v.data").alias("data"),
                      F.col("_v.run_id").alias("run_id"))


def as_of_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The fact as it stood at 2025-06-30 00:00 UTC."""
    return snapshot_as_of(HistoryModel(Inputs(spark, root)).rows, AS_OF)


def revised_between_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, cells the latest full load revised relative to the one before."""
    i = Inputs(spark, root)
    obs = i.observations
    full = runs_with_rows(complete_runs(i.load_runs).where(F.col("kind") == "full"), obs)
    full = full.select("run_id", "prefix", "started_at")
    t2 = full.groupBy("prefix").agg(F.max("started_at").alias("_t2"))
    t1 = (full.join(t2, "prefix").where(F.col("started_at") < F.col("_t2"))
          .groupBy("prefix").agg(F.max("started_at").alias("_t1")))
    marks = t2.join(t1, "prefix")
    picked = (full.join(marks, "prefix")
              .withColumn("_load", F.when(F.col("started_at") == F.col("_t2"), "new")
                          .when(F.col("started_at") == F.col("_t1"), "old"))
              .where(F.col("_load").isNotNull()).select("run_id", "prefix", "_load"))
    rows = with_runs(obs.select("run_id", "batch_id", "line_no", "series", "date",
                                nan_to_null("data").alias("data"), earliness()), picked)
    order = F.struct("run_id", "batch_id", "line_no", "earliness")
    per_load = rows.repartition("series", "date").groupBy("prefix", "series", "date").agg(
        F.max_by(F.when(F.col("_load") == "old", F.col("data")),
                 F.when(F.col("_load") == "old", order)).alias("old_data"),
        F.max_by(F.when(F.col("_load") == "new", F.col("data")),
                 F.when(F.col("_load") == "new", order)).alias("new_data"))
    return (per_load.where(F.col("old_data").isNotNull() & F.col("new_data").isNotNull()
                           & (F.col("old_data") != F.col("new_data")))
            .select("prefix", "series", "date", "old_data", "new_data",
                    (F.col("new_data") - F.col("old_data")).alias("change")))


def vintage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per complete run: rows, cells, new, changed and unchanged cells, missing values."""
    i = Inputs(spark, root)
    model = HistoryModel(i)
    rows_per_run = i.observations.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    pairs = model.pairs
    changed = ~F.col("data").eqNullSafe(F.col("prev_data")) & F.col("prev_run_id").isNotNull()
    per_run = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("prev_run_id").isNull(), 1)).alias("new_cells"),
        F.count(F.when(changed, 1)).alias("changed_cells"),
        F.count(F.when(F.col("data").isNull(), 1)).alias("missing"))
    runs = complete_runs(i.load_runs).select("run_id", "prefix", "kind", "started_at")
    return (runs.join(rows_per_run, "run_id").join(per_run, "run_id")
            .select("run_id", "prefix", "kind", "started_at", "rows", "cells", "new_cells",
                    "changed_cells",
                    (F.col("cells") - F.col("new_cells") - F.col("changed_cells"))
                    .alias("unchanged_cells"),
                    "missing"))


def series_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Series labels with coverage and revision counts from the fact and archive."""
    model = HistoryModel(Inputs(spark, root))
    # A series' months and revisions are counted cell by cell, in one pass over the vintages.
    cells = model.pairs.groupBy("series", "date").agg(
        F.max_by("data", F.struct("started_at", "run_id")).alias("data"),
        F.count(F.when(is_value_revision(), 1)).alias("_revisions"))
    held = F.when(F.col("data").isNotNull(), F.col("date"))
    counts = cells.groupBy("series").agg(
        F.count(held).alias("months"), F.min(held).alias("first_date"), F.max(held).alias("last_date"),
        F.sum("_revisions").alias("revisions"))
    s = model.code_dims.series.select("series_id", "series_code", "prefix", "sector_text",
                                      "measure_text")
    return (s.join(counts, s.series_code == counts.series, "left").drop("series")
            .fillna(0, ["months", "revisions"])
            .select("series_id", "series_code", "prefix", "sector_text", "measure_text",
                    F.col("months").cast("long"), "first_date", "last_date",
                    F.col("revisions").cast("long")))

