"""Retrieval runs, their order, and each run's value per cell.

Run order is (started_at, run_id). A *cell* is a (series, date) pair. A run's
value for a cell is the value of its delivered row with the greatest
(batch_id, line_no); among redelivered copies of that row the earliest
delivery counts, so a late redelivery never overrides the original.

Most cells occur in few runs, so combining rows before the shuffle saves little
and costs a sort of the whole input. Rows are dealt out by cell once instead, and
everything that is asked of a cell (each run's value, the value before it, the
latest one) is then found where its rows are. A hot series is spread over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesvault.functions.columns import nan_to_null

RUN_ORDER = ["started_at", "run_id"]
# Position of a delivered row within its run, last wins: (batch_id, line_no,
# earliness), where earliness = -retrieved_at favours the first delivery.
ROW_ORDER = ["batch_id", "line_no", "earliness"]
CELL = ["series", "date"]
# From so many rows on, a run is sent to the rows, not the rows to their run.
LARGE_RUN_ROWS = 10_000


def earliness(retrieved_at: str = "retrieved_at"):
    return (-F.unix_micros(F.col(retrieved_at))).alias("earliness")


def complete_runs(load_runs: DataFrame) -> DataFrame:
    return load_runs.where(F.col("status") == "complete")


def staged_rows(observations: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Observation rows of complete runs, with the run's started_at; NaN as NULL.

    Columns: run_id, batch_id, line_no, series, date, data, started_at, earliness.
    """
    rows = observations.select("run_id", "batch_id", "line_no", "series", "date",
                               nan_to_null("data").alias("data"), earliness())
    return with_run_start(rows, load_runs)


def with_run_start(rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The rows of complete runs with their run's started_at."""
    return with_runs(rows, complete_runs(load_runs).select("run_id", "started_at"))


def with_runs(rows: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with the columns of their run; ``how`` is 'inner' or 'left'.

    Nearly all rows belong to a few large runs. These runs are broadcast, at most one
    for every ``LARGE_RUN_ROWS`` rows, so only the rows of small runs are shuffled.
    """
    sizes = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    large = runs.join(F.broadcast(sizes.where(F.col("_n") >= LARGE_RUN_ROWS).select("run_id")), "run_id")
    of_large = rows.join(F.broadcast(large), "run_id")
    of_small = rows.join(F.broadcast(large.select("run_id")), "run_id", "left_anti").join(runs, "run_id", how)
    return of_large.unionByName(of_small)


def run_cells(rows: DataFrame) -> DataFrame:
    """Each run's value per cell: (run_id, started_at, series, date, data)."""
    return (rows.repartition(*CELL).groupBy(*CELL, *RUN_ORDER)
            .agg(F.max_by("data", F.struct(*ROW_ORDER)).alias("data"))
            .select("run_id", "started_at", "series", "date", "data"))


def latest_runs(runs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, every run sharing the group's latest started_at.

    ``runs`` is already filtered to the candidates; it is small (one row per
    run), and the latest time per group is an aggregation joined back.
    """
    last = runs.groupBy(*group_cols).agg(F.max("started_at").alias("_last_at"))
    return (runs.join(last, group_cols)
            .where(F.col("started_at") == F.col("_last_at")).drop("_last_at"))


def runs_with_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Runs that have at least one row in ``rows``."""
    return runs.join(rows.select("run_id").distinct(), "run_id", "left_semi")
