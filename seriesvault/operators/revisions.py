"""Folding runs into a fact, detecting revisions, archiving and upserting.

The fact after applying runs one by one in run order equals a set-wise
aggregation: each cell's value is the value at the greatest
(started_at, run_id, batch_id, line_no), and its retrieval date is the
earliest started_at, so the fold is one aggregation, however many runs there are.

Revision pairs (a run's value against the previous run holding the same
cell) need an ordered lag per cell. Rows that are dealt out by cell already
(see ``run_cells``) aren't moved again for it. Where single cells are restated
so often that one task can't sort their vintages, the lag can be computed inside
(cell, time bucket) partitions instead: the first vintage of each bucket takes
its predecessor from the last vintage of the previous non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesvault.operators.runs import CELL, RUN_ORDER


def fold_cells(rows: DataFrame) -> DataFrame:
    """One row per cell: latest value (even NULL), first and last holding run.

    ``rows`` has series, date, data, started_at, run_id, batch_id, line_no,
    earliness. Output: series, date, data, first_at, first_run, last_at, last_run.
    """
    order = F.struct("started_at", "run_id", "batch_id", "line_no", "earliness")
    agg = rows.repartition(*CELL).groupBy(*CELL).agg(
        F.max_by("data", order).alias("data"),
        F.min(F.struct("started_at", "run_id")).alias("_first"),
        F.max(F.struct("started_at", "run_id")).alias("_last"))
    return agg.select("series", "date", "data",
                      F.col("_first.started_at").alias("first_at"),
                      F.col("_first.run_id").alias("first_run"),
                      F.col("_last.started_at").alias("last_at"),
                      F.col("_last.run_id").alias("last_run"))


def fold_vintages(cells: DataFrame) -> DataFrame:
    """As :func:`fold_cells`, from each run's per-cell values (see ``run_cells``).

    A run's value for a cell is already its last row's value, so the fold
    only orders runs. Cheaper than folding raw rows when the per-run values
    are materialised anyway.
    """
    order = F.struct("started_at", "run_id")
    agg = cells.groupBy("series", "date").agg(
        F.max_by("data", order).alias("data"),
        F.min(order).alias("_first"), F.max(order).alias("_last"))
    return agg.select("series", "date", "data",
                      F.col("_first.started_at").alias("first_at"),
                      F.col("_first.run_id").alias("first_run"),
                      F.col("_last.started_at").alias("last_at"),
                      F.col("_last.run_id").alias("last_run"))


def collapse_staging(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One value per (series, date): the value of the last row in ``order_cols`` order."""
    return (rows.repartition(*CELL).groupBy(*CELL)
            .agg(F.max_by("data", F.struct(*order_cols)).alias("data")))


def consecutive_vintages(cells: DataFrame,
                         bucket_seconds: int | None = None) -> DataFrame:
    """Each run's cell value next to the previous holding run's value.

    ``cells`` has run_id, started_at, series, date, data (one row per run
    and cell). Adds prev_run_id, prev_started_at, prev_data; the three are
    NULL for the first run holding the cell. ``bucket_seconds`` splits each
    cell's vintages by time, which costs further shuffles.
    """
    vintage = F.struct("started_at", "run_id", "data")
    if bucket_seconds is None:
        before = F.lag(vintage).over(Window.partitionBy(*CELL).orderBy(*RUN_ORDER))
        return _with_previous(cells.withColumn("_prev", before))
    bucket = F.floor(F.unix_micros("started_at") / F.lit(bucket_seconds * 1_000_000))
    v = cells.withColumn("_bucket", bucket.cast("long"))
    cell_bucket = ["series", "date", "_bucket"]
    in_bucket = Window.partitionBy(*cell_bucket).orderBy("started_at", "run_id")
    v = v.withColumn("_prev_in", F.lag(vintage).over(in_bucket))
    last_of_bucket = v.groupBy(*cell_bucket).agg(F.max(vintage).alias("_last"))
    by_bucket = Window.partitionBy("series", "date").orderBy("_bucket")
    carry = last_of_bucket.select(*cell_bucket, F.lag("_last").over(by_bucket).alias("_carry"))
    prev = F.coalesce("_prev_in", "_carry")
    return _with_previous(v.join(carry, cell_bucket, "left").withColumn("_prev", prev))


def _with_previous(cells: DataFrame) -> DataFrame:
    return cells.select("run_id", "started_at", "series", "date", "data",
                        F.col("_prev.run_id").alias("prev_run_id"),
                        F.col("_prev.started_at").alias("prev_started_at"),
                        F.col("_prev.data").alias("prev_data"))


def revision_log(pairs: DataFrame) -> DataFrame:
    """Changes between consecutive holding runs, NULL compared as a value."""
    changed = pairs.where(F.col("prev_run_id").isNotNull()
                          & ~F.col("data").eqNullSafe(F.col("prev_data")))
    return changed.select(
        "series", "date", "run_id", "prev_run_id",
        F.col("prev_data").alias("old_data"), F.col("data").alias("new_data"),
        (F.col("data") - F.col("prev_data")).alias("change"),
        F.col("started_at").alias("revised_at"))


def is_value_revision() -> Column:
    """Whether a run revised a value with another: both present and different."""
    return F.col("prev_data").isNotNull() & F.col("data").isNotNull() & (F.col("prev_data") != F.col("data"))


def value_revisions(pairs: DataFrame) -> DataFrame:
    """The archive's view of revisions: both values present and different."""
    return pairs.where(is_value_revision())


def detect_revisions(fact: DataFrame, staged: DataFrame, null_safe: bool = False) -> DataFrame:
    """Fact rows that ``staged`` (one value per cell) restates with another value.

    With ``null_safe`` a change between a value and NULL also counts. Returns
    the fact rows as they were plus ``new_data``. Both sides are keyed by
    (series, date), so this is a plain equi-join with a residual predicate.
    """
    s = staged.select("series", "date", F.col("data").alias("new_data"))
    joined = fact.join(s, ["series", "date"])
    if null_safe:
        cond = ~F.col("data").eqNullSafe(F.col("new_data"))
    else:
        cond = (F.col("data").isNotNull() & F.col("new_data").isNotNull()
                & (F.col("data") != F.col("new_data")))
    return joined.where(cond)


def append_archive(archive: DataFrame, revised: DataFrame, run_ts) -> DataFrame:
    """Archive rows for fact rows that a run revised: their old values, keys and
    original retrieval_date, a new ``archive_id`` above the archive's maximum
    (by series, date) and ``archivedate = run_ts``. ``fact_id`` is not carried.

    Returns only the new rows, to be appended as the run's archive version.
    """
    from seriesvault.functions.columns import stamp_audit
    from seriesvault.operators.keys import assign_keys, max_id
    from seriesvault.schemas import ARCHIVE_COLUMNS

    stamped = stamp_audit(revised, "archivedate", run_ts)
    numbered = assign_keys(stamped, ["series", "date"], "archive_id",
                           start=max_id(archive, "archive_id"))
    return numbered.select(*ARCHIVE_COLUMNS)


def upsert_fact(fact: DataFrame, staged: DataFrame, run_ts, id_col: str = "fact_id",
                stamps: dict[str, object] | None = None) -> DataFrame:
    """Apply one value per cell from ``staged`` to ``fact``.

    Existing cells keep their id and retrieval_date and take the staged
    value, even NULL (presence decides, not ``coalesce``); new cells get ids
    above the fact's maximum by (series, date) and ``retrieval_date = run_ts``;
    cells absent from ``staged`` are unchanged. Replaying is a no-op. ``stamps``
    are columns of ``fact`` with the values that every staged cell takes.
    """
    from seriesvault.operators.keys import assign_keys, max_id

    s = staged.select("series", "date", F.col("data").alias("_new"), F.lit(True).alias("_in_s"))
    f = fact.withColumn("_in_f", F.lit(True))
    merged = f.join(s, ["series", "date"], "full_outer")
    kept = (merged.where(F.col("_in_f").isNotNull())
            .withColumn("data", F.when(F.col("_in_s").isNotNull(), F.col("_new"))
                        .otherwise(F.col("data"))))
    new = (merged.where(F.col("_in_f").isNull())
           .withColumn("data", F.col("_new"))
           .withColumn("retrieval_date", F.lit(run_ts).cast("timestamp")
                       if not hasattr(run_ts, "_jc") else run_ts.cast("timestamp")))
    numbered = assign_keys(new, ["series", "date"], id_col, start=max_id(fact, id_col))
    for name, value in (stamps or {}).items():
        kept = kept.withColumn(name, F.when(F.col("_in_s").isNotNull(), F.lit(value)).otherwise(F.col(name)))
        numbered = numbered.withColumn(name, F.lit(value))
    cols = fact.columns
    return kept.select(*cols).unionByName(numbered.select(*cols))
