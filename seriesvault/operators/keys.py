"""Surrogate keys and insert-only appends.

``assign_keys`` numbers rows like a global ``row_number()`` over an ordering
without moving every row into one partition: rows are range-partitioned on
the ordering, numbered inside each partition, and shifted by the row counts
of the partitions before them. Only one row per partition reaches the
single-partition offset computation, so its size is bounded by the number of
partitions, never by the data. The range-partitioned rows are written once, to
the cluster's shared checkpoint folder, so that the counts and the numbered
rows see exactly the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesvault.session import stored


def _order_exprs(order_cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def _with_start(out: DataFrame, base: Column, id_col: str, start: int | DataFrame) -> DataFrame:
    if isinstance(start, DataFrame):
        start_col = start.columns[0]
        out = out.crossJoin(F.broadcast(start.select(F.col(start_col).alias("_kstart"))))
        return out.withColumn(id_col, (base + F.col("_kstart")).cast("long")).drop("_kstart")
    return out.withColumn(id_col, (base + F.lit(start)).cast("long"))


def assign_keys(df: DataFrame, order_cols: list[str | Column], id_col: str,
                start: int | DataFrame = 0, num_partitions: int | None = None,
                bounded: bool = False) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_cols`` order.

    ``start`` is an int or a one-row, one-column DataFrame (for example the
    current maximum id of a table), joined lazily. Rows equal in the order
    columns get distinct ids in an unspecified order, so the order columns
    should tell distinct rows apart.

    ``bounded=True`` numbers with one global window instead; use it only for
    inputs with a fixed size bound (a fixed code list, calendar months).
    """
    order = _order_exprs(order_cols)
    if bounded:
        numbered = df.withColumn("_kbase", F.row_number().over(Window.orderBy(*order)))
        return _with_start(numbered, F.col("_kbase"), id_col, start).drop("_kbase")
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    # Materialised once: the row counts and the numbered rows must see the
    # same range boundaries, which a recomputed range shuffle re-samples.
    ranged = stored(df.repartitionByRange(n, *order)
                    .sortWithinPartitions(*order)
                    .withColumn("_kpart", part)
                    .withColumn("_klocal", F.monotonically_increasing_id() - F.shiftleft(part, 33)), "ranges")
    counts = ranged.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_kpart", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    out = ranged.join(F.broadcast(offsets), "_kpart")
    base = F.col("_koff") + F.col("_klocal") + F.lit(1)
    return _with_start(out, base, id_col, start).drop("_kpart", "_klocal", "_koff")


def max_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row, one column: the largest ``id_col`` in ``df``, 0 when empty."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max_id"))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                rank_col: str) -> DataFrame:
    """Zero-based position of each row in its group, ordered by ``order_cols``.

    Computed from :func:`assign_keys` over (group, order) minus each group's
    first number, so a group as large as the whole input is still split over
    all partitions.
    """
    numbered = assign_keys(df, [*group_cols, *order_cols], "_rw_id")
    firsts = numbered.groupBy(*group_cols).agg(F.min("_rw_id").alias("_rw_first"))
    return (numbered.join(firsts, group_cols)
            .withColumn(rank_col, F.col("_rw_id") - F.col("_rw_first"))
            .drop("_rw_id", "_rw_first"))


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition equating ``keys`` with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str],
                     id_col: str, order_cols: list[str], bounded: bool = False) -> DataFrame:
    """Append members of ``incoming`` whose identity ``keys`` is not in ``existing``.

    New members get ids above the current maximum, numbered in ``order_cols``
    order. Existing rows and ids are returned unchanged; nothing is updated or
    deleted. Identities are compared null-safely, so a NULL in a stored key
    never blocks other inserts. ``incoming`` must hold one row per identity.
    """
    fresh = incoming.join(existing, null_safe_match(incoming, existing, keys), "left_anti")
    numbered = assign_keys(fresh, order_cols, id_col, start=max_id(existing, id_col),
                           bounded=bounded)
    return existing.unionByName(numbered.select(*existing.columns))
