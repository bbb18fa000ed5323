"""Reshaping a wide response frame (one column per series) into long observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesvault.operators.keys import assign_keys


def unpivot_series(wide: DataFrame, date_col: str = "date", header: DataFrame | None = None) -> DataFrame:
    """(date, series, data): one row per date and series column, NULL cells kept.

    ``DataFrame.unpivot`` keeps NULL cells (SQL ``UNPIVOT`` would drop them);
    column names become series codes unchanged. With ``header``, ``wide`` is in
    blocks and the header has the codes (see :func:`widen`).
    """
    if header is None:
        return wide.unpivot(date_col, None, "series", "data").select(date_col, "series", "data")
    long = wide.unpivot(["block", date_col], None, "name", "data")
    return long.join(header, ["block", "name"]).select(date_col, "series", "data")


def widen(cells: DataFrame, width: int = 256) -> tuple[DataFrame, DataFrame]:
    """``cells`` (date, series, data) as a wide frame with a column per series, and its header.

    A plan can't hold a column for each of very many series. So the frame's columns are
    laid out in blocks of ``width``, one row per block and date; the header
    (block, name, series) tells which series a block's column holds.
    """
    numbered = assign_keys(cells.select("series").distinct(), ["series"], "_n")
    place = F.col("_n") - 1
    header = numbered.select(F.floor(place / width).alias("block"), F.concat(F.lit("c"), (place % width).cast("string")).alias("name"), "series")
    held = (cells.join(header, "series").groupBy("block", "date")
            .pivot("name", [f"c{i}" for i in range(width)]).agg(F.first("data")))
    every = header.select("block").distinct().crossJoin(F.broadcast(cells.select("date").distinct()))  # a row per month
    return every.join(held, ["block", "date"], "left"), header
