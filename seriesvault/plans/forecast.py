"""Forecasts of every series for the year after its last value, and how well they would have done a year ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesvault.functions.columns import month_start
from seriesvault.plans.analytics import month_index
from seriesvault.plans.model import HistoryModel
from seriesvault.sources.tables import Inputs

HORIZON = 12
# Months after which a value counts half.
HALF_LIFE = 60.0


def forecast_cells(cells: DataFrame, half_life: float = HALF_LIFE) -> DataFrame:
    """``(series, date, data)`` with data: twelve forecast months per series and kind, beside their data.

    ``forecast`` follows a series' last month. ``backtest`` covers the twelve months up
    to it and sees only earlier rows. A series without such rows has no backtest.

    The model is a level for each month of the year plus one yearly slope, fitted by least
    squares in which recent months weigh more. With a level per month, the slope follows
    from sums around each month's mean, so the fit is an aggregation. A month of the year
    without values takes the mean of all; without two values in the same one, the slope is 0.
    """
    ends = cells.select("series", month_index("date").alias("_m"), "data",
                        F.max(month_index("date")).over(Window.partitionBy("series")).alias("_last"))
    kinds = F.array(F.struct(F.lit("forecast").alias("kind"), F.col("_last").alias("origin")),
                    F.struct(F.lit("backtest").alias("kind"), (F.col("_last") - HORIZON).alias("origin")))
    rows = ends.select("series", "_m", "data", F.inline(kinds))
    seen = F.col("_m") <= F.col("origin")
    weighed = rows.select("series", "kind", "origin", (F.col("_m") % 12).alias("month"), "data", ((F.col("_m") - F.col("origin")) / 12).alias("x"),
                          F.when(seen, F.pow(F.lit(0.5), (F.col("origin") - F.col("_m")) / half_life)).alias("w"))
    w, x, y = F.col("w"), F.col("x"), F.col("data")
    months = weighed.groupBy("series", "kind", "origin", "month").agg(
        F.count("w").alias("n"), F.sum(w).alias("w"), (F.sum(w * x) / F.sum(w)).alias("x"), (F.sum(w * y) / F.sum(w)).alias("y"),
        F.sum(w * x * x).alias("xx"), F.sum(w * x * y).alias("xy"), F.max(F.when(w.isNull(), y)).alias("data"))
    repeated, y = F.col("n") > 1, F.col("y")
    fits = months.groupBy("series", "kind", "origin").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("x", "y", "data")))).alias("levels"),  # twelve at most
        (F.sum(w * x) / F.sum(w)).alias("x"), (F.sum(w * y) / F.sum(w)).alias("y"),
        F.coalesce(F.sum(F.when(repeated, F.col("xy") - w * x * y)) / F.sum(F.when(repeated, F.col("xx") - w * x * x)), F.lit(0.0)).alias("slope"))
    ahead = fits.where("y is not null").select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("h"))
    m = F.col("origin") + F.col("h")
    level = F.col("levels")[m % 12]
    value = F.coalesce(level.y, y) + F.col("slope") * (F.col("h") / 12 - F.coalesce(level.x, x))
    return ahead.select("series", "kind", month_start(F.floor((m - 1) / 12).cast("int"), (m - 1) % 12 + 1).alias("date"),
                        value.alias("forecast"), level.data.alias("data"))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """The next twelve months of every series, and its last twelve as forecast a year earlier, beside their values."""
    cells = HistoryModel(Inputs(spark, root)).folded.where("data is not null").select("series", "date", "data")
    return forecast_cells(cells)
