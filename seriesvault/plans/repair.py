"""Finds years that known series lost to failed requests, and plans requests for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesvault.functions.years import FIRST_YEAR, MAX_SPAN
from seriesvault.operators.keys import rank_within
from seriesvault.operators.runs import complete_runs
from seriesvault.operators.universe import BATCH_SIZE
from seriesvault.plans.catalog import universe_of
from seriesvault.plans.responses import complete_response_rows
from seriesvault.sources.tables import Inputs

WINDOW_YEARS = MAX_SPAN + 1


def lost_windows(years: DataFrame) -> DataFrame:
    """``(prefix, series, ordinal, year)`` that have rows: the request windows in which a series lacks a year.

    A dataset's years, from its first (``FIRST_YEAR`` at the earliest) to its last, are cut
    into windows as wide as one request may be.
    """
    spans = years.groupBy("prefix").agg(F.greatest(F.min("year"), F.lit(FIRST_YEAR)).alias("_first"), F.max("year").alias("_end"))
    starts = F.explode(F.sequence("_first", "_end", F.lit(WINDOW_YEARS)))
    windows = spans.where("_first <= _end").select("prefix", "_end", starts.alias("start_year")).select(
        "prefix", "start_year", F.least(F.col("start_year") + MAX_SPAN, F.col("_end")).alias("end_year"))
    held = years.groupBy("prefix", "series", "ordinal").agg(F.collect_set("year").alias("_years"))
    wanted = F.sequence("start_year", "end_year")
    return (held.join(windows, "prefix").where(F.size(F.array_except(wanted, "_years")) > 0)
            .select("prefix", "series", "ordinal", "start_year", "end_year"))


def plan_requests(lost: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Requests of up to ``size`` series of one window, numbered per dataset by window, then by ordinal."""
    ranked = rank_within(lost, ["prefix", "start_year"], ["ordinal"], "_rank")
    requests = (ranked.withColumn("_part", F.floor(F.col("_rank") / size)).groupBy("prefix", "start_year", "end_year", "_part")
                .agg(F.sort_array(F.collect_list(F.struct("_rank", "series"))).series.alias("series")))
    earlier = Window.partitionBy("prefix").orderBy("start_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lost.groupBy("prefix", "start_year").agg(F.ceil(F.count(F.lit(1)) / size).alias("_n")).select(
        "prefix", "start_year", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return requests.join(offsets, ["prefix", "start_year"]).select(
        "prefix", (F.col("_before") + F.col("_part")).cast("long").alias("batch_id"), "start_year", "end_year", "series")


def history_repair_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests that fetch again what known series lack, in staged rows and stored responses of complete runs together."""
    i = Inputs(spark, root)
    year = F.year("date").alias("year")
    # Years are few, so rows shrink to one per run, series and year before they meet their run.
    staged = i.observations.select("run_id", "series", year).distinct().join(complete_runs(i.load_runs).select("run_id"), "run_id", "left_semi")
    years = staged.select("series", "year").union(complete_response_rows(i).select("series", year)).distinct()
    known = universe_of(i).select("prefix", F.col("series_code").alias("series"), "ordinal")
    return plan_requests(lost_windows(years.join(known, "series")))
