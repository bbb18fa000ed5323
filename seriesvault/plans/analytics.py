"""Analytical jobs over the current fact and the revision history.

Calendar offsets ("the same series one month earlier") are found by date, not by
row lags, so missing months are never skipped over. They are looked for among the
series' own months, of which there are few, so the fact is derived only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesvault.functions.columns import (month_start, nan_to_null, series_area, series_measure,
                                           series_prefix, utc_instant, utc_wall_clock)
from seriesvault.operators.revisions import value_revisions
from seriesvault.operators.runs import complete_runs, with_runs
from seriesvault.operators.universe import series_universe
from seriesvault.plans.history import first_vs_latest, revision_log
from seriesvault.plans.model import HistoryModel
from seriesvault.sources.tables import Inputs


def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every cell. Ids and keys aren't needed here, so no row is numbered."""
    return HistoryModel(Inputs(spark, root)).folded.select("series", "date", "data", F.col("first_at").alias("retrieval_date"))


def months_before(date: str | Column, months: int) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return d - F.make_ym_interval(F.lit(0), F.lit(months))


def change_over(fact: DataFrame, months: int, prev_name: str) -> DataFrame:
    """Each fact row beside the same series' row ``months`` calendar months earlier."""
    cur = fact.select("series", "date", "data").repartition("series").withColumn("_m", month_index("date"))
    month = Window.partitionBy("series").orderBy("_m").rangeBetween(-months, -months)
    earlier = F.filter(F.collect_list(F.struct("date", "data")).over(month), lambda r: r["date"] == months_before("date", months))
    prev = F.when(F.col("series").isNotNull(), F.get("_earlier", F.lit(0))["data"])
    beside = cur.withColumn("_earlier", earlier).withColumn(prev_name, prev)
    change = F.col("data") - F.col(prev_name)
    pct = F.when(F.col(prev_name) != 0, F.lit(100.0) * change / F.col(prev_name))
    return beside.select("series", "date", "data", prev_name, change.alias("change"), pct.alias("pct_change"))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of every series in the current fact."""
    return change_over(_fact(spark, root), 1, "prev_data")


def yearly_change(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month change of every series in the current fact."""
    return change_over(_fact(spark, root), 12, "year_ago_data")


def month_index(date: str | Column) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 12 + F.month(d)


def moving_average_3m(spark: SparkSession, root: str) -> DataFrame:
    """Mean of this and the two previous calendar months, when all three have data.

    The window is per series (a series has at most one row per month) and
    ranges over month numbers, so gaps are respected.
    """
    fact = _fact(spark, root).withColumn("_m", month_index("date"))
    w = Window.partitionBy("series").orderBy("_m").rangeBetween(-2, 0)
    avg = F.when(F.count("data").over(w) == 3, F.avg("data").over(w))
    return fact.select("series", "date", "data", avg.alias("avg_3m"))


def annual_averages(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-year averages, given only for years with twelve months of data."""
    fact = _fact(spark, root)
    agg = fact.groupBy("series", F.year("date").cast("int").alias("year")).agg(
        F.count("data").cast("int").alias("months"), F.avg("data").alias("_avg"))
    return agg.select("series", "year", "months",
                      F.when(F.col("months") == 12, F.col("_avg")).alias("average"))


EH_EMPLOYEES = ("EH", "01")
NATIONAL_AREA = "0000000"
ALL_INDUSTRIES = "00000000"


def _employees(spark: SparkSession, root: str) -> DataFrame:
    """Employees by area and sector, for series that the code lists know."""
    prefix, measure = EH_EMPLOYEES
    i = Inputs(spark, root)
    lists = [i.code_list(kind) for kind in ("seasonal", "measure", "sector", "area")]
    known = series_universe(i.registry.where(F.col("prefix") == prefix), *lists, with_ordinal=False)
    fact = _fact(spark, root).join(known.select(F.col("series_code").alias("series")), "series", "left_semi")
    return fact.where((series_prefix("series") == prefix)
                      & (series_measure("series") == measure) & F.col("data").isNotNull()
                      & (series_area("series") != NATIONAL_AREA))


def sector_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payroll employees summed over areas per industry sector and month."""
    rows = _employees(spark, root).withColumn("sector_code", F.substring("series", 11, 8))
    return rows.groupBy("sector_code", "date").agg(
        F.sum("data").alias("total"), F.count(F.lit(1)).alias("areas"))


def top_growth_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` areas with the fastest twelve-month employee growth at the latest month."""
    rows = (_employees(spark, root)
            .where(F.substring("series", 11, 8) == ALL_INDUSTRIES)
            .select(series_area("series").alias("area_code"), "date", "data"))
    latest = rows.agg(F.max("date").alias("_l"))
    at_l = rows.join(F.broadcast(latest), F.col("date") == F.col("_l"))
    ago = rows.select("area_code", F.col("date").alias("_ad"), F.col("data").alias("year_ago_data"))
    both = (at_l.join(ago, (at_l.area_code == ago.area_code)
                      & (ago._ad == months_before(at_l._l, 12)))
            .where(F.col("year_ago_data") != 0)
            .select(at_l.area_code, "date", "data", "year_ago_data"))
    pct = F.lit(100.0) * (F.col("data") - F.col("year_ago_data")) / F.col("year_ago_data")
    ranked = both.withColumn("pct_change", pct)
    top = ranked.orderBy(F.col("pct_change").desc(), F.col("area_code").asc()).limit(k)
    w = Window.orderBy(F.col("pct_change").desc(), F.col("area_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "area_code", "date",
                      "data", "year_ago_data", "pct_change")


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each series' latest month with a value, with that row's data and retrieval date."""
    fact = _fact(spark, root).where(F.col("data").isNotNull())
    agg = fact.groupBy("series").agg(
        F.max_by(F.struct("date", "data", "retrieval_date"), "date").alias("_v"))
    return agg.select("series", "_v.date", "_v.data", "_v.retrieval_date")


def implied_seasonal_factors(spark: SparkSession, root: str, prefix: str = "WH") -> DataFrame:
    """Unadjusted over seasonally adjusted value per month, for each U/S series pair."""
    fact = (_fact(spark, root).where((series_prefix("series") == prefix)
                                     & F.col("data").isNotNull()))
    u = fact.where(F.substring("series", 3, 1) == "U").select(
        F.col("series").alias("series_u"), "date", F.col("data").alias("_u"),
        F.overlay(F.col("series"), F.lit("S"), F.lit(3), F.lit(1)).alias("_pair"))
    s = fact.where(F.substring("series", 3, 1) == "S").select(
        F.col("series").alias("series_s"), F.col("date").alias("_sd"), F.col("data").alias("_s"))
    joined = u.join(s, (u._pair == s.series_s) & (u.date == s._sd)).where(F.col("_s") != 0)
    return joined.select("series_u", "series_s", "date", (F.col("_u") / F.col("_s")).alias("factor"))


def _value_changes(spark: SparkSession, root: str) -> DataFrame:
    log = revision_log(spark, root)
    return log.where(F.col("old_data").isNotNull() & F.col("new_data").isNotNull()).select(
        series_prefix("series").alias("prefix"), series_measure("series").alias("measure_code"),
        "old_data", "change")


def revision_stats_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean absolute and relative size of revisions per dataset and measure."""
    rows = _value_changes(spark, root)
    rel = F.when(F.col("old_data") != 0, F.abs("change") / F.abs("old_data"))
    return rows.groupBy("prefix", "measure_code").agg(
        F.count(F.lit(1)).alias("revisions"), F.avg(F.abs("change")).alias("mean_abs_change"),
        F.avg(rel).alias("mean_abs_rel_change"))


def revision_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of relative revision size.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so a group's values are never collected in one place;
    its rank error is at most ``n / accuracy``.
    """
    rows = _value_changes(spark, root).where(F.col("old_data") != 0)
    rel = F.abs("change") / F.abs("old_data")
    q = F.percentile_approx(rel, [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("prefix", "measure_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("prefix", "measure_code", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def revision_quantiles_by_lag(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of relative revision size by months since first publication.

    A revision's lag is the number of UTC calendar months between the run that
    first published the cell and the run that revised it, so early revisions
    (lag 0-2) separate from annual benchmark revisions (lag 12 and up). The
    first publication is found where the cell's vintages are; sketches bound
    each group's memory as in ``revision_quantiles``.
    """
    of_cell = Window.partitionBy("series", "date").orderBy("started_at", "run_id")
    pairs = HistoryModel(Inputs(spark, root)).pairs.withColumn("first_at", F.first("started_at").over(of_cell))
    rows = value_revisions(pairs).where(F.col("prev_data") != 0).select(
        "series", F.col("started_at").alias("revised_at"), "first_at",
        (F.col("data") - F.col("prev_data")).alias("change"), F.col("prev_data").alias("old_data"))
    lag = month_index(utc_wall_clock("revised_at")) - month_index(utc_wall_clock("first_at"))
    rel = F.abs("change") / F.abs("old_data")
    q = F.percentile_approx(rel, [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(series_prefix("series").alias("prefix"), lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("prefix", "lag_months", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def revision_stats_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of published cells ever revised, per dataset and area."""
    cells = first_vs_latest(spark, root)
    agg = cells.groupBy(series_prefix("series").alias("prefix"),
                        series_area("series").alias("area_code")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("changes") > 0, 1)).alias("revised_cells"))
    return agg.withColumn("revised_share", F.col("revised_cells") / F.col("cells"))


def approx_distinct_series(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per dataset, run kind and month of retrieval.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side, so the
    estimate costs a fixed few kilobytes per group at any data size.
    """
    i = Inputs(spark, root)
    utc = utc_wall_clock("started_at")
    runs = i.load_runs.select("run_id", "prefix", "kind",
                              month_start(F.year(utc), F.month(utc)).alias("month"))
    rows = with_runs(i.observations.select("run_id", "series"), runs)
    return rows.groupBy("prefix", "kind", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("series", rsd).alias("distinct_series"))


def publication_lag(spark: SparkSession, root: str) -> DataFrame:
    """When each month's figures were first available per dataset, and days after."""
    i = Inputs(spark, root)
    runs = complete_runs(i.load_runs).select("run_id", "started_at")
    rows = (i.observations.where(nan_to_null("data").isNotNull())
            .select("run_id", "series", "date").join(runs, "run_id"))
    agg = rows.groupBy(series_prefix("series").alias("prefix"), "date").agg(
        F.min("started_at").alias("first_published_at"))
    micros = F.unix_micros("first_published_at") - F.unix_micros(utc_instant("date"))
    return agg.withColumn("lag_days", F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months absent or empty inside each series' span of non-NULL data.

    A series' dates are gathered, of which there is one a month, and taken
    from the months of its span.
    """
    has_data = F.col("data").isNotNull()
    known = F.col("series").isNotNull()
    spans = _fact(spark, root).groupBy("series").agg(
        F.min(F.when(has_data, F.col("date"))).alias("_lo"), F.max(F.when(has_data, F.col("date"))).alias("_hi"),
        F.collect_list(F.when(known & has_data, F.col("date"))).alias("_held"),
        F.collect_list(F.when(known & ~has_data, F.col("date"))).alias("_null"))
    span = F.sequence("_lo", "_hi", F.make_ym_interval(F.lit(0), F.lit(1)))
    gaps = spans.where(F.col("_lo").isNotNull()).select("series", "_null", F.explode(F.array_except(span, "_held")).alias("date"))
    return gaps.select("series", "date", F.when(F.array_contains("_null", F.col("date")), "null").otherwise("absent").alias("kind"))


def decompose(cells: DataFrame) -> DataFrame:
    """``(series, date, data)`` with each month's trend, seasonal factor and adjusted value.

    The trend is the mean over a year around the month, by calendar, so it needs thirteen
    months with data above 0. A factor is the mean ratio of data to trend in that month
    of the year, scaled so that a series' twelve factors average 1.
    """
    year = Window.partitionBy("series").orderBy("_m")
    near, ends = year.rangeBetween(-5, 5), [year.rangeBetween(m, m) for m in (-6, 6)]
    whole = F.count(F.when(F.col("data") > 0, 1)).over(year.rangeBetween(-6, 6)) == 13
    total = F.sum("data").over(near) + sum(F.sum("data").over(w) / 2 for w in ends)
    trended = cells.withColumn("_m", month_index("date")).withColumn("trend", F.when(whole, total / 12))
    month = F.month("date").alias("_month")
    raw = trended.where("trend is not null").groupBy("series", month).agg(F.avg(F.col("data") / F.col("trend")).alias("_raw"))
    level = raw.groupBy("series").agg(F.avg("_raw").alias("_level"), F.count(F.lit(1)).alias("_n")).where("_n = 12")
    factors = raw.join(level, "series").select("series", "_month", (F.col("_raw") / F.col("_level")).alias("factor"))
    return (trended.withColumn("_month", F.month("date")).join(factors, ["series", "_month"], "left")
            .select("series", "date", "data", "trend", "factor", (F.col("data") / F.col("factor")).alias("adjusted")))


def seasonal_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Seasonally adjusts every unadjusted series, as most datasets publish no adjusted figures."""
    unadjusted = _fact(spark, root).where(F.substring("series", 3, 1) == "U")
    return decompose(unadjusted.select("series", "date", "data"))
