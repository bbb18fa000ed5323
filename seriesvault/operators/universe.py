"""The series universe: every code combination of a dataset, its order and batches.

The universe of a dataset is the product of its seasonal, measure, sector and
area lists. Request order is the nested loop seasonal > measure > sector >
area (area fastest), each list ranked by code. The ordinal is computed
arithmetically from per-list ranks, ``((s*M + m)*K + k)*A + a``, so no global
sort of the universe is needed. Only the area list grows with the data; the
other three are fixed-size code lists. Their product meets the areas by prefix and
a salt, so the join never funnels a whole dataset through the ``prefix`` key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesvault.functions.columns import series_code
from seriesvault.operators.keys import rank_within

AREA_SALTS = 32
BATCH_SIZE = 50
PAUSE_SECONDS = 5


def _distinct_codes(codes: DataFrame, code_col: str, registry: DataFrame) -> DataFrame:
    return (codes.select("prefix", code_col).distinct()
            .join(registry.select("prefix"), "prefix", "left_semi"))


def _ranked_small(codes: DataFrame, code_col: str, rank_col: str) -> DataFrame:
    """Zero-based rank by code within each prefix, for a fixed-size list."""
    w = Window.partitionBy("prefix").orderBy(code_col)
    return codes.withColumn(rank_col, (F.row_number().over(w) - 1).cast("long"))


def sectors_or_default(registry: DataFrame, sector_codes: DataFrame,
                       default_code: str | None = None) -> DataFrame:
    """(prefix, sector_code, sector_part): the distinct sector codes of each dataset.

    A dataset without sector rows gets one member whose ``sector_part`` is ''
    (it adds nothing to the series code) and whose code is ``default_code``.
    """
    sectors = _distinct_codes(sector_codes, "sector_code", registry)
    missing = registry.select("prefix").join(sectors, "prefix", "left_anti")
    default = missing.select("prefix", F.lit(default_code).cast("string").alias("sector_code"),
                             F.lit("").alias("sector_part"))
    return (sectors.withColumn("sector_part", F.col("sector_code"))
            .unionByName(default))


def series_universe(registry: DataFrame, seasonal_codes: DataFrame,
                    measure_codes: DataFrame, sector_codes: DataFrame,
                    area_codes: DataFrame, default_sector: str | None = None,
                    with_ordinal: bool = True) -> DataFrame:
    """One row per (prefix, series_code) with its zero-based request ordinal.

    Columns: prefix, series_code, ordinal, seasonal_code, area_code,
    sector_code, measure_code. ``default_sector`` is the sector code reported
    for datasets without sectors (NULL by default). ``with_ordinal=False``
    skips ranking the areas when only the codes are needed (ordinal NULL).
    """
    seasonal = _ranked_small(_distinct_codes(seasonal_codes, "seasonal_code", registry),
                             "seasonal_code", "_s")
    measure = _ranked_small(_distinct_codes(measure_codes, "measure_code", registry),
                            "measure_code", "_m")
    sector = _ranked_small(sectors_or_default(registry, sector_codes, default_sector),
                           "sector_part", "_k")
    sizes = (measure.groupBy("prefix").agg(F.count(F.lit(1)).alias("_nm"))
             .join(sector.groupBy("prefix").agg(F.count(F.lit(1)).alias("_nk")), "prefix"))
    small = (seasonal.join(measure, "prefix").join(sector, "prefix").join(sizes, "prefix"))
    areas = _distinct_codes(area_codes, "area_code", registry)
    if with_ordinal:
        areas = rank_within(areas, ["prefix"], ["area_code"], "_a")
        area_sizes = areas.groupBy("prefix").agg(F.count(F.lit(1)).alias("_na"))
        areas = areas.join(area_sizes, "prefix")
        ordinal = (((F.col("_s") * F.col("_nm") + F.col("_m")) * F.col("_nk") + F.col("_k"))
                   * F.col("_na") + F.col("_a"))
    else:
        ordinal = F.lit(None)
    # A dataset's areas are spread over AREA_SALTS join keys, each with its own copy of the small lists.
    salted = areas.withColumn("_salt", F.pmod(F.hash("area_code"), F.lit(AREA_SALTS)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(AREA_SALTS - 1))))
    joined = salted.join(copies, ["prefix", "_salt"])
    return joined.select(
        "prefix",
        series_code("prefix", "seasonal_code", "area_code", "sector_part",
                    "measure_code").alias("series_code"),
        ordinal.cast("long").alias("ordinal"),
        "seasonal_code", "area_code", "sector_code", "measure_code")


def batch_ordered(df: DataFrame, group_col: str, ordinal_col: str, code_col: str,
                  size: int = BATCH_SIZE) -> DataFrame:
    """Cut each group's codes, by zero-based ``ordinal_col``, into batches of ``size``.

    One row per (group, batch_id) with the codes in ordinal order. Every code
    lands in exactly one batch; only a group's last batch may be smaller.
    A batch holds at most ``size`` codes, so the collect is bounded.
    """
    batched = df.withColumn("batch_id", F.floor(F.col(ordinal_col) / size).cast("long"))
    return (batched.groupBy(group_col, "batch_id")
            .agg(F.sort_array(F.collect_list(F.struct(ordinal_col, code_col))).alias("_b"))
            .select(group_col, "batch_id",
                    F.transform("_b", lambda x: x[code_col]).alias("series")))


def batch_series(universe: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(prefix, batch_id, series): the universe in consecutive request batches."""
    return batch_ordered(universe, "prefix", "ordinal", "series_code", size)


def batch_codes(codes: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Batches of (prefix, series) ordered by code, e.g. failed series to retry."""
    ranked = rank_within(codes.select("prefix", "series").distinct(),
                         ["prefix"], ["series"], "_ord")
    return batch_ordered(ranked, "prefix", "_ord", "series", size)


def rebatch_remaining(universe: DataFrame, requested: DataFrame,
                      size: int = BATCH_SIZE) -> DataFrame:
    """Universe series not yet requested, in ordinal order, cut into new batches.

    ``requested`` holds (prefix, series) already asked for; the remaining
    series keep their relative universe order and are renumbered from 0.
    """
    remaining = universe.join(
        requested.select("prefix", F.col("series").alias("series_code")).distinct(),
        ["prefix", "series_code"], "left_anti")
    ranked = rank_within(remaining.select("prefix", "series_code", "ordinal"),
                         ["prefix"], ["ordinal"], "_ord")
    return batch_ordered(ranked, "prefix", "_ord", "series_code", size)


def request_plan(registry: DataFrame, universe: DataFrame, size: int = BATCH_SIZE,
                 pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Per dataset: series count, requests of ``size`` and least time at one stream."""
    counts = universe.groupBy("prefix").agg(F.count(F.lit(1)).alias("series_count"))
    out = registry.select("prefix").join(counts, "prefix", "left").fillna(0, ["series_count"])
    requests = F.ceil(F.col("series_count") / F.lit(size)).cast("long")
    return out.select("prefix", F.col("series_count").cast("long"),
                      requests.alias("requests"),
                      (requests * F.lit(pause_seconds)).cast("long").alias("min_seconds"))


def decompose_series(series: DataFrame, registry: DataFrame, sector_codes: DataFrame,
                     universe: DataFrame) -> DataFrame:
    """Split distinct series codes into dataset, seasonal, area, sector, measure parts.

    Part widths depend on whether the dataset has sectors. A code whose
    length does not fit, or whose prefix names no dataset, gets NULL parts.
    ``known`` says whether the code is in the universe.
    """
    codes = series.select("series").distinct()
    has_sector = (registry.select("prefix")
                  .join(sector_codes.select("prefix").distinct()
                        .withColumn("_has_sector", F.lit(True)), "prefix", "left")
                  .select("prefix", F.coalesce("_has_sector", F.lit(False)).alias("_has_sector")))
    first_two = F.substring("series", 1, 2)
    with_prefix = codes.join(has_sector, first_two == F.col("prefix"), "left")
    sector_w = F.when(F.col("_has_sector"), F.lit(8)).otherwise(F.lit(0))
    fits = F.col("prefix").isNotNull() & (F.length("series") == F.lit(2 + 1 + 7 + 2) + sector_w)
    s = F.col("series")

    def part(pos, length):
        return F.when(fits, F.substring(s, pos, length))

    known = universe.select(F.col("series_code").alias("series"), F.lit(True).alias("known"))
    return (with_prefix.select(
                "series",
                F.when(F.col("prefix").isNotNull(), F.col("prefix")).alias("prefix"),
                part(F.lit(3), F.lit(1)).alias("seasonal_code"),
                part(F.lit(4), F.lit(7)).alias("area_code"),
                F.when(fits & F.col("_has_sector"), F.substring(s, 11, 8)).alias("sector_code"),
                part(F.lit(11) + sector_w, F.lit(2)).alias("measure_code"))
            .join(known, "series", "left")
            .withColumn("known", F.coalesce("known", F.lit(False))))
