"""Dimension members, insert-only builds, and surrogate-key lookups.

Dimension identity is the full (code, label, prefix) triple, compared
exactly: a relabelled code becomes a second member, and a NULL label is a
value of its own. Builds only ever append unseen identities with ids above
the current maximum (see :func:`seriesvault.operators.keys.insert_if_absent`).
Lookups go from a series code to all of its keys in one join against a
precomputed per-series key map instead of one pass per dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.functions.columns import calendar_attributes
from seriesvault.operators.keys import insert_if_absent
from seriesvault.operators.universe import series_universe
from seriesvault.session import stored

DEFAULT_SECTOR_CODE = "none"
DEFAULT_SECTOR_TEXT = "default no sector"

_AREA_DETAIL = ["area_type_code", "state", "state_id", "area_fips_id"]


def empty(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def area_members(area_codes: DataFrame) -> DataFrame:
    """One row per (area_code, area_text, prefix); other columns from the
    smallest (area_type_code, state, state_id, area_fips_id), NULL first."""
    picked = (area_codes.groupBy("prefix", "area_code", "area_text")
              .agg(F.min(F.struct(*_AREA_DETAIL)).alias("_d")))
    return picked.select("area_code", "area_text", "prefix",
                         *[F.col("_d")[c].alias(c) for c in _AREA_DETAIL])


def measure_members(measure_codes: DataFrame) -> DataFrame:
    return measure_codes.select("measure_code", "measure_text", "prefix").distinct()


def sector_members(sector_codes: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct sector members plus a default member per dataset without sectors."""
    members = sector_codes.select("sector_code", "sector_text", "prefix").distinct()
    missing = registry.select("prefix").join(
        sector_codes.select("prefix").distinct(), "prefix", "left_anti")
    default = missing.select(F.lit(DEFAULT_SECTOR_CODE).alias("sector_code"),
                             F.lit(DEFAULT_SECTOR_TEXT).alias("sector_text"), "prefix")
    return members.unionByName(default)


def build_area(existing: DataFrame, area_codes: DataFrame) -> DataFrame:
    return insert_if_absent(existing, area_members(area_codes),
                            ["area_code", "area_text", "prefix"], "area_id",
                            ["prefix", "area_code", "area_text"])


def build_measure(existing: DataFrame, measure_codes: DataFrame) -> DataFrame:
    return insert_if_absent(existing, measure_members(measure_codes),
                            ["measure_code", "measure_text", "prefix"], "measure_id",
                            ["prefix", "measure_code", "measure_text"], bounded=True)


def build_sector(existing: DataFrame, sector_codes: DataFrame, registry: DataFrame) -> DataFrame:
    return insert_if_absent(existing, sector_members(sector_codes, registry),
                            ["sector_code", "sector_text", "prefix"], "sector_id",
                            ["prefix", "sector_code", "sector_text"], bounded=True)


def _smallest_label(codes: DataFrame, code_col: str, label_col: str, alias: str) -> DataFrame:
    """Per (prefix, code) the smallest label, NULL before any text."""
    return (codes.groupBy("prefix", code_col)
            .agg(F.min(F.struct(label_col)).alias("_l"))
            .select("prefix", code_col, F.col("_l")[label_col].alias(alias)))


def series_members(registry: DataFrame, seasonal_codes: DataFrame, measure_codes: DataFrame,
                   sector_codes: DataFrame, area_codes: DataFrame) -> DataFrame:
    """The denormalised series rows of every dataset (no ``series_id`` yet)."""
    universe = series_universe(registry, seasonal_codes, measure_codes, sector_codes,
                               area_codes, default_sector=DEFAULT_SECTOR_CODE,
                               with_ordinal=False)
    seasonal = _smallest_label(seasonal_codes, "seasonal_code", "seasonal_text", "seasonal_desc")
    measure = _smallest_label(measure_codes, "measure_code", "measure_text", "measure_text")
    sector = _smallest_label(sector_codes, "sector_code", "sector_text", "sector_text")
    default_sector = (registry.select("prefix").join(sector_codes.select("prefix").distinct(),
                                                     "prefix", "left_anti")
                      .select("prefix", F.lit(DEFAULT_SECTOR_CODE).alias("sector_code"),
                              F.lit(DEFAULT_SECTOR_TEXT).alias("sector_text")))
    labels = (seasonal.join(measure, "prefix")
              .join(sector.unionByName(default_sector), "prefix"))
    rows = (universe
            .join(registry.select("prefix", "prefix_long", "prefix_desc"), "prefix")
            .join(labels, ["prefix", "seasonal_code", "measure_code", "sector_code"], "left"))
    return rows.select(*[c for c in schemas.DIM_SERIES.fieldNames() if c != "series_id"])


def build_series(existing: DataFrame, registry: DataFrame, seasonal_codes: DataFrame,
                 measure_codes: DataFrame, sector_codes: DataFrame,
                 area_codes: DataFrame) -> DataFrame:
    """Append unseen series codes with ids above the maximum, in code order.

    Identity is the code alone, so a series keeps the labels it was first
    loaded with.
    """
    members = series_members(registry, seasonal_codes, measure_codes, sector_codes, area_codes)
    return insert_if_absent(existing, members, ["series_code"], "series_id", ["series_code"])


def date_members(cells: DataFrame) -> DataFrame:
    """Distinct dates of folded cells with the first run holding each date.

    ``cells`` has date, first_at and first_run per cell (see ``fold_cells``);
    the first run holding a date is the earliest first run of its cells.
    """
    first = cells.groupBy("date").agg(F.min(F.struct("first_at", "first_run")).alias("_first"))
    attrs = calendar_attributes("date")
    return first.select(
        F.col("date").alias("date_full"),
        *[v.alias(k) for k, v in attrs.items()],
        F.col("_first.first_at").alias("_first_at"),
        F.col("_first.first_run").alias("_first_run"))


def extend_dates(existing: DataFrame, cells: DataFrame) -> DataFrame:
    """Add one calendar row per observed date not yet present; gaps stay unfilled.

    New ids follow the order in which a run-by-run load would have met the
    dates: the first run holding each date, then the date. Dates are first
    days of months, so the calendar is bounded by the span in months and is
    numbered with one window.
    """
    return insert_if_absent(existing, date_members(cells), ["date_full"], "date_id",
                            ["_first_at", "_first_run", "date_full"], bounded=True)


def code_key_map(dim_series: DataFrame, dim_area: DataFrame, dim_measure: DataFrame,
                 dim_sector: DataFrame) -> DataFrame:
    """series_code -> series_id, area_id, measure_id, sector_id.

    The code dimensions are reduced to one row per (code, prefix), the
    highest id winning, so a relabelled code never multiplies rows. The map is
    written once: its size is then known, so that lookups move the rows of a
    large table only where the map is too large to be sent to them.
    """
    def top(dim, code_col, id_col):
        return dim.groupBy("prefix", code_col).agg(F.max(id_col).alias(id_col))

    keys = (dim_series.select("series_code", "series_id", "prefix", "area_code",
                              "measure_code", "sector_code")
            .join(top(dim_area, "area_code", "area_id"), ["prefix", "area_code"], "left")
            .join(top(dim_measure, "measure_code", "measure_id"), ["prefix", "measure_code"], "left")
            .join(top(dim_sector, "sector_code", "sector_id"), ["prefix", "sector_code"], "left")
            .select("series_code", "series_id", "area_id", "sector_id", "measure_id"))
    return stored(keys, "key_map")


def lookup_keys(rows: DataFrame, key_map: DataFrame, dim_date: DataFrame | None = None,
                series_col: str = "series", date_col: str = "date") -> DataFrame:
    """Left-join the series keys (and the date key) onto ``rows``; unmatched stay NULL.

    The calendar has one row a month, so it is always sent to the rows. Dealing these out by month would put them into few tasks.
    """
    out = rows.join(key_map.withColumnRenamed("series_code", "_sk"),
                    F.col(series_col) == F.col("_sk"), "left").drop("_sk")
    if dim_date is not None:
        out = (out.join(F.broadcast(dim_date.select(F.col("date_full").alias("_dk"), "date_id")),
                        F.col(date_col) == F.col("_dk"), "left").drop("_dk"))
    return out
