"""The fact as analysts use it: with labels in one flat table, and found by any of its keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.plans.history import build_history
from seriesvault.plans.model import HistoryModel
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from seriesvault.sources.layout import clustered
from seriesvault.sources.tables import Inputs

KEYS = ["series_id", "area_id", "sector_id", "measure_id", "date_id"]
KEYED_FACT = "fact_by_key"


def with_labels(fact: DataFrame, dims: dict[str, DataFrame], dim_date: DataFrame) -> DataFrame:
    """``fact`` with the labels of the dimension members that its keys name; a NULL key has none."""
    labels = [("series_id", dims["dim_series"], ["prefix_long", "seasonal_desc"]), ("area_id", dims["dim_area"], ["area_text", "state"]),
              ("sector_id", dims["dim_sector"], ["sector_text"]), ("measure_id", dims["dim_measure"], ["measure_text"]),
              ("date_id", dim_date, ["year", "month_name"])]
    for key, members, columns in labels:
        fact = fact.join(members.select(key, *columns), key, "left")
    return fact.select("series", "date", "year", "month_name", "prefix_long", "seasonal_desc", "area_text", "state", "sector_text", "measure_text", "data")


def reporting_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the current figures with their labels as one flat table, laid out by series and month."""
    model = HistoryModel(Inputs(spark, root))
    path = new_work_dir(spark, "reporting")
    flat = with_labels(model.keyed, model.code_dims.tables(), model.dim_date)
    clustered(flat, ["series", "date"]).write.parquet(path)
    return spark.read.parquet(path)


def prepare_lookups(wh: Warehouse) -> bool:
    """Stores the current fact so that a lookup by any key skips data without it.

    Rows are laid out by year and series, which keeps months, series and areas
    together, and every row group has a Bloom filter for each key. Returns False,
    and writes nothing, where the current fact is stored like this already.
    """
    run = wh.committed_runs()[-1]
    if run in wh.versions(KEYED_FACT):
        return False
    blooms = {f"parquet.bloom.filter.enabled#{key}": "true" for key in KEYS}
    rows = clustered(wh.read("fact").withColumn("_year", F.year("date")), ["_year", "series", "date"]).drop("_year")
    wh.write(KEYED_FACT, rows, run, **blooms)
    return True


def find_by_key(wh: Warehouse, key: str, value: int) -> DataFrame:
    """Rows of the prepared fact whose ``key`` is ``value``; the filter reaches the scan."""
    return wh.read(KEYED_FACT, schema=schemas.FACT).where(F.col(key) == F.lit(value))


def lookup_by_any_key(spark: SparkSession, root: str) -> DataFrame:
    """The fact's rows at the newest member of each dimension that it holds, one lookup for each key."""
    wh = build_history(spark, root, "lookups")
    prepare_lookups(wh)
    newest = wh.read("fact").agg(*[F.max(key).alias(key) for key in KEYS]).first()
    # A key without any value is looked up too, and found nowhere.
    return reduce(DataFrame.unionByName, [
        find_by_key(wh, key, newest[key]).select(F.lit(key).alias("key_name"), F.col(key).alias("key_id"), "fact_id", "series", "date", "data")
        for key in KEYS])
