"""Adding a dataset to a running warehouse whose observations came before its code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.operators.dimensions import code_key_map
from seriesvault.plans.catalog import write_dimensions
from seriesvault.plans.history import build_history
from seriesvault.plans.warehouse import Warehouse
from seriesvault.sources.tables import Inputs, OtherDatasets

CODE_KEYS = ["series_id", "area_id", "sector_id", "measure_id"]


def fill_missing_keys(fact: DataFrame, key_map: DataFrame) -> DataFrame:
    """``fact`` with the keys of rows whose series had none and is in ``key_map`` now; all else stays."""
    found = key_map.select(F.col("series_code").alias("series"), *[F.col(k).alias(f"_{k}") for k in CODE_KEYS])
    filled = {k: F.when(F.col("series_id").isNull(), F.col(f"_{k}")).otherwise(F.col(k)) for k in CODE_KEYS}
    return fact.join(found, "series", "left").select(*[filled.get(c, F.col(c)).alias(c) for c in fact.columns])


def add_datasets(wh: Warehouse, inputs: Inputs) -> None:
    """Extends the dimensions of ``wh`` by what is new in the lists, then gives the fact's rows the keys they lacked.

    Ids, data and the archive stay; repeating it changes nothing.
    """
    write_dimensions(wh, inputs)
    run = wh.next_run()
    key_map = code_key_map(*[wh.read(f"dim_{name}") for name in ("series", "area", "measure", "sector")])
    wh.write("archive", wh.read("archive", before=run).limit(0), run)  # a stopped run's archive must not count with this one
    wh.commit_fact(fill_missing_keys(wh.read("fact", before=run, schema=schemas.APPLIED_FACT), key_map), run)


def onboard_dataset(spark: SparkSession, root: str, prefix: str = "EH") -> DataFrame:
    """Builds the warehouse as it was before ``prefix`` had code lists, then adds these; returns the fact."""
    wh = build_history(spark, root, "onboard", OtherDatasets(spark, root, prefix))
    add_datasets(wh, Inputs(spark, root))
    return wh.read("fact")
