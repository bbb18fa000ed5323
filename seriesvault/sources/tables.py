"""Scans of the input tables: registry, code lists, runs, observations, responses.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy; filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.functions.columns import tag_dataset

# Columns of each code list, as (code column, label column).
CODE_LISTS = {
    "seasonal": ("seasonal_code", "seasonal_text"),
    "measure": ("measure_code", "measure_text"),
    "sector": ("sector_code", "sector_text"),
    "area": ("area_code", "area_text"),
}

REGISTRY_COLUMNS = ["prefix", "prefix_desc", "prefix_long"]
AREA_COLUMNS = ["prefix", "area_type_code", "area_code", "area_text", "state",
                "state_id", "area_fips_id"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The dataset registry with an explicit all-text schema, columns by name."""
    df = read_table(spark, root, "datasets")
    return df.select(*[F.col(c).cast("string").alias(c) for c in REGISTRY_COLUMNS])


def read_code_list(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """One code list as stored: text codes keep leading zeros, repeats are kept."""
    code, label = CODE_LISTS[kind]
    df = read_table(spark, root, f"{kind}_codes")
    if kind == "area":
        return df.select(
            F.col("prefix").cast("string"), F.col("area_type_code").cast("int"),
            *[F.col(c).cast("string") for c in AREA_COLUMNS[2:]])
    return df.select(F.col("prefix").cast("string"), F.col(code).cast("string"),
                     F.col(label).cast("string"))


#: Values come back as they were written: text may hold quotes (doubled), commas and line breaks, "" is empty, and nothing at all is NULL, for which no other text must stand.
CSV_OPTIONS = {"header": True, "inferSchema": False, "multiLine": True, "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "\0",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).csv(path)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry from CSV: every column read as text and selected by header name."""
    return read_csv(spark, path).select(*REGISTRY_COLUMNS)


def read_code_list_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A code list from CSV without type inference, so '01' stays '01'."""
    df = read_csv(spark, path)
    if kind == "area":
        return df.select(F.col("area_type_code").cast("int"),
                         *[F.col(c) for c in AREA_COLUMNS[2:]])
    return df.select(*CODE_LISTS[kind])


def _list_names(spark: SparkSession, folder: str) -> dict[str, str]:
    """File names in ``folder`` keyed by their lower-case form."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"dataset folder {folder} does not exist")
    return {s.getPath().getName().lower(): s.getPath().toString() for s in fs.listStatus(path)}


def read_dataset_folder(spark: SparkSession, folder: str, prefix: str) -> dict[str, DataFrame]:
    """The code lists of one dataset stored as ``<kind>_codes.csv`` files in ``folder``.

    File names are matched ignoring case. The seasonal, measure and area
    lists are required and a missing one is named in the error; the sector
    list is optional (a dataset without sectors). An absent or empty sector
    list both lead to the default sector member when dimensions are built,
    while an unreadable one fails. Every list is tagged with ``prefix`` so
    that datasets can share one dimension.
    """
    names = _list_names(spark, folder)
    lists = {}
    for kind in CODE_LISTS:
        path = names.get(f"{kind}_codes.csv")
        if path is None:
            if kind == "sector":
                continue
            raise FileNotFoundError(f"dataset {prefix}: no {kind} code list in {folder}")
        lists[kind] = tag_dataset(read_code_list_csv(spark, path, kind), prefix)
    return lists


@dataclass
class Inputs:
    """Lazy handles on every input table under one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def registry(self) -> DataFrame:
        return read_registry(self.spark, self.root)

    def code_list(self, kind: str) -> DataFrame:
        return read_code_list(self.spark, self.root, kind)

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")


class OtherDatasets(Inputs):
    """The same inputs without one dataset, as they were before it was added."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        super().__init__(spark, root)
        self._prefix = prefix

    @property
    def registry(self) -> DataFrame:
        return super().registry.where(F.col("prefix") != self._prefix)

    def code_list(self, kind: str) -> DataFrame:
        return super().code_list(kind).where(F.col("prefix") != self._prefix)


class FolderInputs(Inputs):
    """Registry and code lists from files: ``registry.csv`` and a folder per dataset, named by its prefix.

    Every dataset's lists are looked up at once, so a missing one shows before anything
    is built. A registry names few datasets.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"))
        prefixes = [r["prefix"] for r in self.registry.select("prefix").collect()]
        self._lists = [read_dataset_folder(spark, f"{self.root}/{p}", p) for p in prefixes]

    @property
    def registry(self) -> DataFrame:
        return read_registry_csv(self.spark, f"{self.root}/registry.csv")

    def code_list(self, kind: str) -> DataFrame:
        code, label = CODE_LISTS[kind]
        found = [x[kind] for x in self._lists if kind in x]
        if not found:
            return self.spark.createDataFrame([], f"prefix string, {code} string, {label} string")
        return reduce(DataFrame.unionByName, found)
