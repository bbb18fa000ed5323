"""Jobs over the registry and code lists: scans, universe, batches, dimensions, checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.operators import universe as uni
from seriesvault.operators.dimensions import (build_area,
                                              build_measure, build_sector, empty)
from seriesvault.functions.columns import nan_to_null
from seriesvault.operators.runs import complete_runs
from seriesvault.plans.model import CodeDimensions
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from seriesvault.sources.tables import CODE_LISTS, FolderInputs, Inputs

# Expected code width of each list, and whether its codes are all digits.
CODE_RULES = {"seasonal": (1, False), "measure": (2, True), "sector": (8, True), "area": (7, True)}


def registry_scan(spark: SparkSession, root: str) -> DataFrame:
    """The dataset registry, all text, columns matched by name."""
    return Inputs(spark, root).registry


def long_code_list(inputs: Inputs, kinds=("seasonal", "measure", "sector", "area")) -> DataFrame:
    """Every code list as (list, prefix, code, label) rows, repeats kept."""
    parts = []
    for kind in kinds:
        code, label = CODE_LISTS[kind]
        parts.append(inputs.code_list(kind).select(
            F.lit(kind).alias("list"), "prefix", F.col(code).alias("code"),
            F.col(label).alias("label")))
    return reduce(DataFrame.unionByName, parts)


def code_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """The four code lists of every dataset as one long list of codes and labels."""
    return long_code_list(Inputs(spark, root))


def universe_of(inputs: Inputs) -> DataFrame:
    return uni.series_universe(inputs.registry, inputs.code_list("seasonal"),
                               inputs.code_list("measure"), inputs.code_list("sector"),
                               inputs.code_list("area"))


def series_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every series code of every dataset with its zero-based request ordinal."""
    return universe_of(Inputs(spark, root))


def batch_series(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset's series in consecutive request batches of fifty."""
    return uni.batch_series(universe_of(Inputs(spark, root)))


def request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Series, requests and least time of a full extraction per dataset."""
    i = Inputs(spark, root)
    return uni.request_plan(i.registry, universe_of(i))


def decompose_series(spark: SparkSession, root: str) -> DataFrame:
    """Observed series codes split into their parts, with whether the lists know them."""
    i = Inputs(spark, root)
    return uni.decompose_series(i.observations, i.registry, i.code_list("sector"), universe_of(i))


def dim_area_build(spark: SparkSession, root: str) -> DataFrame:
    """Area dimension: one member per distinct (code, label, dataset)."""
    return build_area(empty(spark, schemas.DIM_AREA), Inputs(spark, root).code_list("area"))


def dim_measure_build(spark: SparkSession, root: str) -> DataFrame:
    """Measure dimension: one member per distinct (code, label, dataset)."""
    return build_measure(empty(spark, schemas.DIM_MEASURE),
                         Inputs(spark, root).code_list("measure"))


def dim_sector_build(spark: SparkSession, root: str) -> DataFrame:
    """Sector dimension, with a default member for datasets without sectors."""
    i = Inputs(spark, root)
    return build_sector(empty(spark, schemas.DIM_SECTOR), i.code_list("sector"), i.registry)


def write_dimensions(wh: Warehouse, inputs: Inputs) -> None:
    """Extend the four code dimensions of ``wh`` from ``inputs``' code lists.

    Each dimension is read at its newest version, extended insert-only and
    written as the next version; a rerun over the same lists adds nothing.
    Fails before it writes if a dataset lacks a list that it needs.
    """
    if missing := missing_lists(inputs).orderBy("prefix", "list").collect():
        raise ValueError("missing code lists: " + ", ".join(f"{r['prefix']} {r['list']}" for r in missing))
    current = {name: wh.read(name) for name in ("dim_series", "dim_area", "dim_measure",
                                                 "dim_sector")}
    built = CodeDimensions(inputs, current).tables()
    for name, df in built.items():
        versions = wh.versions(name)
        wh.write(name, df, (versions[-1] + 1) if versions else 0)


def build_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Build series, area, measure and sector dimensions; return the series dimension."""
    wh = Warehouse(spark, new_work_dir(spark, "dimensions"))
    write_dimensions(wh, Inputs(spark, root))
    return wh.read("dim_series")


def dimension_members(wh: Warehouse) -> DataFrame:
    """The members of all four code dimensions in one table; series have no label."""
    columns = {"series": ("series_id", "series_code", None), **{k: (f"{k}_id", *CODE_LISTS[k]) for k in ("area", "measure", "sector")}}
    return reduce(DataFrame.unionByName, [
        wh.read(f"dim_{name}").select(
            F.lit(name).alias("dimension"), F.col(member).alias("member_id"), "prefix", F.col(code).alias("code"),
            (F.col(label) if label else F.lit(None).cast("string")).alias("label"))
        for name, (member, code, label) in columns.items()])


def build_dimensions_from_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Build all four dimensions from a registry file and a folder of code list files per dataset."""
    wh = Warehouse(spark, new_work_dir(spark, "folders"))
    write_dimensions(wh, FolderInputs(spark, folder))
    return dimension_members(wh)


def extend_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Build over datasets EH and UA, then over all: existing ids never change."""
    wh = Warehouse(spark, new_work_dir(spark, "extend"))
    first = _RestrictedInputs(spark, root, ["EH", "UA"])
    write_dimensions(wh, first)
    write_dimensions(wh, Inputs(spark, root))
    return wh.read("dim_series").select("series_id", "series_code", "prefix", "sector_code",
                                        "measure_code")


class _RestrictedInputs(Inputs):
    """Inputs seen through a subset of the registry's datasets."""

    def __init__(self, spark, root, prefixes):
        super().__init__(spark, root)
        self._prefixes = prefixes

    @property
    def registry(self) -> DataFrame:
        return super().registry.where(F.col("prefix").isin(self._prefixes))

    def code_list(self, kind: str) -> DataFrame:
        return super().code_list(kind).where(F.col("prefix").isin(self._prefixes))


def relabelled(codes: DataFrame) -> DataFrame:
    """(list, prefix, code) with more than one distinct label; NULL counts as one."""
    distinct = codes.select("list", "prefix", "code", "label").distinct()
    grouped = distinct.groupBy("list", "prefix", "code").agg(
        F.count(F.lit(1)).cast("int").alias("n_labels"),
        F.sort_array(F.collect_list(F.struct("label"))).alias("_labels"))
    return (grouped.where(F.col("n_labels") > 1)
            .select("list", "prefix", "code", "n_labels",
                    F.transform("_labels", lambda x: x["label"]).alias("labels")))


def relabelled_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes carrying more than one label within a dataset's measure, sector or area list."""
    return relabelled(long_code_list(Inputs(spark, root), ("measure", "sector", "area")))


def _repeats(inputs: Inputs, kind: str) -> DataFrame:
    """(list, prefix, code, label, _n): the most times any full row of it repeats."""
    code, label = CODE_LISTS[kind]
    rows = inputs.code_list(kind)
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy("prefix", F.col(code).alias("code"), F.col(label).alias("label")).agg(
        F.max("_c").alias("_n")).select(F.lit(kind).alias("list"), "prefix", "code", "label", "_n")


def missing_lists(inputs: Inputs) -> DataFrame:
    """``(list, prefix)`` for each dataset without rows in a list that it needs; only sectors may be absent."""
    needed = F.explode(F.array(*map(F.lit, ("seasonal", "measure", "area")))).alias("list")
    present = long_code_list(inputs).select("list", "prefix").distinct()
    return inputs.registry.select(needed, "prefix").join(present, ["list", "prefix"], "left_anti")


def code_list_problems(inputs: Inputs) -> DataFrame:
    """Every rule each listed code breaks, one row per (list, prefix, code, label, problem)."""
    codes = long_code_list(inputs)
    registry = inputs.registry.select("prefix")
    width = F.create_map(*[x for k, (w, _) in CODE_RULES.items() for x in (F.lit(k), F.lit(w))])
    digits = F.create_map(*[x for k, (_, d) in CODE_RULES.items() for x in (F.lit(k), F.lit(d))])
    copies = reduce(DataFrame.unionByName, [_repeats(inputs, kind) for kind in CODE_RULES])
    labels = (codes.select("list", "prefix", "code", "label").distinct()
              .groupBy("list", "prefix", "code").agg(F.count(F.lit(1)).alias("_nl")))
    known = registry.withColumn("_known", F.lit(True))
    checked = (copies.join(labels, ["list", "prefix", "code"])
               .join(known, "prefix", "left"))
    rules = [
        ("width", F.length("code") != width[F.col("list")]),
        ("not_digits", digits[F.col("list")] & ~F.col("code").rlike("^[0-9]*$")),
        ("null_label", F.col("label").isNull()),
        ("padded_label", F.col("label").rlike(r"^\s|\s$")),
        ("repeated", F.col("_n") > 1),
        ("relabelled", F.col("_nl") > 1),
        ("unknown_prefix", F.col("_known").isNull()),
    ]
    flagged = checked.withColumn("_problems", F.array(*[
        F.when(cond, F.lit(name)) for name, cond in rules]))
    per_code = (flagged.select("list", "prefix", "code", "label",
                               F.explode("_problems").alias("problem"))
                .where(F.col("problem").isNotNull()))
    missing = (missing_lists(inputs)
               .select("list", "prefix", F.lit(None).cast("string").alias("code"),
                       F.lit(None).cast("string").alias("label"),
                       F.lit("missing_list").alias("problem")))
    return per_code.unionByName(missing).distinct()


def validate_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Check the code lists before a dimension build; report every broken rule."""
    return code_list_problems(Inputs(spark, root))


def unknown_series(spark: SparkSession, root: str) -> DataFrame:
    """Staged series codes that no code list produces."""
    i = Inputs(spark, root)
    known = CodeDimensions(i).series.select(F.col("series_code").alias("series"))
    staged = i.observations.groupBy("series").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("run_id").alias("runs"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return staged.join(known, "series", "left_anti")


def unobserved(inputs: Inputs, universe: DataFrame) -> DataFrame:
    """Universe series no complete run delivered a value for."""
    held = (inputs.observations.where(nan_to_null("data").isNotNull())
            .select("run_id", F.col("series").alias("series_code")).distinct())
    delivered = (held.join(complete_runs(inputs.load_runs).select("run_id"), "run_id", "left_semi")
                 .select("series_code").distinct())
    return universe.join(delivered, "series_code", "left_anti")


def unobserved_series(spark: SparkSession, root: str) -> DataFrame:
    """Series of the universe that no complete run has delivered a value for."""
    i = Inputs(spark, root)
    dim = CodeDimensions(i).series
    return unobserved(i, dim).select("series_code", "prefix", "series_id")


def universe_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: universe size, how many series have data, and the share."""
    i = Inputs(spark, root)
    dim = CodeDimensions(i).series
    sizes = dim.groupBy("prefix").agg(F.count(F.lit(1)).alias("universe"))
    missing = unobserved(i, dim).groupBy("prefix").agg(F.count(F.lit(1)).alias("_missing"))
    out = (i.registry.select("prefix").join(sizes, "prefix", "left").join(missing, "prefix", "left")
           .fillna(0, ["universe", "_missing"]))
    observed = F.col("universe") - F.col("_missing")
    return out.select("prefix", F.col("universe").cast("long"), observed.cast("long").alias("observed"),
                      F.when(F.col("universe") > 0, observed / F.col("universe")).alias("share"))


