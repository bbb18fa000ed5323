"""The warehouse as a function of the staged history.

:class:`HistoryModel` derives, lazily and without writing, everything a
run-by-run load would have produced from a set of staged rows: the four code
dimensions, the calendar, the fact with its five keys and ids, and the
archive of revised values. Jobs and the :mod:`seriesvault.plans.warehouse`
writer share it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.operators import dimensions as dims
from seriesvault.operators.keys import assign_keys, max_id
from seriesvault.operators.revisions import (consecutive_vintages, fold_cells,
                                             fold_vintages, value_revisions)
from seriesvault.operators.runs import CELL, RUN_ORDER, run_cells, staged_rows
from seriesvault.sources.tables import Inputs

# Order in which run-by-run loads would have met the cells.
FACT_ORDER = ["first_at", "first_run", *CELL]


class CodeDimensions:
    """The series, area, measure and sector dimensions built from the code lists."""

    def __init__(self, inputs: Inputs, existing: dict[str, DataFrame] | None = None):
        self.inputs = inputs
        spark = inputs.spark
        existing = existing or {}
        self._existing = {name: existing.get(name, dims.empty(spark, schema))
                          for name, schema in [("dim_series", schemas.DIM_SERIES),
                                               ("dim_area", schemas.DIM_AREA),
                                               ("dim_measure", schemas.DIM_MEASURE),
                                               ("dim_sector", schemas.DIM_SECTOR)]}

    @cached_property
    def series(self) -> DataFrame:
        i = self.inputs
        return dims.build_series(self._existing["dim_series"], i.registry,
                                 i.code_list("seasonal"), i.code_list("measure"),
                                 i.code_list("sector"), i.code_list("area"))

    @cached_property
    def area(self) -> DataFrame:
        return dims.build_area(self._existing["dim_area"], self.inputs.code_list("area"))

    @cached_property
    def measure(self) -> DataFrame:
        return dims.build_measure(self._existing["dim_measure"], self.inputs.code_list("measure"))

    @cached_property
    def sector(self) -> DataFrame:
        return dims.build_sector(self._existing["dim_sector"], self.inputs.code_list("sector"),
                                 self.inputs.registry)

    @cached_property
    def key_map(self) -> DataFrame:
        return dims.code_key_map(self.series, self.area, self.measure, self.sector)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_series": self.series, "dim_area": self.area,
                "dim_measure": self.measure, "dim_sector": self.sector}


class HistoryModel:
    """Fact, archive and calendar implied by folding staged rows in run order.

    ``rows`` defaults to the observation rows of complete runs; pass another
    frame with the same columns (run_id, batch_id, line_no, series, date,
    data, started_at) to fold a different set of runs. Months in ``calendar``,
    an earlier ``dim_date``, keep their ids.
    """

    def __init__(self, inputs: Inputs, rows: DataFrame | None = None,
                 code_dims: CodeDimensions | None = None, folded: DataFrame | None = None,
                 cells: DataFrame | None = None, calendar: DataFrame | None = None):
        self.inputs = inputs
        self._calendar = calendar
        self._rows = rows
        self._folded = folded
        self._cells = cells
        self._materialised = False
        self.code_dims = code_dims or CodeDimensions(inputs)

    @cached_property
    def rows(self) -> DataFrame:
        """The staged rows: observations of complete runs unless given."""
        if self._rows is not None:
            return self._rows
        return staged_rows(self.inputs.observations, self.inputs.load_runs)

    @cached_property
    def cells(self) -> DataFrame:
        """Each run's value per (series, date); given directly when kept by a stream."""
        if self._cells is not None:
            return self._cells
        return run_cells(self.rows)

    def materialise(self) -> "HistoryModel":
        """Keep the per-run cell values for the several writes of one job.

        Call before using the model's tables, and :meth:`release` after the
        job's writes. The fold is then derived from the kept values instead
        of re-aggregating the raw rows for each write, and is kept too, since
        the calendar, the archive's keys and the fact all start from it. Lost
        blocks are simply recomputed: both are deterministic aggregations.
        """
        self.cells.persist(StorageLevel.MEMORY_AND_DISK)
        self._materialised = True
        self.folded.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def release(self) -> None:
        if self._materialised:
            self.folded.unpersist()
            self.cells.unpersist()
            self._materialised = False

    @cached_property
    def pairs(self) -> DataFrame:
        """Each run's value beside the previous holding run's value."""
        return consecutive_vintages(self.cells)

    @cached_property
    def folded(self) -> DataFrame:
        """One row per cell: series, date, data, first_at, first_run, last_at, last_run.

        Given directly when the fold was maintained elsewhere (by a stream).
        """
        if self._folded is not None:
            return self._folded
        if self._materialised or self._cells is not None:
            return fold_vintages(self.cells)
        return fold_cells(self.rows)

    @cached_property
    def dim_date(self) -> DataFrame:
        calendar = self._calendar
        if calendar is None:
            calendar = dims.empty(self.inputs.spark, schemas.DIM_DATE)
        return dims.extend_dates(calendar, self._dated)

    @property
    def _dated(self) -> DataFrame:
        """Rows with their date and run; the fold only where it is kept anyway."""
        if self._materialised or self._folded is not None:
            return self.folded
        rows = self.cells if self._cells is not None else self.rows
        return rows.select("date", F.col("started_at").alias("first_at"), F.col("run_id").alias("first_run"))

    @cached_property
    def keyed(self) -> DataFrame:
        """Folded cells with their five keys (no fact_id yet)."""
        return self._with_keys(self.folded)

    @cached_property
    def fact(self) -> DataFrame:
        """One row per cell: latest value, five keys, id by (first run, series, date)."""
        return self._with_keys(self.numbered_values).select(*schemas.FACT_COLUMNS)

    def _with_keys(self, cells: DataFrame) -> DataFrame:
        return dims.lookup_keys(cells, self.code_dims.key_map, self.dim_date)

    @cached_property
    def numbered_values(self) -> DataFrame:
        """The fact without its five keys, for jobs that don't return them: fact_id, series, date, data, retrieval_date."""
        values = self.folded.select(*CELL, "data", "first_at", "first_run")
        return assign_keys(values, FACT_ORDER, "fact_id").select(
            "fact_id", *CELL, "data", F.col("first_at").alias("retrieval_date"))

    @cached_property
    def applied_fact(self) -> DataFrame:
        """The fact with the last run that delivered each cell, so that later loads know their place."""
        numbered = assign_keys(self.folded, FACT_ORDER, "fact_id")  # without keys, which would only be moved along
        return self._with_keys(numbered).withColumnsRenamed({"first_at": "retrieval_date", "last_at": "applied_at", "last_run": "applied_run"}).select(
            *schemas.APPLIED_FACT.fieldNames())

    @cached_property
    def archive(self) -> DataFrame:
        """Every value a later run revised (both values present and different)."""
        return self._numbered_revisions(self._revised, 0)

    def archive_beyond(self, archive: DataFrame) -> DataFrame:
        """The revisions that ``archive`` lacks, with ids above its maximum."""
        held = archive.select("series", "date", "archivedate")
        return self._numbered_revisions(
            self._revised.join(held, ["series", "date", "archivedate"], "left_anti"),
            max_id(archive, "archive_id"))

    @staticmethod
    def _numbered_revisions(revised: DataFrame, start) -> DataFrame:
        order = ["archivedate", "_run", "series", "date"]
        return assign_keys(revised, order, "archive_id", start=start).select(*schemas.ARCHIVE_COLUMNS)

    @property
    def _revised(self) -> DataFrame:
        # A cell's first run is found where its vintages are.
        first = F.first("started_at").over(Window.partitionBy(*CELL).orderBy(*RUN_ORDER))
        revised = value_revisions(self.pairs.withColumn("retrieval_date", first)).select(
            "series", "date", F.col("prev_data").alias("data"),
            F.col("started_at").alias("archivedate"), F.col("run_id").alias("_run"), "retrieval_date")
        # Only revised cells get keys.
        return dims.lookup_keys(revised, self.code_dims.key_map, self.dim_date)

    def fact_with_prior_ids(self, prior: DataFrame) -> DataFrame:
        """This fact, keeping ``prior``'s fact_id for cells it already had.

        Cells new relative to ``prior`` get ids above its maximum, by
        (first run order, series, date).
        """
        # Cells lie where the fold put them, so only the prior ids move; keys follow once all cells have an id.
        cells = self.folded.select(*CELL, "data", "first_at", "first_run")
        with_old = cells.join(prior.select(*CELL, "fact_id"), CELL, "left")
        old = with_old.where(F.col("fact_id").isNotNull())
        new = assign_keys(with_old.where(F.col("fact_id").isNull()).drop("fact_id"),
                          FACT_ORDER, "fact_id",
                          start=max_id(prior, "fact_id"))
        cols = ["fact_id", *CELL, "data", F.col("first_at").alias("retrieval_date")]
        keyed = self._with_keys(old.select(*cols).unionByName(new.select(*cols)))
        return keyed.select(*[c for c in schemas.FACT_COLUMNS if c != "retrieval_date"], "retrieval_date")
