"""Jobs over stored responses: decoding, dead letters, extraction and refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault import schemas
from seriesvault.functions.years import validate_years
from seriesvault.operators import universe as uni
from seriesvault.operators.dimensions import lookup_keys
from seriesvault.operators.keys import assign_keys
from seriesvault.operators.revisions import collapse_staging, detect_revisions as detect
from seriesvault.operators.revisions import upsert_fact as upsert
from seriesvault.operators.runs import complete_runs, latest_runs, run_cells
from seriesvault.plans.catalog import universe_of
from seriesvault.plans.model import CodeDimensions, HistoryModel
from seriesvault.plans.warehouse import Warehouse
from seriesvault.session import new_work_dir
from seriesvault.sources import responses as resp
from seriesvault.sources.tables import Inputs

# Access key of the stored demo responses' source; it must never be copied out.
ACCESS_KEYS = ["zz-demo-key-0000-not-real-7c41"]

_ROW_COLUMNS = ["run_id", "batch_id", "line_no", "series", "date", "data", "started_at",
                "earliness"]


def decode_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored JSON response decoded into dated numeric observations."""
    return resp.decode_responses(Inputs(spark, root).responses)


def parsed_dead_letters(inputs: Inputs) -> DataFrame:
    """One row per series of each failed request, error redacted."""
    return resp.dead_letters(resp.parse_responses(inputs.responses), ACCESS_KEYS)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Every series of each failed request, written as a table, error redacted."""
    letters = parsed_dead_letters(Inputs(spark, root))
    path = new_work_dir(spark, "dead_letters")
    letters.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.DEAD_LETTERS).parquet(path)


def retry_batches(spark: SparkSession, root: str) -> DataFrame:
    """Failed series fed back into new request batches of fifty, each exactly once."""
    letters = parsed_dead_letters(Inputs(spark, root))
    return uni.batch_codes(letters.select("prefix", "series"))


def parsed_responses(inputs: Inputs, runs: DataFrame) -> DataFrame:
    """The responses of ``runs`` with their payloads parsed."""
    return resp.parse_responses(inputs.responses.join(
        runs.select("run_id", "started_at"), "run_id"))


def decoded_rows(inputs: Inputs, runs: DataFrame) -> DataFrame:
    """Good-payload points of ``runs`` as staged rows (see :func:`asked_rows`)."""
    return asked_rows(parsed_responses(inputs, runs))


def asked_rows(parsed: DataFrame) -> DataFrame:
    """Points of parsed payloads as staged rows (position as line_no).

    Points outside the years that their request asked for are dropped.
    """
    parsed = parsed.withColumn("earliness", -F.unix_micros("requested_at"))
    points = resp.decode_points(parsed, keep=("run_id", "batch_id", "started_at",
                                              "start_year", "end_year", "earliness"))
    asked = F.year("date").between(F.col("start_year"), F.col("end_year"))
    return points.where(asked).withColumnRenamed("position", "line_no")


def complete_response_rows(inputs: Inputs) -> DataFrame:
    """Decoded rows of every complete run found in the responses."""
    runs = complete_runs(inputs.load_runs)
    return decoded_rows(inputs, runs).select(*_ROW_COLUMNS)


def _union_model(inputs: Inputs, extra: DataFrame,
                 base: HistoryModel | None = None,
                 calendar: DataFrame | None = None) -> HistoryModel:
    """The history of ``base`` (staged observations by default) plus ``extra`` rows.

    The extra rows belong to other runs than the base's, so the per-run cell
    values of the union are the base's plus those of the extra rows.
    """
    base = base or HistoryModel(inputs)
    cells = base.cells.unionByName(run_cells(extra))
    return HistoryModel(inputs, code_dims=base.code_dims, cells=cells, calendar=calendar)


def latest_complete_runs(inputs: Inputs, prefix: str) -> DataFrame:
    """The last complete run of ``prefix`` with responses; all runs tied on started_at."""
    runs = (complete_runs(inputs.load_runs).where(F.col("prefix") == prefix)
            .join(inputs.responses.select("run_id").distinct(), "run_id", "left_semi"))
    return latest_runs(runs, ["prefix"])


def extract_rows(inputs: Inputs, prefix: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Staging rows of ``prefix``'s latest complete run, decoded from its responses.

    Points outside the request's years (and outside ``years``, when given)
    are dropped. Columns: incubator_id, run_id, series, data, date, retrieval_date,
    plus batch_id, line_no and started_at for folding.
    """
    return _numbered_rows(parsed_responses(inputs, latest_complete_runs(inputs, prefix)), years)


def _numbered_rows(parsed: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    rows = asked_rows(parsed)
    if years is not None:
        rows = rows.where(F.year("date").between(years[0], years[1]))
    numbered = assign_keys(rows, ["run_id", "batch_id", "series", "date"], "incubator_id")
    return numbered.withColumn("retrieval_date", F.col("started_at"))


EXTRACT_COLUMNS = ["incubator_id", "run_id", "series", "data", "date", "retrieval_date"]


def _stage(wh: Warehouse, inputs: Inputs, prefix: str, run: int,
           years: tuple[int, int] | None = None) -> DataFrame:
    """Decode once, then replace staging and write the dead letters of the run."""
    parsed = parsed_responses(inputs, latest_complete_runs(inputs, prefix)).persist()
    try:
        wh.write("dead_letters", resp.dead_letters(parsed, ACCESS_KEYS), run)
        staged = _numbered_rows(parsed, years)  # numbering keeps the rows, so the payloads can go
        wh.write("staging", schemas.conform(staged, schemas.STAGING), run)
    finally:
        parsed.unpersist()
    return staged


def extract_dataset(spark: SparkSession, root: str, prefix: str = "WH") -> DataFrame:
    """Staging rows of one dataset's latest complete run; failures to dead letters."""
    inputs = Inputs(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "extract"))
    staged = _stage(wh, inputs, prefix, wh.next_run())
    return staged.select(*EXTRACT_COLUMNS)


def resume_extract(spark: SparkSession, root: str) -> DataFrame:
    """Requests still to make for datasets whose last run in responses was stopped."""
    i = Inputs(spark, root)
    runs = i.load_runs.join(i.responses.select("run_id").distinct(), "run_id", "left_semi")
    last = latest_runs(runs.select("run_id", "prefix", "status", "started_at"), ["prefix"])
    last = last.groupBy("prefix").agg(F.max_by("status", "run_id").alias("status"))
    stopped_prefixes = last.where(F.col("status") == "stopped").select("prefix")
    stopped_runs = runs.where(F.col("status") == "stopped").select("run_id")
    requested = (i.responses.join(stopped_runs, "run_id", "left_semi")
                 .select("prefix", F.explode("series").alias("series")))
    universe = universe_of(i).join(stopped_prefixes, "prefix", "left_semi")
    return uni.rebatch_remaining(universe, requested)


def lookup_series_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """series_id and date_id of every decoded response row; unmatched stay NULL."""
    i = Inputs(spark, root)
    model = HistoryModel(i)
    rows = resp.decode_responses(i.responses)
    keyed = lookup_keys(rows, model.code_dims.series.select("series_code", "series_id"),
                        model.dim_date)
    return keyed.select("run_id", "batch_id", "position", "series", "date", "data",
                        "series_id", "date_id")


def lookup_code_keys(spark: SparkSession, root: str) -> DataFrame:
    """Area, measure and sector ids of decoded rows, via the series dimension."""
    i = Inputs(spark, root)
    rows = resp.decode_responses(i.responses)
    keyed = lookup_keys(rows, CodeDimensions(i).key_map)
    return keyed.select("run_id", "batch_id", "position", "series", "series_id", "area_id",
                        "measure_id", "sector_id")


def _newest_staging(i: Inputs) -> DataFrame:
    rows = complete_response_rows(i)
    return collapse_staging(rows, ["started_at", "run_id", "batch_id", "line_no", "earliness"])


def _detect(spark: SparkSession, root: str, null_safe: bool) -> DataFrame:
    i = Inputs(spark, root)
    fact = HistoryModel(i).numbered_values
    found = detect(fact, _newest_staging(i), null_safe=null_safe)
    return found.select("fact_id", "series", "data", "date", "retrieval_date", "new_data")


def detect_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows the newest complete runs restate with a different value."""
    return _detect(spark, root, null_safe=False)


def detect_revisions_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """As detect_revisions, counting changes between a value and NULL too."""
    return _detect(spark, root, null_safe=True)


def upsert_fact(spark: SparkSession, root: str) -> DataFrame:
    """The collapsed newest staging upserted into the current fact."""
    i = Inputs(spark, root)
    fact = HistoryModel(i).numbered_values
    run_ts = complete_response_rows(i).agg(F.max("started_at")).first()[0]
    return upsert(fact, _newest_staging(i), run_ts)


def _write_refresh(wh: Warehouse, model: HistoryModel, fact: DataFrame, run: int,
                   stop_before_fact: bool = False) -> None:
    wh.write("archive", model.archive_beyond(wh.read("archive", before=run)), run)
    if stop_before_fact:
        raise InterruptedError(f"run {run} stopped before writing its fact")
    wh.write("dim_date", model.dim_date, run)
    wh.commit_fact(fact, run)


def refresh_warehouse(wh: Warehouse, root: str, stop_before_fact: bool = False) -> None:
    """Bring ``wh`` up to date with the staged history and stored responses in ``root``.

    Rows that the warehouse has keep their ids, and only revisions that its
    archive lacks are appended, so a repeated refresh changes nothing. Runs count
    in the order they started: one that arrives late can't undo newer values.
    """
    i = Inputs(wh.spark, root)
    prior = HistoryModel(i).materialise()
    try:
        run = wh.next_run()
        if wh.committed_runs():
            known, calendar = wh.read("fact", before=run), wh.read("dim_date", before=run)
        else:
            known, calendar = prior.numbered_values, prior.dim_date
        model = _union_model(i, complete_response_rows(i), base=prior,
                             calendar=calendar).materialise()
        parsed = resp.parse_responses(i.responses.join(
            complete_runs(i.load_runs).select("run_id"), "run_id"))
        wh.write("dead_letters", resp.dead_letters(parsed, ACCESS_KEYS), run)
        try:
            _write_refresh(wh, model, model.fact_with_prior_ids(known), run,
                           stop_before_fact)
        finally:
            model.release()
    finally:
        prior.release()


def refresh_latest(spark: SparkSession, root: str) -> DataFrame:
    """Apply the newest complete runs from stored responses on top of the staged history.

    Revisions are archived, the calendar extended, keys resolved and the fact
    upserted; existing cells keep their fact_id and new cells get ids above
    the previous maximum.
    """
    wh = Warehouse(spark, new_work_dir(spark, "refresh"))
    refresh_warehouse(wh, root)
    return wh.read("fact")


def refresh_restart(spark: SparkSession, root: str) -> DataFrame:
    """Refresh stopped between its archive and fact writes, then rerun; return the archive.

    The stopped run's archive folder is never visible (its fact was not
    committed) and the rerun replaces it, so each revision is archived once.
    """
    wh = Warehouse(spark, new_work_dir(spark, "restart"))
    try:
        refresh_warehouse(wh, root, stop_before_fact=True)
    except InterruptedError:
        pass
    refresh_warehouse(wh, root)
    return wh.read("archive")


RUN_DATASET_TODAY = dt.date(2026, 12, 31)


def run_dataset(spark: SparkSession, root: str, prefix: str = "UA", start_year: int = 2025,
                end_year: int = 2026, today: dt.date = RUN_DATASET_TODAY) -> DataFrame:
    """Validate the years, extract one dataset's latest complete run, refresh the fact.

    Cells and months of the staged history keep their ids.
    """
    years = validate_years(start_year, end_year, today)
    i = Inputs(spark, root)
    wh = Warehouse(spark, new_work_dir(spark, "run"))
    run = wh.next_run()
    staged = _stage(wh, i, prefix, run, years)
    prior = HistoryModel(i).materialise()
    try:
        model = _union_model(i, staged.select(*_ROW_COLUMNS), base=prior,
                             calendar=prior.dim_date).materialise()
        try:
            _write_refresh(wh, model, model.fact_with_prior_ids(prior.numbered_values), run)
        finally:
            model.release()
    finally:
        prior.release()
    return wh.read("fact")
