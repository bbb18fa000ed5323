"""Stored JSON responses: decoding into observations, and dead letters for failures.

A response row is one request: its run, batch, requested series and year
range, and either a JSON payload or an error. Payloads are parsed once with
``from_json`` against a fixed schema; a payload that is not valid JSON sets
the schema's ``_corrupt_record`` field and the request counts as failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesvault.functions.columns import decimal_value, month_start, redact
from seriesvault.schemas import PAYLOAD

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``_parsed`` (decoded payload) and ``outcome``: 'ok', 'error' or 'malformed'."""
    parsed = responses.withColumn("_parsed", F.from_json("payload", PAYLOAD, _JSON_OPTIONS))
    valid = (F.col("payload").isNotNull() & F.col("_parsed").isNotNull()
             & F.col("_parsed._corrupt_record").isNull())
    outcome = (F.when(F.col("error").isNotNull(), "error")
               .when(~valid, "malformed").otherwise("ok"))
    return parsed.withColumn("outcome", outcome)


def decode_points(parsed: DataFrame, keep=("run_id", "batch_id")) -> DataFrame:
    """One row per point of every good payload.

    ``position`` is the point's zero-based place among all points of its
    payload, series by series; ``data`` is the value read as a decimal
    number (NULL for '-' or any non-number); ``footnote`` the optional note.
    """
    good = parsed.where(F.col("outcome") == "ok")
    points = F.flatten(F.transform(
        F.coalesce(F.col("_parsed.series"), F.array()),
        lambda s: F.transform(F.coalesce(s["points"], F.array()),
                              lambda p: F.struct(s["id"].alias("series"), p.alias("p")))))
    exploded = good.select(*keep, F.posexplode(points).alias("position", "_pt"))
    p = F.col("_pt.p")
    return exploded.select(
        *keep, F.col("position").cast("int"), F.col("_pt.series").alias("series"),
        month_start(p["year"], p["month"]).alias("date"),
        decimal_value(p["value"]).alias("data"), p["note"].alias("footnote"),
        p["year"].alias("_year"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """(run_id, batch_id, position, series, date, data, footnote) of every good payload."""
    return decode_points(parse_responses(responses)).drop("_year")


def dead_letters(parsed: DataFrame, secrets: list[str]) -> DataFrame:
    """One row per series of each failed request, with the redacted error.

    ``reason`` is 'error' when the request reported one, 'malformed' when
    the payload is not valid JSON (then ``error`` is NULL). Every secret is
    masked, so no output value contains it.
    """
    failed = parsed.where(F.col("outcome") != "ok")
    error = F.when(F.col("outcome") == "error", redact("error", secrets))
    return failed.select(
        "prefix", "run_id", "batch_id", F.explode("series").alias("series"),
        "start_year", "end_year", F.col("outcome").alias("reason"), error.alias("error"))
