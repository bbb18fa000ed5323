"""Scalar column expressions: codes, calendar attributes, numbers and redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part widths of a series code after the two-letter prefix, in code order:
# seasonal, area, sector, measure. A dataset without sectors has width 0 there.
SEASONAL_WIDTH = 1
AREA_WIDTH = 7
SECTOR_WIDTH = 8
MEASURE_WIDTH = 2
PREFIX_WIDTH = 2

# A decimal number as text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that a missing value has one representation."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def series_code(prefix, seasonal, area, sector_part, measure) -> Column:
    """prefix + seasonal + area + sector part + measure, with no separator.

    ``concat`` (not ``concat_ws``) so that a NULL part makes the code NULL
    instead of silently shortening it.
    """
    return F.concat(*[_col(c) for c in (prefix, seasonal, area, sector_part, measure)])


def month_start(year: str | Column, month: str | Column) -> Column:
    """First instant of (year, month) as a zone-less timestamp."""
    return F.make_timestamp_ntz(_col(year), _col(month), F.lit(1), F.lit(0),
                                F.lit(0), F.lit(0))


def decimal_value(text: str | Column) -> Column:
    """Text read as a decimal number after trimming; NULL for '-' or non-numbers."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def calendar_attributes(date: str | Column) -> dict[str, Column]:
    """year, month and the full English month name of a date."""
    d = _col(date)
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
    }


def redact(text: str | Column, secrets: list[str], mask: str = "***") -> Column:
    """Replace every occurrence of each secret by ``mask`` (literal match)."""
    out = _col(text)
    for secret in secrets:
        out = F.replace(out, F.lit(secret), F.lit(mask))
    return out


def stamp_audit(df, column: str, run_ts) -> "DataFrame":
    """Set an audit timestamp column (retrieval_date, archivedate) to the run's time.

    ``run_ts`` is captured once per run by the caller, so every row of the
    run carries the same instant.
    """
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def tag_dataset(codes, prefix: str) -> "DataFrame":
    """Add the dataset prefix to a code list so that datasets can share a dimension."""
    return codes.withColumn("prefix", F.lit(prefix))


def series_prefix(series: str | Column) -> Column:
    """First two characters of a series code."""
    return F.substring(_col(series), 1, PREFIX_WIDTH)


def series_measure(series: str | Column) -> Column:
    """Last two characters of a series code."""
    s = _col(series)
    return F.substring(s, -MEASURE_WIDTH, MEASURE_WIDTH)


def series_area(series: str | Column) -> Column:
    """Characters 4 to 10 of a series code: the area part."""
    return F.substring(_col(series), PREFIX_WIDTH + SEASONAL_WIDTH + 1, AREA_WIDTH)


def utc_wall_clock(instant: str | Column) -> Column:
    """The UTC calendar time of an instant, as a zone-less timestamp (any session zone)."""
    local = _col(instant).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def utc_instant(wall_clock: str | Column) -> Column:
    """A zone-less timestamp read as UTC calendar time, as an instant (any session zone)."""
    local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(wall_clock))
    return local.cast("timestamp")


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a zone-less literal (folds to a constant)."""
    return month_start(F.lit(year), F.lit(1))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
