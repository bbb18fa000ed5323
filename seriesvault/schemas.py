"""Fixed schemas of the warehouse tables and of the shapes passed between jobs."""

from __future__ import annotations

from pyspark.sql import types as T

_KEYS = [
    T.StructField("series_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("sector_id", T.LongType()),
    T.StructField("measure_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
]


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


DIM_SERIES = T.StructType(
    [T.StructField("series_id", T.LongType())]
    + _strings("series_code", "prefix", "prefix_long", "prefix_desc",
               "seasonal_code", "seasonal_desc", "area_code", "sector_code",
               "sector_text", "measure_code", "measure_text"))

DIM_MEASURE = T.StructType(
    [T.StructField("measure_id", T.LongType())]
    + _strings("measure_code", "measure_text", "prefix"))

DIM_AREA = T.StructType(
    [T.StructField("area_id", T.LongType()),
     T.StructField("area_type_code", T.IntegerType())]
    + _strings("area_code", "area_text", "state", "state_id", "area_fips_id",
               "prefix"))

DIM_SECTOR = T.StructType(
    [T.StructField("sector_id", T.LongType())]
    + _strings("sector_code", "sector_text", "prefix"))

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("date_full", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
])

_OBSERVATION = [
    T.StructField("series", T.StringType()),
    T.StructField("data", T.DoubleType()),
    T.StructField("date", T.TimestampNTZType()),
]

STAGING = T.StructType(
    [T.StructField("incubator_id", T.LongType())] + _OBSERVATION + _KEYS
    + [T.StructField("retrieval_date", T.TimestampType())])

FACT = T.StructType(
    [T.StructField("fact_id", T.LongType())] + _OBSERVATION + _KEYS
    + [T.StructField("retrieval_date", T.TimestampType())])

# The fact as stored by loads that apply single runs: each cell knows the last run it took a value from.
APPLIED_FACT = T.StructType(FACT.fields + [
    T.StructField("applied_at", T.TimestampType()),
    T.StructField("applied_run", T.LongType()),
])

ARCHIVE = T.StructType(
    [T.StructField("archive_id", T.LongType())] + _OBSERVATION + _KEYS
    + [T.StructField("retrieval_date", T.TimestampType()),
       T.StructField("archivedate", T.TimestampType())])

DEAD_LETTERS = T.StructType(
    _strings("prefix")
    + [T.StructField("run_id", T.LongType()),
       T.StructField("batch_id", T.LongType())]
    + _strings("series")
    + [T.StructField("start_year", T.IntegerType()),
       T.StructField("end_year", T.IntegerType())]
    + _strings("reason", "error"))

def conform(df, schema):
    """Select ``schema``'s columns by name, cast to its types; absent ones as typed NULLs."""
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


# The eight warehouse tables, by name.
WAREHOUSE_TABLES = {
    "dim_series": DIM_SERIES,
    "dim_measure": DIM_MEASURE,
    "dim_area": DIM_AREA,
    "dim_sector": DIM_SECTOR,
    "dim_date": DIM_DATE,
    "staging": STAGING,
    "fact": FACT,
    "archive": ARCHIVE,
}

# Column order of the fact as returned by the fact-producing jobs.
FACT_COLUMNS = [f.name for f in FACT.fields]
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

# Shape of a decoded JSON response: a status and, per series, its dated points.
PAYLOAD = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("series", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("points", T.ArrayType(T.StructType([
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("value", T.StringType()),
            T.StructField("note", T.StringType()),
        ]))),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])
