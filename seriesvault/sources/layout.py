"""Physical layout for key lookups: range-clustered, sorted Parquet files.

Range partitioning on the key gives every output file a narrow, disjoint key
range, and sorting inside the files makes row-group min/max statistics
selective, so a lookup by a key range reads only the overlapping files and
row groups (the filter appears under ``PushedFilters`` in the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clustered(df: DataFrame, keys: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort within partitions."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_clustered(df: DataFrame, path: str, keys: list[str],
                    num_partitions: int | None = None) -> None:
    clustered(df, keys, num_partitions).write.mode("overwrite").parquet(path)


def read_key_range(spark, path: str, key: str, low: str, high: str) -> DataFrame:
    """Rows with ``low <= key < high`` (byte-wise); pushed to the Parquet scan."""
    df = spark.read.parquet(path)
    return df.where((F.col(key) >= F.lit(low)) & (F.col(key) < F.lit(high)))
