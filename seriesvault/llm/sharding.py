"""Splits a corpus into shards of near-equal size by ranges of a key.

Splitters are quantiles of a sample in which a record's chance grows with its
size, so the ranges between them hold about equal bytes. There are more ranges
than shards; a range that turns out too large is divided again by its own
records, and where a shard's share ends within a range, the range is cut there.
Records are ordered by a hash of their text, so equal texts are neighbours and
share a shard unless it ends among them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesvault.session import shared_dir

#: What a record takes besides its text.
RECORD_BYTES = 8
#: Ranges per shard at least, records per range about, and sampled keys per range.
RANGES_PER_SHARD, RANGE_ROWS, SAMPLES_PER_RANGE = 4, 1_000_000, 40
#: A range is divided again if it holds so many times the mean bytes.
OVERFULL = 2

_KEY = "struct<text:bigint,id:bigint>"


def sampled_splitters(records: DataFrame, ranges: int, total_bytes: int) -> Column:
    """Sorted keys that divide ``(key, size)`` rows into ranges of about equal bytes.

    A record is drawn with a chance in proportion to its size, by a hash of its key,
    so a repeated run draws the same. The sample has ``SAMPLES_PER_RANGE`` keys per
    range, about, whatever the input's size.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    place = F.pmod(F.xxhash64("key", F.lit("splitters")), F.lit(1 << 40)) / (1 << 40)
    drawn = records.where(place < F.col("size") * F.lit(wanted / max(total_bytes, 1))).select("key.text", "key.id")
    keys = sorted((r["text"], r["id"]) for r in drawn.collect())
    chosen = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    return F.from_json(F.lit(json.dumps([{"text": a, "id": b} for a, b in sorted(set(chosen))])), f"array<{_KEY}>")


def assign_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, size, text_crc32, shard, slot)`` per row of ``docs``; sizes per shard differ by about one record.

    A null text has no bytes and an equal checksum to an empty one. Slots number a
    shard's records from 0 without gaps, in the order of the key.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(text_col, F.lit(""))
    records = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("text"), F.coalesce(F.xxhash64(id_col), F.lit(0)).alias("id")).alias("key"),
    ).checkpoint()
    rows, total = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, rows // RANGE_ROWS)
    splitters = sampled_splitters(records, ranges, total)
    placed = records.withColumn("range", F.size(F.filter(splitters, lambda s: s <= F.col("key"))))

    # An overfull range is divided evenly between its least and greatest text hash, or id hash where all texts are equal.
    ends = [f(f"key.{x}").cast("double").alias(f"{n}_{x}") for x in ("text", "id") for n, f in (("low", F.min), ("high", F.max))]
    full = placed.groupBy("range").agg(F.sum("size").alias("bytes"), *ends)
    one_text = F.col("low_text") == F.col("high_text")
    low, high = (F.when(one_text, F.col(f"{n}_id")).otherwise(F.col(f"{n}_text")) for n in ("low", "high"))
    parts = F.greatest(F.lit(1), F.floor(F.col("bytes") * ranges / (OVERFULL * max(total, 1))))
    full = full.select("range", one_text.alias("one_text"), parts.alias("parts"), low.alias("low"), ((high - low) / parts + 1).alias("width"))
    at = F.when(F.col("one_text"), F.col("key.id")).otherwise(F.col("key.text")).cast("double") - F.col("low")
    placed = placed.join(full, "range").withColumn("part", F.least(F.col("parts") - 1, F.floor(at / F.col("width"))))

    sizes = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("range", "part", F.coalesce(before, F.lit(0)).alias("before"))  # a row per range
    in_part = Window.partitionBy("range", "part").orderBy("key")
    middle = F.col("before") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    cut = placed.join(offsets, ["range", "part"]).withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))

    pieces = cut.groupBy("shard", "range", "part").agg(F.count(F.lit(1)).alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1))
    first = pieces.select("shard", "range", "part", F.coalesce(first, F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "range", "part").orderBy("key"))
    return cut.join(first, ["shard", "range", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("first") + place - 1).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
