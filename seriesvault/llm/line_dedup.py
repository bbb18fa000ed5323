"""Drops lines that a site repeats on many of its pages.

A line is boilerplate where the share of the site's pages that hold it exceeds a
ratio. Pages with equal or nearly equal texts count once, so a page that was copied
often doesn't turn its own content into boilerplate. Only hashes of lines are shuffled
for the counts, and texts that may be near copies; all texts move once, to meet the
lines they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.llm.similarity_join import similar_components

#: Share of a site's pages from which on a line is boilerplate. Two pages with a line in common may quote each other; from the third on it counts.
MAX_RATIO, MIN_PAGES = 0.02, 3
#: A page may be a near copy if more than this share of its characters is in lines that other pages hold too.
SHARED = 0.5
#: Lines of a site are spread over so many join keys.
SALTS = 16


def line_hashes(text: Column) -> Column:
    """Hashes of a text's lines in order; null for lines without a word."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(F.trim(x) != "", F.xxhash64(F.trim(x))))


def boilerplate_lines(pages: DataFrame) -> DataFrame:
    """``(host, line, pages, ratio)`` for the boilerplate among ``(host, page, lines)``; ``page`` is equal for equal texts."""
    totals = pages.groupBy("host").agg(F.count_distinct("page").alias("total"))
    held = pages.select("host", "page", F.explode(F.array_distinct("lines")).alias("line")).where("line is not null")
    counts = held.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= MIN_PAGES)
    return (
        counts.join(totals, "host")
        .select("host", "line", "pages", (F.col("pages") / F.col("total")).alias("ratio"))
        .where(F.col("ratio") > MAX_RATIO)
    )


def _holding(held: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``held`` whose ``(host, line)`` is in ``lines``; a line on many pages is spread over tasks."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    return held.withColumn("salt", F.pmod(F.hash("page", "id"), F.lit(SALTS))).join(lines.select("host", "line", salts), ["host", "line", "salt"])


def near_copies(pages: DataFrame) -> DataFrame:
    """``(page, copy_of)`` for pages that are mostly made of lines that others hold; near copies have the same ``copy_of``."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(F.trim(x)).alias("line"), F.length(F.trim(x)).alias("chars"))))
    total = F.aggregate("held", F.lit(0), lambda n, x: n + x["chars"]).alias("total")
    held = pages.select("id", "host", "page", lines.alias("held")).select("id", "host", "page", total, F.explode("held").alias("x"))
    held = held.select("id", "host", "page", "total", "x.*").where("chars > 0")
    repeated = held.groupBy("host", "line").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last")
    mostly = _holding(held, repeated).groupBy("id", "host", "page", "total").agg(F.sum("chars").alias("shared")).where(F.col("shared") > SHARED * F.col("total"))
    texts = pages.join(mostly.select("id", "page").distinct(), ["id", "page"], "left_semi").select(F.col("page").alias("doc_id"), "text")
    return similar_components(texts.checkpoint(), 5, 80).select(F.col("doc_id").alias("page"), F.col("component_id").alias("copy_of")).distinct()


def drop_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` with their site's boilerplate lines taken out of the text.

    Every other column stays. Rows without a host form one site; null and empty
    texts stay as they are; lines are compared without blanks around them.
    """
    key = F.xxhash64(id_col, host_col).alias("id")  # not null where the id is
    host, page = F.coalesce(host_col, F.lit("")).alias("host"), F.xxhash64(text_col).alias("page")
    pages = docs.select(key, host, page, F.col(text_col).alias("text"))
    lines = pages.select("id", "host", "page", line_hashes(F.col("text")).alias("lines"))
    counted = lines.join(near_copies(pages), "page", "left").select("host", F.coalesce("copy_of", "page").alias("page"), "lines")
    lost = (
        _holding(lines.select("id", "page", "host", F.explode(F.array_distinct("lines")).alias("line")), boilerplate_lines(counted))
        .groupBy("id", "page").agg(F.collect_set("line").alias("lost"))
    )
    row = docs.select(F.struct("*").alias("row"), key, page)
    text = F.col("row").getField(text_col)
    kept = F.array_join(
        F.transform(
            F.filter(F.arrays_zip(F.split(text, "\n").alias("text"), line_hashes(text).alias("hash")),
                     lambda x: x["hash"].isNull() | ~F.array_contains("lost", F.coalesce(x["hash"], F.lit(0)))),
            lambda x: x["text"]),
        "\n")
    cleaned = row.join(lost, ["id", "page"], "left")
    return cleaned.select(*[
        (F.when(F.col("lost").isNotNull(), kept).otherwise(text) if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns
    ])


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))
