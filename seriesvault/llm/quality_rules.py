"""Judges documents by how far their make-up diverges from their language's.

Every language in the corpus gets two reference histograms, counted over all its
documents: classes of characters, and its most common words. A document is kept
if the Jensen-Shannon distance of both its histograms from the references stays
under a limit. Short documents vary too much by chance and pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.session import shared_dir

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: A document fails outright below so many words, or above this percentage of words in repeated windows.
LEAST_WORDS, WINDOW, MAX_REPEATED = 10, 5, 20
#: Character classes besides letters in lower case, which are the rest.
CLASSES = {"upper": r"\p{Lu}", "digits": r"\p{N}", "stops": r"[.,;:!?'\x22()-]", "symbols": SYMBOLS}
#: Common words per language in its reference, and words whose counts are tracked to find them; counts are off by less than 1 in 3,000 words.
COMMON_WORDS, TRACKED_WORDS = 40, 10_000
#: Greatest distances, and the least words for each to count.
MAX_CLASS_DISTANCE, CLASS_WORDS = 0.25, 20
MAX_WORD_DISTANCE, WORD_WORDS = 0.42, 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window which occurs twice or more in the text."""
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])),
        1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
        same = lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False))
        repeated = let(placed, lambda p: F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1))))
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        steps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def describe(docs: DataFrame) -> DataFrame:
    """Counts per row of ``docs``; a null text counts as empty. ``page`` is equal for equal texts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    counted = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64(text).alias("page"), F.length(text).alias("chars"),
        let(text_words(text), lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated"))).alias("words"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        *[F.regexp_count(text, F.lit(c)).alias(name) for name, c in CLASSES.items()],
    )
    return counted.withColumns({"n_words": F.col("words.n"), "word_chars": F.col("words.chars"), "n_repeat_words": F.col("words.repeated")}).drop("words").withColumns({
        "spaces": F.col("chars") - F.col("word_chars"),
        "letters": F.col("word_chars") - sum(F.col(c) for c in CLASSES),
    })


def divergence(p: Column, q: Column) -> Column:
    """One bin's share of the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def class_distances(described: DataFrame) -> Column:
    """Distance of each row's character classes from those of all text in its language."""
    bins = ["letters", "spaces", *CLASSES]
    return F.sqrt(sum(divergence(F.col(c) / F.greatest("chars", F.lit(1)), F.col(f"{c}_share")) for c in bins))


def class_reference(described: DataFrame) -> DataFrame:
    bins = ["letters", "spaces", *CLASSES]
    return described.groupBy("lang").agg(*[(F.sum(c) / F.greatest(F.sum("chars"), F.lit(1))).alias(f"{c}_share") for c in bins])


def word_reference(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``(lang, common)``: at most COMMON_WORDS words of each language, as structs of ``word`` and its share ``q``."""
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(text_words(F.col("text"))).alias("word"))
    total = described.groupBy("lang").agg(F.sum("n_words").alias("total"))
    frequent = F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED_WORDS})")
    found = words.groupBy("lang").agg(frequent.alias("top")).join(total, "lang")
    share = lambda x: F.struct(x["item"].alias("word"), (x["count"] / F.col("total")).alias("q"))
    return found.select("lang", F.transform("top", share).alias("common")).checkpoint()


def word_distances(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``(id, page, lang, word_distance)``, with a hash as ``id``: the common words of each text against those of its language.

    Words are counted where their text is, so none of them moves.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.xxhash64("doc_id").alias("id"), F.xxhash64(text).alias("page"), "lang"]
    texts = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(F.broadcast(word_reference(docs, described)), "lang")
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def distance(words: Column) -> Column:
        n = lambda word: F.size(words) - F.size(F.array_remove(words, word))
        bins = F.transform("common", lambda c: F.struct((n(c["word"]) / F.size(words)).alias("p"), c["q"].alias("q")))
        known = add(F.transform("common", lambda c: c["q"]))
        return let(bins, lambda b: F.sqrt(F.greatest(F.lit(0.0), (
            add(F.transform(b, lambda x: divergence(x["p"], x["q"])))
            + divergence(F.greatest(F.lit(0.0), 1 - add(F.transform(b, lambda x: x["p"]))), 1 - known)))))

    measured = let(text_words(text), lambda w: F.when(F.size(w) > 0, distance(w)))
    return texts.select(*keys, measured.alias("word_distance")).distinct()


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its counts, distances and whether to keep it.

    Rows without a language share one reference. A null or empty text has no
    words and fails. Ids may be null or repeated.
    """
    shared_dir(docs.sparkSession)
    described = describe(docs).checkpoint()
    judged = (
        described.join(F.broadcast(class_reference(described)), "lang")  # a row per language
        .withColumn("class_distance", class_distances(described))
        .withColumn("id", F.xxhash64("doc_id")).join(word_distances(docs, described), ["id", "page", "lang"], "left")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    strange = ((F.col("n_words") >= CLASS_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= WORD_WORDS) & (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    )
    counts = {"n_words": "n_words", "word_chars": "word_chars", "n_symbols": "symbols", "n_dup_lines": "n_dup_lines", "n_repeat_words": "n_repeat_words"}
    return judged.select(
        "doc_id", *[F.col(c).cast("long").alias(name) for name, c in counts.items()],
        failed.alias("base_failed"), (~failed & ~strange).alias("kept"), "class_distance", "word_distance",
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
