"""Leads spelling variants to the form that is usual in a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Comparing all words is out of the question, so near ones are found by grams of
varying length: a dictionary of frequent grams says how far a gram must reach to be
rare. An edit can only affect the grams that cover it. Those that end right before it
and start right after it are in both words, at the same distance from either end, and
the lists of the two are merged by joining on both at once. Every pair is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesvault.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "a-zÀ-ÿ"
#: Words of fewer characters or occurrences have no part in this, and a form occurs at least so many times as often as its variant.
LEAST_CHARS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
#: Lengths of grams. Shorter ones count as frequent, and the longest as rare.
LEAST_GRAM, MOST_GRAM = 3, 6
#: A gram is frequent from so many occurrences on, and further up as the dictionary holds at most so many.
FREQUENT, DICTIONARY = 50, 200_000
#: Neighbouring places of an edit that share their grams.
STEP = 2


def letter_runs(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, word)`` for each run of at least so many letters, A-Z in lower case; null texts have none."""
    text = F.translate("text", UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_chars},}}+"), F.lit(0))).alias("word"))


def frequent_grams(words: DataFrame) -> list[str]:
    """Grams of the padded words that are frequent among them, DICTIONARY at most."""
    padded = F.concat(F.lit("^"), "word", F.lit("$"))

    def grams(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(padded, i, F.lit(size)))

    sizes = range(LEAST_GRAM, MOST_GRAM)
    total = words.agg(F.sum(len(sizes) * (F.length("word") + 2))).first()[0] or 0
    counts = words.select(F.explode(F.concat(*map(grams, sizes))).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    return [r["gram"] for r in counts.where(F.col("n") > max(FREQUENT, total / DICTIONARY)).select("gram").collect()]


def edit_keys(word: str, frequent: frozenset[str]) -> Iterator[tuple[str, bool]]:
    """``(key, own)`` for each place of an edit: the rare grams around it, its place and the shorter word's length.

    Two near words of equal length have a key in common that is ``own`` for both; of
    others, the shorter word's own key is among the longer one's others.
    """
    padded, end = f"^{word}$", len(word) + 1
    for shorter in (len(word), len(word) - 1):
        for place in range(0, shorter + 1, STEP):
            low = max(0, place + 1 - LEAST_GRAM)
            while low and place + 1 - low < MOST_GRAM and padded[low : place + 1] in frequent:
                low -= 1
            start = end - max(0, shorter - place - STEP)
            high = min(end + 1, start + LEAST_GRAM)
            while high <= end and high - start < MOST_GRAM and padded[start:high] in frequent:
                high += 1
            yield f"{place} {shorter} {padded[low : place + 1]} {padded[start:high]}", shorter == len(word)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` in both directions for all pairs of ``(word, n)`` that are one edit apart; words must be distinct."""
    frequent = words.sparkSession.sparkContext.broadcast(frozenset(frequent_grams(words)))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own, of = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for key, is_own in edit_keys(word, frequent.value):
                    keys.append(key)
                    own.append(is_own)
                    of.append(i)
            row = batch.take(pa.array(of, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(own, pa.bool_()), row.column("word"), row.column("n")], ["key", "own", "word", "n"])

    listed = words.select("word", "n").mapInArrow(decompose, "key string, own boolean, word string, n long")
    listed = listed.select(F.xxhash64("key").alias("key"), "own", "word", "n")
    one = listed.where("own").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = listed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = one.join(other, "key").where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    ends = lambda x, y: F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n"))
    both = F.when(F.length("a") < F.length("b"), F.array(ends("a", "b"), ends("b", "a"))).otherwise(F.array(ends("a", "b")))
    return pairs.select(F.explode(both).alias("x")).select("x.*").distinct()


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)`` from ``(word, form)``, where forms lead on to others; ``most`` is the greatest count of a word.

    As counts grow tenfold with each form, chains are no longer than that count has
    digits; every pass doubles the reach.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(len(str(most)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def group_spellings(occurrences: DataFrame) -> DataFrame:
    """One row ``(word, form, root, n, n_near, form_n)`` per word in ``occurrences``, a table with a row for each ``word`` in a text.

    ``form`` is the most frequent near word, the first in code-point order among equals,
    if it is FORM_RATIO times as frequent; ``root`` is where forms lead to in the end, the
    word itself if it has none. Null, short and single words are left out.
    """
    shared_dir(occurrences.sparkSession)
    words = occurrences.where(F.length("word") >= LEAST_CHARS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_COUNT).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(found.where("form is not null"), words.agg(F.max("n")).first()[0] or 0)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
