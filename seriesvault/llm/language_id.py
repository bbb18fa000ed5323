"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over character n-grams.
The models share sorted arrays of n-gram hashes, so one binary search finds an
n-gram's probability in every language. A text belongs to the language with the
lowest cross-entropy per character; a text that even this language explains far
worse than texts of its own is rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
#: Expected number of labelled texts per language that the models are fitted on, and that rejection is calibrated on.
FIT_TEXTS, CALIBRATION_TEXTS = 1_500, 500
#: Kneser-Ney's absolute discount, and the number of characters an unseen one is drawn from.
DISCOUNT, ALPHABET = 0.75, 5_000
#: Share of calibration texts that the threshold accepts, and bits per character added to it.
ACCEPTED, MARGIN = 0.99, 1.0
#: Characters after which more text makes a decision no more certain.
DECISIVE_CHARS = 60
UNDETERMINED = "und"

_BITS = np.uint64(16)
_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])


def characters(text: str) -> np.ndarray:
    """The letters of a text in lower case, with one blank for each run of anything else."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    rare = np.flatnonzero(codes > 0xFFFF)
    rare_letter = [chr(c).isalpha() for c in codes[rare].tolist()]
    codes = (codes & 0xFFFF).astype(np.uint64)  # a hash: rare planes share slots
    letter = _LETTER[codes]
    letter[rare] = rare_letter
    codes[~letter] = 32
    return codes[letter | np.append(True, letter[:-1])]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """One hash per n-gram of the highest order; its low bits are the hashes of the shorter n-grams ending there."""
    codes = np.concatenate((np.full(ORDER - 1, 32, np.uint64), codes))
    size = len(codes) - ORDER + 1
    out = codes[:size]
    for i in range(1, ORDER):
        out = (out << _BITS) | codes[i : i + size]
    return out


def _low(grams: np.ndarray, n: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * n) - 1) if n < 4 else grams


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slot = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return slot, table[slot] == keys


@dataclass
class LanguageModels:
    """Sorted hashes per order with log2 probabilities, and contexts with log2 back-off weights, a column per language."""

    langs: list[str]
    grams: dict[int, np.ndarray] = field(default_factory=dict)
    logp: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    backoff: dict[int, np.ndarray] = field(default_factory=dict)
    usual: np.ndarray | None = None
    tolerance: np.ndarray | None = None

    @classmethod
    def fit(cls, langs: list[str], lang: np.ndarray, gram: np.ndarray, count: np.ndarray) -> LanguageModels:
        """From the count of each highest-order n-gram per language; ``lang`` indexes ``langs``."""
        out = cls(langs)
        keys, at = np.unique(gram, return_inverse=True)
        counts = np.zeros((len(keys), len(langs)))
        np.add.at(counts, (at, lang), count)
        levels = {ORDER: (keys, counts)}
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct characters before them
            keys, at = np.unique(_low(levels[n + 1][0], n), return_inverse=True)
            counts = np.zeros((len(keys), len(langs)))
            np.add.at(counts, at, levels[n + 1][1] > 0)
            levels[n] = keys, counts
        lower = np.full((1, len(langs)), 1 / ALPHABET)
        for n in range(1, ORDER + 1):
            keys, counts = levels[n]
            contexts, at = np.unique(keys >> _BITS, return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(langs))), np.zeros((len(contexts), len(langs)))
            np.add.at(total, at, counts)
            np.add.at(kinds, at, counts > 0)
            known = np.maximum(total, 1)
            weight = np.where(total > 0, DISCOUNT * kinds / known, 1.0)
            if n > 1:
                lower = prob[_find(levels[n - 1][0], _low(keys, n - 1))[0]]
            prob = np.maximum(counts - DISCOUNT, 0) / known[at] + weight[at] * lower
            out.grams[n], out.logp[n] = keys, np.log2(prob).astype(np.float32)
            out.contexts[n], out.backoff[n] = contexts, np.log2(weight).astype(np.float32)
        return out

    def entropy(self, codes: np.ndarray) -> np.ndarray:
        """Bits per character in each language."""
        grams = gram_hashes(codes)
        bits, size = np.zeros(len(self.langs)), len(grams)
        for n in range(ORDER, 0, -1):
            own = _low(grams, n)
            slot, found = _find(self.grams[n], own)
            bits -= self.logp[n][slot[found]].sum(axis=0, dtype=np.float64)
            grams = grams[~found]
            if not len(grams):
                return bits / size
            slot, known = _find(self.contexts[n], own[~found] >> _BITS)
            bits -= self.backoff[n][slot[known]].sum(axis=0, dtype=np.float64)
        return (bits + len(grams) * np.log2(ALPHABET)) / size

    def calibrate(self, lang: np.ndarray, entropy: np.ndarray, size: np.ndarray) -> None:
        """Sets each language's usual entropy, and how far texts of a given length may exceed it."""
        self.usual, self.tolerance = np.full(len(self.langs), np.inf), np.zeros(len(self.langs))
        for i in range(len(self.langs)):
            if (own := lang == i).any():
                self.usual[i] = np.median(entropy[own])
                excess = (entropy[own] - self.usual[i]) * np.sqrt(size[own])
                self.tolerance[i] = max(0.0, np.quantile(excess, ACCEPTED))

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, confidence from 0 to 1, bits per character, and whether the text is accepted as that language."""
        codes = characters(text or "")
        if len(codes) < 2 or not self.langs:
            return UNDETERMINED, 0.0, None, False
        entropy = self.entropy(codes)
        best = int(entropy.argmin())
        odds = np.exp2((entropy[best] - entropy) * min(len(codes), DECISIVE_CHARS))
        limit = self.usual[best] + MARGIN + self.tolerance[best] / np.sqrt(len(codes))
        return self.langs[best], float(1 / odds.sum()), float(entropy[best]), bool(entropy[best] <= limit)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def fit_models(labelled: DataFrame) -> LanguageModels:
    """Fits on ``(doc_id, text, lang)`` rows; rows without text, letters or language teach nothing.

    The sample holds about FIT_TEXTS + CALIBRATION_TEXTS whole texts per language,
    picked by a hash of doc_id, so it is the same on every run. Without any
    labelled text the models know no language and leave every text undetermined.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(sizes)
    if not langs:
        return LanguageModels([])
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 40)) / (1 << 40)
    share = {x: min(1.0, (FIT_TEXTS + CALIBRATION_TEXTS) / sizes[x]) for x in langs}
    fit_share = FIT_TEXTS / (FIT_TEXTS + CALIBRATION_TEXTS)

    def rows(low: float, high: float) -> DataFrame:
        picked = F.lit(False)
        for x in langs:
            picked |= (F.col("lang") == x) & place.between(share[x] * low, share[x] * high)
        return labelled.where(picked).select("lang", "text")

    def count(batches):
        for pdf in batches:
            for lang, texts in pdf.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([gram_hashes(characters(t)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": langs.index(lang), "gram": gram.view(np.int64), "n": n})

    grams = rows(0.0, fit_share).mapInPandas(count, "lang int, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    models = LanguageModels.fit(langs, _column(grams, "lang"), _column(grams, "gram").view(np.uint64), _column(grams, "n"))

    def measure(batches):
        for pdf in batches:
            codes = [characters(t) for t in pdf["text"]]
            lang = [langs.index(x) for x in pdf["lang"]]
            yield pd.DataFrame({"lang": lang, "entropy": [models.entropy(c)[i] for c, i in zip(codes, lang, strict=True)], "size": list(map(len, codes))})

    # With too few texts to set any aside, the fitted ones calibrate as well.
    held = rows(fit_share, 1.0).mapInPandas(measure, "lang int, entropy double, size bigint").toArrow()
    if len(set(_column(held, "lang").tolist())) < len(langs):
        held = rows(0.0, 1.0).mapInPandas(measure, "lang int, entropy double, size bigint").toArrow()
    models.calibrate(_column(held, "lang"), _column(held, "entropy"), _column(held, "size"))
    return models


def identifier(spark: SparkSession, models: LanguageModels) -> Callable[[str], Column]:
    """A column function from text to ``struct(lang, score, entropy, accepted)``.

    A null text, or one without a letter, is undetermined, scores 0 and is not accepted.
    """
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("lang string, score double, entropy double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "entropy", "accepted"])

    return identify


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages that its ``lang`` column names."""
    identify = identifier(docs.sparkSession, fit_models(docs.select("doc_id", "text", "lang")))
    return docs.where(identify("text")["accepted"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    identify = identifier(spark, fit_models(docs.where(~held_out).select("doc_id", "text", "lang")))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
        F.col("p.entropy").alias("bits_per_char"), F.col("p.accepted").alias("accepted"),
    )
