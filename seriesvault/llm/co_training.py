"""Scores document quality with two classifiers that teach each other.

One sees a document's text, the other only its page's metadata: source, language,
length and layout. Each round, either labels the unlabelled documents it is surest
of for the other to learn from. Both are then calibrated on labelled documents
that neither has seen and combined, so a view that says little counts little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.llm.shingles import mix, word_hashes

#: Expected number of documents with labels that the classifiers are fitted on, and of others.
LABELLED_DOCS, OTHER_DOCS = 6_000, 8_000
WORD_BINS, PAGE_BINS = 256, 64
ROUNDS = 4
#: Share of the unlabelled documents that a classifier labels per class and round, if it is this sure.
TAUGHT, SURE = 0.05, 0.9
#: Share of the labelled documents set aside for calibration.
HELD_OUT = 0.25
KEEP_FROM = 0.5


def text_features(text: str | None) -> np.ndarray:
    """Shares of hashed words and of kinds of characters, and how much the text repeats itself."""
    words, n = word_hashes(text or ""), len(text or "") or 1
    out = np.zeros(WORD_BINS + 8, np.float32)
    if not len(words):
        return out
    out[:WORD_BINS] = np.sqrt(np.bincount((words % np.uint64(WORD_BINS)).astype(np.int64), minlength=WORD_BINS) / len(words))
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(codes, minlength=256) / n
    counts = np.unique(words, return_counts=True)[1]
    out[WORD_BINS:] = [
        kinds[65:91].sum(), kinds[48:58].sum(), kinds[[33, 35, 36, 37, 38, 42, 60, 62, 124]].sum(), kinds[[44, 46]].sum(),
        len(counts) / len(words), counts.max() / len(words), (words[1:] == words[:-1]).mean() if len(words) > 1 else 0, n / len(words) / 10,
    ]
    return out


def page_features(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Hashed source and language, with the page's length and number of lines."""
    out = np.zeros(PAGE_BINS + 2, np.float32)
    for name in (f"source={source}", f"lang={lang}"):
        out[int(mix(word_hashes(name.replace(" ", "_"))).sum() % np.uint64(PAGE_BINS))] = 1
    out[PAGE_BINS:] = np.log1p(len(text or "")) / 10, np.log1p((text or "").count("\n")) / 10
    return out


@dataclass
class Logistic:
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        """Newton's method with an L2 penalty on all but the intercept."""
        x = np.hstack((x, np.ones((len(x), 1)))).astype(np.float64)
        ridge, w = np.diag([penalty] * (x.shape[1] - 1) + [1e-6]), np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
            w += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


@dataclass
class CoTrained:
    views: list[Logistic]
    combined: Logistic

    @classmethod
    def fit(cls, views: list[np.ndarray], labels: np.ndarray, order: np.ndarray) -> CoTrained:
        """``labels`` are 1, 0 or NaN; ``order`` is a random number per row that picks the rows set aside."""
        known = ~np.isnan(labels)
        if len(np.unique(labels[known])) < 2:  # nothing to tell apart: all documents get the same score
            level = 30.0 if not known.any() or labels[known][0] else -30.0
            return cls([Logistic(np.zeros(v.shape[1] + 1)) for v in views], Logistic(np.array([0.0, 0.0, level])))
        held = known & (order < HELD_OUT)
        if len(np.unique(labels[held])) < 2:
            held = known
        taught = [np.where(held & (held != known), np.nan, labels) for _ in views]
        for round_no in range(ROUNDS + 1):
            models = [Logistic.fit(v[~np.isnan(t)], t[~np.isnan(t)]) for v, t in zip(views, taught, strict=True)]
            if round_no == ROUNDS:
                break
            for i, model in enumerate(models):
                other = taught[1 - i]
                free = np.flatnonzero(~known & np.isnan(other))
                sure = _probability(model.logit(views[i][free]))
                most = max(1, int(TAUGHT * (~known).sum()))
                for label, trust in ((1.0, sure), (0.0, 1 - sure)):
                    best = np.argsort(-trust, kind="stable")[:most]
                    other[free[best[trust[best] >= SURE]]] = label
        logits = np.stack([m.logit(v[held]) for m, v in zip(models, views, strict=True)], axis=1)
        return cls(models, Logistic.fit(logits, labels[held]))

    def score(self, views: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        logits = [m.logit(v) for m, v in zip(self.views, views, strict=True)]
        return _probability(self.combined.logit(np.stack(logits, axis=1))), [_probability(x) for x in logits]


def _views(pdf: pd.DataFrame) -> list[np.ndarray]:
    return [
        np.stack([text_features(t) for t in pdf["text"]]),
        np.stack([page_features(*x) for x in zip(pdf["source"], pdf["lang"], pdf["text"], strict=True)]),
    ]


def fit_quality(docs: DataFrame, labels: DataFrame) -> CoTrained:
    """Fits on about LABELLED_DOCS labelled documents and OTHER_DOCS others, picked by a hash of doc_id; ``labels`` has ``(doc_id, quality)``.

    Both samples have a bound of their own, so few labels are all used however large the corpus is.
    """
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 40)) / (1 << 40)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = docs.select("doc_id", "text", "source", "lang")
    labelled = rows.join(F.broadcast(known.where(place < LABELLED_DOCS / max(known.count(), 1))), "doc_id")  # at most the sample
    others = rows.where(place < OTHER_DOCS / max(docs.count(), 1)).join(known.select("doc_id"), "doc_id", "left_anti")
    sample = labelled.unionByName(others.withColumn("quality", F.lit(None).cast("double")))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                text, page = _views(pdf)
                yield pd.DataFrame({"place": pdf["place"], "quality": pdf["quality"], "text": [x.tobytes() for x in text], "page": [x.tobytes() for x in page]})

    fold = F.pmod(F.xxhash64("doc_id", F.lit("quality fold")), F.lit(1 << 40)) / (1 << 40)
    rows = sample.withColumn("place", fold).mapInPandas(extract, "place double, quality double, text binary, page binary").toArrow().to_pandas().sort_values("place")
    views = [np.frombuffer(b"".join(rows[c]), np.float32).reshape(len(rows), -1 if len(rows) else n) for c, n in (("text", WORD_BINS + 8), ("page", PAGE_BINS + 2))]
    return CoTrained.fit(views, rows["quality"].to_numpy(float), rows["place"].to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row ``(doc_id, score, text_score, page_score, kept)`` per row of ``docs``; missing text and metadata are features too."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                total, (text, page) = shared.value.score(_views(pdf))
                yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": total, "text_score": text, "page_score": page, "kept": total >= KEEP_FROM})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "source", "lang").mapInPandas(
        score, f"doc_id {id_type}, score double, text_score double, page_score double, kept boolean")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
