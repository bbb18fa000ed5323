"""Finds passages of benchmark items in documents, also after edits.

A random walk over a word sequence repeats each word a random number of times,
the same way for equal words at equal steps (the CGK embedding). Sequences a few
edits apart then agree at many positions, so samples of a few positions make
keys that collide for them. Keys of item-sized windows of the documents are
looked up among those of the items; as many walks and samples are used as a
simulation needs to reach the target recall. Every hit is verified by its exact
edit distance in words.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edited words, per word of an item, up to which a passage counts as that item.
MAX_EDITS = 0.2
#: Items of fewer words than this are looked up word for word, and those of one or two, which any text may hold, not at all.
MIN_WORDS, LEAST_WORDS = 6, 3
TARGET_RECALL = 0.99
#: Positions in a key, and keys per walk.
SAMPLED, KEYS_PER_WALK, MAX_WALKS = 2, 8, 40
#: Of an item's rarest words, so many must be left in a window after the most edits allowed.
TELLING_WORDS = 6
#: Words that are searched at once, and windows that are embedded at once.
BLOCK_WORDS, WINDOWS_AT_ONCE = 1 << 21, 2_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def allowed_edits(length: int) -> int:
    return int(MAX_EDITS * length)


def embed(ids: np.ndarray, starts: np.ndarray, length: int, walks: int, steps: int) -> np.ndarray:
    """The word that each walk over each window of ``length`` ids is at, by step, walk and window."""
    end = np.uint32(0xFFFFFFFF)
    windows = np.full((len(starts), length + 1), end)
    windows[:, :-1] = ids[starts[:, None] + np.arange(length)]
    windows, out = windows.ravel(), np.empty((steps, walks, len(starts)), np.uint32)
    at = np.tile(np.arange(len(starts)) * (length + 1), (walks, 1))
    salt = (np.arange(1, walks + 1, dtype=np.uint32) * np.uint32(1_000_003))[:, None]
    for step in range(steps):
        word = out[step] = windows[at]
        coin = (word ^ (salt + np.uint32(step * 7_919))) * np.uint32(0x9E3779B1)
        at += (coin >> np.uint32(31)) & (word != end)
    return out


def window_keys(ids: np.ndarray, starts: np.ndarray, length: int, samples: np.ndarray) -> np.ndarray:
    """Keys of each window; ``samples`` holds the steps of each key of each walk."""
    walks, keys, _ = samples.shape
    seen = embed(ids, starts, length, walks, int(samples.max()) + 1)
    out = np.broadcast_to(np.arange(walks * keys, dtype=np.uint64).reshape(walks, keys, 1), (walks, keys, len(starts)))
    for steps in np.moveaxis(samples, 2, 0):
        out = (out + seen[steps, np.arange(walks)[:, None]] + np.uint64(1)) * _MIX
        out = out ^ (out >> np.uint64(31))
    return out.reshape(walks * keys, len(starts))


def run_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """A key for each ``length`` consecutive ids."""
    out = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for i in range(length):
        out = (out + ids[i : len(out) + i].astype(np.uint64) + np.uint64(1)) * _MIX
        out = out ^ (out >> np.uint64(31))
    return out


def dense_windows(places: np.ndarray, count: int, length: int, end: int) -> np.ndarray:
    """Starts of the windows before ``end`` that hold at least ``count`` of the sorted places."""
    first, last = places[: max(0, len(places) - count + 1)], places[count - 1 :]
    near = last - first < length
    low, high = np.maximum(last[near] - length + 1, 0), np.minimum(first[near], end - length) + 1
    sizes = np.maximum(high - low, 0)
    return np.unique(np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))


def edit_distances(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Row by row, the fewest edits from an item to any beginning of a text."""
    column = np.arange(texts.shape[1] + 1)
    last = np.broadcast_to(column, (len(items), len(column)))
    for i in range(items.shape[1]):
        kept = last[:, :-1] + (texts != items[:, i : i + 1])
        now = np.concatenate((np.full((len(items), 1), i + 1), np.minimum(kept, last[:, 1:] + 1)), axis=1)
        last = np.minimum.accumulate(now - column, axis=1) + column
    return last.min(axis=1)


@dataclass
class BenchmarkIndex:
    """Items by length, with the walks and sampled steps that reach the target recall. Items are known by their place in ``ids``."""

    ids: list = field(default_factory=list)
    vocabulary: dict[str, int] = field(default_factory=dict)
    item_ids: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[int, np.ndarray] = field(default_factory=dict)
    samples: dict[int, np.ndarray] = field(default_factory=dict)
    #: Sorted keys with the number of the item that each belongs to.
    keys: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    #: Short items by their key, for each length.
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)

    @classmethod
    def build(cls, benchmark: list[tuple[object, str | None]]) -> BenchmarkIndex:
        out, rng, by_length = cls(ids=[i for i, _ in benchmark]), np.random.default_rng(7), {}
        for item, (_, text) in enumerate(benchmark):
            own = words(text)
            if len(own) >= LEAST_WORDS:
                ids = [out.vocabulary.setdefault(w, len(out.vocabulary) + 1) for w in own]
                if len(own) >= MIN_WORDS:
                    by_length.setdefault(len(own), []).append((item, ids))
                else:
                    out.short.setdefault(len(own), {}).setdefault(int(run_keys(np.array(ids), len(own))[0]), []).append(item)
        for length, own in sorted(by_length.items()):
            out.item_ids[length] = np.array([i for i, _ in own])
            out.items[length] = np.array([ids for _, ids in own])
            out.samples[length] = out._enough_samples(length, rng)
            starts = np.arange(len(own)) * length
            keys = window_keys(out.items[length].ravel(), starts, length, out.samples[length])
            order = np.argsort(keys, axis=None, kind="stable")
            out.keys[length] = keys.ravel()[order], order % len(own)
        return out

    def _enough_samples(self, length: int, rng: np.random.Generator) -> np.ndarray:
        """As many walks as the target share of items needs to share a key with a copy that has the most edits allowed."""
        picked = self.items[length][rng.integers(len(self.items[length]), size=200)]
        edited = np.stack([self._edited(x, rng) for x in picked])
        samples = np.stack([rng.choice(int(1.5 * length), SAMPLED, replace=False) for _ in range(MAX_WALKS * KEYS_PER_WALK)])
        samples = samples.reshape(MAX_WALKS, KEYS_PER_WALK, SAMPLED)
        starts = np.arange(len(picked)) * length
        same = window_keys(picked.ravel(), starts, length, samples) == window_keys(edited.ravel(), starts, length, samples)
        recall = np.maximum.accumulate(same, axis=0).mean(axis=1)[KEYS_PER_WALK - 1 :: KEYS_PER_WALK]
        if recall[-1] < TARGET_RECALL:
            warnings.warn(f"items of {length} words are found with a recall of {recall[-1]:.3f} only", stacklevel=2)
        return samples[: int(np.searchsorted(recall, TARGET_RECALL)) + 1]

    def _edited(self, item: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        out = item.tolist()
        for _ in range(allowed_edits(len(item))):
            at, kind = int(rng.integers(len(out))), rng.integers(3)
            out[at : at + (kind > 0)] = [] if kind == 1 else [0]
        return np.array((out + [0] * len(item))[: len(item)])

    def _telling_words(self, ids: np.ndarray) -> np.ndarray:
        """Which word ids are among the rarest of some item, going by the texts that are searched."""
        count = np.bincount(ids[ids > 0], minlength=len(self.vocabulary) + 1)
        out = np.zeros(len(count) + 1, bool)  # the last is for the separator
        for length, items in self.items.items():
            rarest = np.argsort(count[items], axis=1, kind="stable")[:, : allowed_edits(length) + TELLING_WORDS]
            out[np.take_along_axis(items, rarest, axis=1)] = True
        return out

    def search(self, ids: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yields ``(item, start, edits)`` for windows of word ids; -1 separates texts, 0 is any word no item has."""
        for length, known in self.short.items():
            keys = run_keys(ids, length)
            for at in np.flatnonzero(np.isin(keys, np.array(list(known), np.uint64))):
                yield from ((item, int(at), 0) for item in known[int(keys[at])])
        if not self.items:
            return
        is_telling = self._telling_words(ids)
        telling = np.flatnonzero(is_telling[ids] & np.append(True, ids[1:] != ids[:-1]))
        strange = np.concatenate(([0], np.cumsum(np.where(ids < 0, len(ids), ids == 0))))
        for length, items in self.items.items():
            if len(ids) < length:
                continue
            edits = allowed_edits(length)
            # An edit costs an item one telling word at most, and each word that no item has is an edit.
            kept = int((is_telling[items] & ~np.pad(items[:, 1:] == items[:, :-1], ((0, 0), (1, 0)))).sum(axis=1).min()) - edits
            starts = dense_windows(telling, max(1, kept), length, len(ids))
            starts = starts[strange[starts + length] - strange[starts] <= edits]
            keys, owner = self.keys[length]
            hits = [np.zeros((0, 2), np.int64)]
            for part in np.split(starts, range(WINDOWS_AT_ONCE, len(starts), WINDOWS_AT_ONCE)) if len(starts) else []:
                own = window_keys(ids, part, length, self.samples[length])
                first = np.searchsorted(keys, own)
                window = np.broadcast_to(part, own.shape)
                while len(same := np.flatnonzero((first < len(keys)) & (keys[np.minimum(first, len(keys) - 1)] == own))):
                    own, first, window = own.flat[same], first.flat[same], window.flat[same]
                    hits.append(np.unique(np.stack((window, owner[first]), axis=1), axis=0))
                    first = first + 1  # items can share a key
            at, item = np.unique(np.concatenate(hits), axis=0).T
            if not len(at):
                continue
            reach = at[:, None] + np.arange(length + edits)
            texts = np.where(reach < len(ids), ids[np.minimum(reach, len(ids) - 1)], -1)
            texts = np.where(np.logical_or.accumulate(texts < 0, axis=1), -1, texts)
            distance = edit_distances(items[item], texts)
            for i in np.flatnonzero(distance <= edits):
                yield int(self.item_ids[length][item[i]]), int(at[i]), int(distance[i])

    def search_texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int]]:
        """Yields ``(text number, item, first word, edits)``, the best window for each text and item."""
        # A passage that its text's end cuts off still fills a window.
        end = np.array([0] * allowed_edits(max(self.items, default=0)) + [-1], np.int32)
        find, block, sizes = self.vocabulary.get, [], []
        first = held = 0
        for i, text in enumerate(texts):
            block.append(np.fromiter(map(find, words(text), repeat(0)), np.int32))
            sizes.append(len(block[-1]) + len(end))
            held += sizes[-1]
            if held >= BLOCK_WORDS or i == len(texts) - 1:
                ends = np.cumsum(sizes)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for item, at, edits in self.search(np.concatenate([x for b in block for x in (b, end)])):
                    text_no = int(np.searchsorted(ends, at, side="right"))
                    found = edits, at - int(ends[text_no] - sizes[text_no])
                    best[text_no, item] = min(found, best.get((text_no, item), found))
                for (text_no, item), (edits, at) in sorted(best.items()):
                    yield first + text_no, item, at, edits
                first, held, block, sizes = i + 1, 0, [], []


def build_index(benchmark: DataFrame) -> BenchmarkIndex:
    """The index of a benchmark's ``(item_id, text)`` rows, which must fit in memory; null texts match nothing."""
    return BenchmarkIndex.build([(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect()])


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row ``(doc_id, item_id, first_word, edits)`` per document row and item that it holds, at the closest window; null texts hold none."""
    shared = docs.sparkSession.sparkContext.broadcast(build_index(benchmark))
    doc_type, item_type = (t.schema[c].dataType for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    arrow_type = to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.search_texts(batch.column("text").to_pylist()))
            row, item, at, edits = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array([shared.value.ids[i] for i in item], arrow_type), pa.array(at, pa.int64()), pa.array(edits, pa.int64())],
                ["doc_id", "item_id", "first_word", "edits"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, first_word bigint, edits bigint")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark; null texts hold none."""
    shared = docs.sparkSession.sparkContext.broadcast(build_index(benchmark))

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        out = pd.Series(True, index=texts.index)
        out.iloc[[row for row, *_ in shared.value.search_texts(texts.tolist())]] = False
        return out

    return docs.where(clean("text"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return contaminated_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
