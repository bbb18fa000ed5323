"""Removes passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a passage of fixed length that also starts anywhere else. A
suffix array over all bytes would answer this: passages that start alike are neighbours
in it. As most suffixes have no such neighbour, only those that may have one are sorted:

1. Each passage is known by a mark, the few bytes in it with the least hash, so equal
   passages have equal marks. Consecutive passages share theirs. Marks that occur once
   settle their passages.
2. The rest is range-partitioned by mark, with splitters from a sample, and sorted there
   in blocks. Equal neighbours are repeats. Passages whose mark may go on beyond the
   block's ends are compared across blocks, so a mark of any frequency is spread out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesvault.llm.shingles import Powers, mix
from seriesvault.session import shared_dir

#: Bytes of a passage and of its mark.
PASSAGE, MARK = 200, 32
#: Bytes that are hashed at once, and rows that are sorted at once.
BLOCK_BYTES, BLOCK_ROWS = 1 << 21, 10_000
#: Ranges per partition, and sampled keys per range.
RANGES, SAMPLES = 3, 20
#: Join keys over which the rows of one mark are spread.
SALTS = 8
#: The last bits of a key spread the rows of one mark.
SPREAD = (1 << 16) - 1

_powers = Powers()


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` bytes."""
    up, down = _powers.upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=total[1:])
    return mix((total[size:] - total[:-size]) * down[: len(data) - size + 1])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks in both directions."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def marked_passages(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first start and number of passages for each run of passages with one mark, in texts laid end to end."""
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 3
    hashes = window_hashes(data, MARK)
    ranked = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashes), dtype=np.uint64)
    at = (sliding_least(ranked, PASSAGE - MARK + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.arange(len(at)) + PASSAGE <= np.repeat(np.cumsum(lengths), lengths)[: len(at)])
    new = np.flatnonzero(np.append(True, (np.diff(starts) > 1) | (np.diff(at[starts]) != 0))) if len(starts) else starts
    return hashes[at[starts[new]]].view(np.int64), starts[new], np.diff(np.append(new, len(starts)))


def _pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Rows, places in their texts and bytes, about BLOCK_BYTES at once; each passage is in one piece of a longer text."""
    rows, places, pieces, held = [], [], [], 0
    for row, text in enumerate(texts):
        for place in range(0, max(1, len(text) - PASSAGE + 1), BLOCK_BYTES):
            piece = text[place : place + BLOCK_BYTES + PASSAGE - 1]
            if len(piece) < PASSAGE:
                continue
            rows.append(row)
            places.append(place)
            pieces.append(piece)
            held += len(piece)
            if held >= BLOCK_BYTES:
                yield rows, places, pieces
                rows, places, pieces, held = [], [], [], 0
    if pieces:
        yield rows, places, pieces


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = batch.column("page").to_numpy()
        for rows, places, pieces in _pieces(batch.column("text").cast(pa.binary()).to_pylist()):
            lengths = np.array(list(map(len, pieces)))
            marks, starts, counts = marked_passages(np.frombuffer(b"".join(pieces), np.uint8), lengths)
            ends = np.cumsum(lengths)
            piece = np.searchsorted(ends, starts, side="right")
            first = starts - (ends - lengths)[piece] + np.array(places)[piece]
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks), pa.array(pages[np.array(rows)[piece]]), pa.array(first.astype(np.int32)), pa.array(counts.astype(np.int32))],
                ["mark", "page", "first", "n"])


def repeated_marks(pages: DataFrame) -> DataFrame:
    """``(key, page, first, n)`` for runs of ``n`` passages whose mark occurs elsewhere too; ``key`` starts with the mark."""
    marks = pages.mapInArrow(_mark, "mark long, page long, first int, n int").persist(StorageLevel.DISK_ONLY)
    spot = F.xxhash64("page", "first")
    repeated = marks.groupBy("mark").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high").select("mark")
    key = F.col("mark").bitwiseAND(F.lit(~SPREAD)).bitwiseOR(F.pmod(spot, F.lit(SPREAD + 1)))
    repeated = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = marks.withColumn("salt", F.pmod(spot, F.lit(SALTS)).cast("int")).join(repeated, ["mark", "salt"]).select(key.alias("key"), "page", "first", "n").distinct().checkpoint()
    marks.unpersist()
    return found


def sampled_splitters(keys: DataFrame, ranges: int) -> np.ndarray:
    """Keys that divide all into ranges of about equal rows, from a sample of SAMPLES for each range."""
    share = SAMPLES * ranges / max(1, keys.count())
    drawn = keys.where(F.pmod(F.xxhash64("page", "first", F.lit("splitters")), F.lit(1 << 40)) < share * (1 << 40)).select("key").toArrow()
    keys = np.sort(drawn["key"].to_numpy())
    return keys[len(keys) * np.arange(1, ranges) // ranges] if len(keys) else keys


def compare_block(buckets: np.ndarray, keys: np.ndarray, pages: np.ndarray, firsts: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
    """Repeats among the passages of rows in the order of their keys: ``(page, start, end, hash, repeated)``.

    Besides what is ``repeated`` here, there is one of each equal passages
    whose mark may also be in rows that aren't here: it is at an end of the block or of a bucket. Only these have the
    same ``hash`` elsewhere if they are repeated there.
    """
    lengths = np.array(list(map(len, texts)))
    hashes = window_hashes(np.frombuffer(b"".join(texts), np.uint8), PASSAGE)
    row, at = np.repeat(np.arange(len(texts)), lengths), np.concatenate([np.arange(n) for n in lengths])
    inside = np.flatnonzero((at <= (lengths - PASSAGE)[row])[: len(hashes)])
    row, at, hashes = row[inside], at[inside], hashes[inside]
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[order] = ~new | ~np.append(new[1:], True)
    runs = np.flatnonzero(repeated & np.append(True, ~repeated[:-1] | (row[1:] != row[:-1])))
    ends = np.flatnonzero(repeated & np.append(~repeated[1:] | (row[1:] != row[:-1]), True))
    marks = keys & ~SPREAD
    one = order[new]
    edge = np.append(True, buckets[1:] != buckets[:-1])
    one = one[np.isin(marks, marks[edge | np.append(edge[1:], True)])[row[one]]]
    first, last = np.append(runs, one), np.append(ends, one)
    start = firsts[row[first]] + at[first]
    end = firsts[row[last]] + at[last] + PASSAGE
    own = mix(mix(pages[row[runs]].view(np.uint64)) + start[: len(runs)].astype(np.uint64))
    return pa.RecordBatch.from_arrays(
        [pa.array(pages[row[first]]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(np.append(own, hashes[one]).view(np.int64)),
         pa.array(np.arange(len(first)) < len(runs))],
        ["page", "start", "end", "hash", "repeated"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            yield compare_block(*[part.column(c).to_numpy() for c in ("bucket", "key", "page", "first")], part.column("passages").to_pylist())


def repeats(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """``(page, start, end)`` for stretches of passages that occur elsewhere; they may overlap.

    ``texts`` has a row ``(page, text, copies)`` for each different text. All its columns are
    asked for here, as later, so that Spark moves the texts once for both.
    """
    marked = repeated_marks(pages)
    ranges = RANGES * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = sampled_splitters(marked, ranges)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, text, marks in zip(batch.column("page"), batch.column("text").cast(pa.binary()), batch.column("marks"), strict=True):
                text, marks = text.as_py(), marks.values
                keys, firsts, counts = (marks.field(c).to_numpy() for c in ("key", "first", "n"))
                passages = [text[i : i + n + PASSAGE - 1] for i, n in zip(firsts, counts, strict=True)]
                bucket = np.searchsorted(splitters, keys, side="right").astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket), pa.array(keys), pa.array(np.full(len(keys), page.as_py())), pa.array(firsts), pa.array(passages, pa.binary())],
                    ["bucket", "key", "page", "first", "passages"])

    by_page = marked.groupBy("page").agg(F.collect_list(F.struct("key", "first", "n")).alias("marks"))
    passages = texts.join(by_page, "page").select("page", "text", "copies", "marks").mapInArrow(cut, "bucket int, key long, page long, first int, passages binary")
    found = passages.repartition(ranges, "bucket").sortWithinPartitions("bucket", "key").mapInArrow(_compare, "page long, start int, end int, hash long, repeated boolean")
    across = found.groupBy("hash").agg(F.collect_list(F.struct("page", "start", "end")).alias("x"), F.max("repeated").alias("repeated"))
    return across.where((F.size("x") > 1) | F.col("repeated")).select(F.explode("x").alias("x")).select("x.*")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, copies, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("copies").to_pylist(), batch.column("found").to_pylist(), strict=True):
            runs: list[dict[str, int]] = []
            for x in [{"start": 0, "end": len(text)}] if copies > 1 and len(text) >= PASSAGE else sorted(found or [], key=lambda x: x["start"]):
                if runs and x["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], x["end"])
                else:
                    runs.append(x)
            edges = [0, *(x[c] for x in runs for c in ("start", "end")), len(text)]
            sizes.append(len(text))
            spans.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["page", "n_bytes", "spans", "kept"])


def text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with their texts, empty where null, and a 64-bit hash of it as ``page``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text": text, "page": F.xxhash64(text)})


def distinct_texts_without_repeats(docs: DataFrame) -> DataFrame:
    """``(page, n_bytes, spans, kept)`` for each different text in ``docs``: the bytes that repeats leave, and where those were.

    ``page`` is the text's hash. Null texts count as empty ones. Spans are sorted, apart
    and end exclusively, in bytes; they may cut a character, so ``kept`` is binary. A
    text that several rows hold is a repeat as a whole, if it is long enough.
    """
    shared_dir(docs.sparkSession)
    pages = text_key(docs).select("page", "text")
    texts = pages.groupBy("page").agg(F.min("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    found = repeats(pages, texts).groupBy("page").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return texts.join(found, "page", "left").select("page", "text", "copies", "found").mapInArrow(
        _remove, "page long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats what stands elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    cut = distinct_texts_without_repeats(docs).select(
        "page", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    return text_key(docs).select("doc_id", "page").join(cut, "page").drop("page")
