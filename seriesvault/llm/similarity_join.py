"""Links documents whose sets of word shingles overlap enough, without comparing all pairs.

Sets are treated by size. A small set is split into few fixed subsets of its
shingles, so many that two linked sets must agree in one of them; equal subsets
meet in a shuffle. Splitting costs more the larger a set is, so the few largest
sets are compared by scanning inverted lists instead. The boundary between the
two is where their estimated costs balance.

Candidates are first compared by short sketches, which rule out most pairs that
aren't linked and never one that is. What remains falls into small groups, whose
texts are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesvault.llm.shingles import mix, shingle_set
from seriesvault.session import shared_dir

#: Each class of set sizes reaches up to this many times its least size.
CLASS_RATIO = 1.5
#: Subsets beyond the number that linked sets can differ in; sets with more empty subsets than this also match by those.
SPARE_SUBSETS = 2
#: Cost of shuffling a shingle's share of subsets, in shingles scanned.
SHUFFLE_COST = 200
#: Slices of the hash space over which the inverted lists of large sets are spread.
SLICES = 16
#: Shingles that one task compares at once.
BLOCK_SHINGLES = 4_000_000
#: Bits of a subset's key. Keys only nominate candidates, so shorter ones are safe, and smaller when they move.
KEY_BITS = 48
#: Bits that tell most texts apart from those that are looked for.
FILTER_BITS = 1 << 27

_CLASSES = np.unique(np.ceil(CLASS_RATIO ** np.arange(90)).astype(np.int64))


def linked(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + sizes - common)


def subset_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """A key for each fixed subset of a set, for its own size class and, near the upper end, the next.

    Linked sets differ in at most ``(1 - t) / (1 + t)`` of their joint size, and each
    difference spoils one subset.
    """
    own, out = int(np.searchsorted(_CLASSES, len(items), side="right")) - 1, []
    for level in (own, own + 1):
        if level > own and len(items) * 100 < percent * _CLASSES[level]:
            break
        subsets = 2 * int(_CLASSES[level + 1] - 1) * (100 - percent) // (100 + percent) + 1 + SPARE_SUBSETS
        part = ((items >> np.uint64(32)) * np.uint64(subsets)) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        salt = np.uint64(level << 40)
        out.append(mix(np.add.reduceat(mix(items), first) + mix(part[first] + salt)))
        if subsets - len(first) > SPARE_SUBSETS:
            empty = np.setdiff1d(np.arange(subsets, dtype=np.uint64), part[first])
            out.append(mix(mix(empty + salt)))
    return np.concatenate(out)


def parities(items: np.ndarray) -> bytes:
    """A bit per bucket of a hashed set: whether it holds an odd number of items.

    Two sets differ in at least as many items as their bits do. The number of buckets
    is a power of two, at least the set's size.
    """
    buckets = 1 << max(6, (len(items) - 1).bit_length())
    odd = np.bincount((items & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """The sketch as it would be with ``width`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width // 8), axis=0)


def link_block(nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int, sets: list[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Yields ``(node, representative)`` for the nodes that links join, representatives left out.

    Without ``sets``, nodes that the sketches can't tell apart count as linked.
    """
    order = np.argsort(sizes, kind="stable")
    nodes, sizes, sketches = nodes[order], sizes[order], [sketches[i] for i in order]
    if sets is not None:
        sets = [sets[i] for i in order]
        distinct, items = np.unique(np.concatenate(sets), return_inverse=True)
        items, mark = np.split(items, np.cumsum(sizes)[:-1]), np.zeros(len(distinct), np.int64)
    group = np.arange(len(nodes))
    widths = np.array([len(x) for x in sketches])
    reach = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for width in np.unique(widths):
        first, end = np.searchsorted(widths, [width, width + 1])
        bits = np.stack([_folded(x, width) for x in sketches[first : reach[end - 1]]])
        for i in range(first, end):
            others = i + 1 + np.flatnonzero(group[i + 1 : reach[i]] != group[i])
            if not len(others):
                continue
            apart = np.bitwise_count(bits[others - first] ^ bits[i - first]).sum(axis=1, dtype=np.int64)
            near = others[(100 + percent) * apart <= (100 - percent) * (sizes[others] + sizes[i])]
            if sets is not None and len(near):
                mark[items[i]] = 1
                starts = np.cumsum(sizes[near]) - sizes[near]
                common = np.add.reduceat(mark[np.concatenate([items[j] for j in near])], starts)
                mark[items[i]] = 0
                near = near[linked(common, sizes[i], sizes[near], percent)]
            if len(near):
                group[np.isin(group, group[near])] = group[i]
    order = np.argsort(group, kind="stable")
    for own in np.split(nodes[order], np.flatnonzero(np.diff(group[order])) + 1):
        yield from ((int(x), int(own.min())) for x in own if x != own.min())


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by the keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys), strict=True))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                held.append(batch.slice(start, i - start))
                if (table := pa.Table.from_batches(held)).num_rows:
                    yield table
                held, start, last = [], i, value
        held.append(batch.slice(start))
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield table


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def _links(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], pa.int64()) for i in (0, 1)], ["node", "hub"])


def _node(items: np.ndarray) -> int | None:
    """One number for a set."""
    return int(mix(items).sum(dtype=np.uint64).astype(np.int64)) if len(items) else None


def size_boundary(texts: DataFrame) -> int:
    """The set size from which on scanning inverted lists is cheaper than shuffling subsets.

    At most SHUFFLE_COST sets are larger, as a text has no more shingles than words,
    and at most one word more than blanks.
    """
    size = F.length("text") - F.length(F.translate("text", " \t\n\x0b\x0c\r", "")) + 1
    rows = texts.where(size >= 1).groupBy(F.floor(F.log2(size) * 4).alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()
    large, boundary = 0, 1 << 40
    for k, n in sorted(((r["k"], r["n"]) for r in rows), reverse=True):
        large += n
        if large > SHUFFLE_COST:
            break
        boundary = int(2 ** (k / 4))
    return boundary


def connected(links: DataFrame) -> DataFrame:
    """``(node, hub)`` with each node's least reachable node as hub, from links with ``hub < node``; hubs are left out.

    Alternates between linking a node's greater and its lesser neighbours to the
    least one, which leaves a star for each component.
    """
    def state(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first())

    links = links.distinct().checkpoint()
    before = None
    while before != (now := state(links)):
        before = now
        both = links.unionByName(links.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
        least = both.groupBy("node").agg(F.least("node", F.min("hub")).alias("least"))
        greater = both.where("hub > node").join(least, "node").select(F.col("hub").alias("node"), F.col("least").alias("hub")).distinct()
        least = greater.groupBy("node").agg(F.min("hub").alias("least"))
        lesser = greater.join(least, "node").where("hub > least").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        links = lesser.unionByName(least.withColumnRenamed("least", "hub")).distinct().checkpoint()
    return links


def _in_blocks(rows: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """``rows`` placed so that any two under one ``hub`` meet in a block ``(hub, i, j)`` of bounded size, with their ``contents`` by ``key``."""
    blocks = rows.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = (
        rows.join(blocks, "hub").withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "own", "other")
    )
    return contents.join(placed, key).repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j")


def _in_slices(sets: DataFrame) -> DataFrame:
    """``(slice, i, j, node, items)``, placed so that each set that is ``above`` meets all others of its slice, in blocks of bounded size.

    Others don't need to meet here, so the rows grow with their number and not with its square.
    """
    shingles = F.octet_length("items") / 8
    blocks = sets.groupBy("slice").agg(
        F.ceil(F.sum(F.when(F.col("above"), shingles)) / BLOCK_SHINGLES).cast("int").alias("upper"),
        F.ceil(F.sum(shingles) / BLOCK_SHINGLES).cast("int").alias("all")).where("upper > 0")
    sets = sets.join(F.broadcast(blocks), "slice")  # a row per slice

    def place(rows: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        ends = F.pmod(F.hash("node"), F.col(own)).alias(names[0]), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1])
        return rows.select("slice", "node", "items", *ends)

    placed = place(sets.where("above"), "upper", "all", ("i", "j")).unionByName(place(sets, "all", "upper", ("j", "i")))
    return placed.repartition("slice", "i", "j").sortWithinPartitions("slice", "i", "j")


def _page_filter(pages: DataFrame) -> Callable[[pa.Array], pa.Array]:
    """Tells of pages whether they may be among ``pages``: all that are, and few others, by a bitmap of fixed size."""
    bit = F.pmod("page", F.lit(FILTER_BITS)) + 1
    rows = pages.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    wanted = pages.sparkSession.sparkContext.broadcast(bits.ravel())

    def may_hold(page: pa.Array) -> pa.Array:
        at = page.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array((wanted.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return may_hold


def _texts_of(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """One row ``(page, text)`` for each ``page`` in ``pages``, by the hash of the text.

    Most other texts are left out first, so these don't move.
    """
    may_hold = _page_filter(pages)

    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(may_hold(batch.column("page")))

    return texts.mapInArrow(sieve, "page bigint, text string").groupBy("page").agg(F.min("text").alias("text"))


def _members(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(doc_id, page, n_shingles, hub)`` per row of ``docs``; linked rows have the same ``hub``, rows without words none. ``page`` is the text's hash."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("page"), "doc_id", "text")
    boundary = size_boundary(texts)
    large_from = boundary * percent // 100

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task send their subsets once
        for batch in batches:
            nodes, keys = [], []
            for text in batch.column("text").to_pylist():
                items = shingle_set(text, shingle_words)
                node = _node(items)
                if node is not None and node not in seen and len(items) <= boundary:
                    keys.append((subset_keys(items, percent) >> np.uint64(64 - KEY_BITS)).view(np.int64))
                    nodes.append(np.full(len(keys[-1]), node))
                seen.add(node)
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(keys))], ["node", "key"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sizes, slices, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                items = shingle_set(text, shingle_words)
                node = _node(items)
                new = node is not None and node not in seen
                nodes.append(node)
                sizes.append(len(items))
                cuts = np.searchsorted(items >> np.uint64(60), np.arange(1, SLICES)) if new and len(items) > large_from else None
                slices.append([x.tobytes() for x in np.split(items, cuts)] if cuts is not None else None)
                sketches.append(parities(items) if new else None)
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page"), batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(slices, pa.list_(pa.binary())), pa.array(sketches, pa.binary())],
                ["page", "doc_id", "node", "n_shingles", "slices", "sketch"])

    def exact(nodes: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        return _links(list(link_block(nodes, np.array([len(x) for x in sets]), [parities(x) for x in sets], percent, sets)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["slice", "i", "j"]):
            table = table.group_by("node").aggregate([("items", "min")])
            yield exact(table["node"].to_numpy(), _sets(table["items_min"]))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["hub", "i", "j"]):
            yield _links(list(link_block(table["node"].to_numpy(), table["n_shingles"].to_numpy(), table["sketch"].to_pylist(), percent)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _grouped(batches, ["hub", "i", "j"]):
            yield exact(table["node"].to_numpy(), [shingle_set(t, shingle_words) for t in table["text"].to_pylist()])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = texts.mapInArrow(describe, f"page bigint, doc_id {id_type}, node bigint, n_shingles bigint, slices array<binary>, sketch binary").checkpoint()

    # Sets that share a subset gather under the least of them, so any two that can be linked meet under one hub.
    same_key = Window.partitionBy("key")
    small = (
        texts.select("text").mapInArrow(split, "node bigint, key bigint")
        .select("node", F.min("node").over(same_key).alias("hub"), F.max("node").over(same_key).alias("last"))
        .where("hub < last").select("node", "hub").distinct()
    )
    # Where two sets are linked, they are at least as similar in one slice.
    sliced = described.where("slices is not null")
    sliced = sliced.join(sliced.groupBy("node").agg(F.min("page").alias("page")).select("page"), "page", "left_semi")
    sliced = sliced.select("node", (F.col("n_shingles") > boundary).alias("above"), F.posexplode("slices").alias("slice", "items"))
    large = _in_slices(sliced.where(F.octet_length("items") > 0)).mapInArrow(scan, "node bigint, hub bigint")
    large = large.unionByName(large.select(F.col("hub").alias("node"), "hub"))
    candidates = small.unionByName(large).distinct()

    # One row for each different text.
    one = described.where("sketch is not null").groupBy("node").agg(F.min(F.struct("page", "n_shingles", "sketch")).alias("d")).select("node", "d.*")
    placed = one.select("node", "n_shingles").join(candidates, "node").checkpoint()
    sifted = connected(_in_blocks(placed, one.select("node", "sketch"), "node").mapInArrow(sift, "node bigint, hub bigint"))
    sifted = sifted.unionByName(sifted.select(F.col("hub").alias("node"), "hub").distinct())

    # Texts move rather than their sets, which are larger and can't be compressed.
    chosen = one.drop("sketch").join(sifted, "node").checkpoint()
    links = _in_blocks(chosen, _texts_of(texts.drop("doc_id"), chosen), "page").mapInArrow(verify, "node bigint, hub bigint")

    members = described.select("doc_id", "page", "node", "n_shingles")
    return (
        members.where("node is not null").join(connected(links), "node", "left").withColumn("hub", F.coalesce("hub", "node"))
        .unionByName(members.where("node is null").withColumn("hub", F.lit(None).cast("bigint"))).drop("node")
    )


def similar_components(docs: DataFrame, shingle_words: int = 4, percent: int = 85) -> DataFrame:
    """One row ``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Documents link where their sets' Jaccard similarity is at least ``percent``
    hundredths; ``component_id`` is the least ``doc_id`` that links reach, null if
    none of them has one. Texts that are null or without words have no shingles and
    are linked with nothing. Sets are known by 64-bit hashes.
    """
    members = _members(docs, shingle_words, percent)
    member = members.where("hub is not null")
    least = member.groupBy("hub").agg(F.min("doc_id").alias("component_id"))
    return (
        member.join(least, "hub").select("doc_id", "n_shingles", "component_id")
        .unionByName(members.where("hub is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component, that of the least ``doc_id``, and every row without words.

    A row without an id is kept only where no row of its component has one. Most rows
    are alone in theirs and stay where they are; only others move to be chosen from.
    """
    members = _members(docs, shingle_words, percent).where("hub is not null")
    alike = members.groupBy("hub", "page", F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("id")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "page", "id", "copies")).alias("first")
    hubs = alike.groupBy("hub").agg(first, F.sum("copies").alias("rows"))
    kept = hubs.select("first.page", "first.id", "first.copies")
    has_company = F.arrow_udf(_page_filter(alike.join(hubs.where("rows > 1").select("hub"), "hub").select("page")), "boolean")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("page"), F.coalesce(F.xxhash64("doc_id"), F.lit(0)).alias("id"), has_words.alias("has_words"))
    rows = rows.withColumn("moves", F.col("has_words") & has_company("page"))
    found = rows.where("moves").select("doc", "page", "id").join(kept, ["page", "id"])
    copies = found.where("copies > 1").groupBy("page", "id").agg(F.first("doc").alias("doc"))
    return rows.where("not moves").select("doc").unionByName(found.where("copies = 1").select("doc")).unionByName(copies.select("doc")).select("doc.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-equal documents over all of ``documents``."""
    return similar_components(spark.read.parquet(f"{root}/documents.parquet"))
