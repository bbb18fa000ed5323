"""A hash tree over a dataset, in which any row can be checked or replaced by itself.

Every row is a leaf. The rows of a source, in the order of their ids, form a tree, and
the trees' roots, in the order of the sources, form another. A parent's hash is taken
over its children's digests as text; a digest fills one block of SHA-256, so the state
before each child is a natural place to resume from. Parents keep these states: to see
what the root becomes with another row in a leaf's place, each parent on the way resumes
the state before that child and takes in the replacement and what stands right of it.

Trees are built in pieces of as many levels as one task can hold. A row meets the
states above its piece once, not level by level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesvault.operators.keys import assign_keys
from seriesvault.session import shared_dir

#: Children of a parent, and levels that are built at once.
FAN_OUT, LEVELS = 3, 8
#: Rows that a task works on at once, about.
ROWS_AT_ONCE = 20_000

_PRIMES = [p for p in range(2, 312) if all(p % d for d in range(2, math.isqrt(p) + 1))]
#: The start state and the round constants of SHA-256: fractions of roots of the first primes.
_START = np.array([int(math.sqrt(p) % 1 * 2**32) for p in _PRIMES[:8]], np.uint32)
_ROUNDS = np.array([int(math.cbrt(p) % 1 * 2**32) for p in _PRIMES], np.uint32)
#: Four hexadecimal digits for each 16-bit number, as one word of a block.
_HEX = np.frombuffer(b"".join(b"%04x" % i for i in range(1 << 16)), ">u4").astype(np.uint32)
#: How a node hangs under its parent: which child it is, of how many, the state before it, and all children.
STEP = np.dtype([("slot", "u1"), ("size", "u1"), ("before", "u4", 8), ("children", "u4", (FAN_OUT, 8))])


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x >> np.uint32(by)) | (x << np.uint32(32 - by))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states, ``(n, 8)``, after one more block each, ``(n, 16)``."""
    w = list(np.ascontiguousarray(blocks.T))
    for i in range(16, 64):
        x, y = w[i - 15], w[i - 2]
        w.append(w[i - 16] + w[i - 7] + (_turn(x, 7) ^ _turn(x, 18) ^ (x >> np.uint32(3))) + (_turn(y, 17) ^ _turn(y, 19) ^ (y >> np.uint32(10))))
    a, b, c, d, e, f, g, h = np.ascontiguousarray(states.T)
    for k, x in zip(_ROUNDS, w, strict=True):
        t = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + (x + k)
        s = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = t + s, a, b, c, d + t, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], axis=1)


def absorb_digests(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """States after the digests' 64 hexadecimal digits each."""
    return absorb(states, np.stack([_HEX[digests >> np.uint32(16)], _HEX[digests & np.uint32(0xFFFF)]], axis=2).reshape(-1, 16))


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The digests of states that have taken in so many blocks."""
    last = np.zeros((len(states), 16), np.uint32)
    last[:, 0], last[:, 15] = 1 << 31, blocks.astype(np.uint32) * np.uint32(512)
    return absorb(states, last)


def start_states(n: int) -> np.ndarray:
    return np.tile(_START, (n, 1))


def climb(digests: np.ndarray, group: np.ndarray, place: np.ndarray, height: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Builds a tree of ``height`` over each group of sorted nodes; yields the nodes that get a parent at a level, and their steps.

    At the end, nodes without a parent are yielded with their group's top digest.
    """
    node, level = np.arange(len(digests)), 0
    while (up := height > level).any():
        above = np.where(up, place // FAN_OUT, place)
        new = np.append(True, (group[1:] != group[:-1]) | (above[1:] != above[:-1]))
        first, parent = np.flatnonzero(new), np.cumsum(new) - 1
        slot, size = np.arange(len(parent)) - first[parent], np.bincount(parent)
        steps = np.zeros(len(first), STEP)
        steps["size"] = size
        steps["children"][parent, slot] = digests
        before = np.zeros((FAN_OUT + 1, len(first), 8), np.uint32)
        before[0] = _START
        for i in range(FAN_OUT):
            there = size > i
            before[i + 1, there] = absorb_digests(before[i, there], steps["children"][there, i])
        rows = np.flatnonzero(up[node])
        own = steps[parent[node[rows]]]
        own["slot"] = slot[node[rows]]
        own["before"] = before[own["slot"], parent[node[rows]]]
        yield rows, own
        hashed = finish(before[size, np.arange(len(first))], size)
        digests = np.where(up[first][:, None], hashed, digests[first])
        node, group, place, height, level = parent[node], group[first], above[first], height[first], level + 1
    yield node, digests[node]


def fold(found: np.ndarray, proof: np.ndarray, proved: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> None:
    """Takes ``found`` one level up in the given rows, and their siblings into the running hash ``proof`` of ``proved`` digests."""
    slot, size = steps["slot"], steps["size"]
    state = absorb_digests(steps["before"], found[rows])
    for i in range(FAN_OUT):
        right = (i > slot) & (i < size)
        state[right] = absorb_digests(state[right], steps["children"][right, i])
        beside = (i != slot) & (i < size)
        proof[rows[beside]] = absorb_digests(proof[rows[beside]], steps["children"][beside, i])
        proved[rows[beside]] += 1
    found[rows] = finish(state, size)


def _height(total: np.ndarray) -> np.ndarray:
    return np.searchsorted(FAN_OUT ** np.arange(39, dtype=np.int64), total)


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").astype(np.uint32).reshape(-1, 8)


def _binary(digests: np.ndarray) -> pa.Array:
    data = digests.astype(">u4").tobytes()
    return pa.array([data[i : i + 32] for i in range(0, len(data), 32)], pa.binary())


def _piece(levels: int) -> Column:
    return F.floor(F.col("place") / FAN_OUT**levels).alias("piece")


def _in_pieces(nodes: DataFrame) -> DataFrame:
    """Nodes gathered by tree and piece, which ``piece_id`` tells apart, in order."""
    return nodes.withColumn("piece_id", F.xxhash64("tree", "piece")).repartition("tree", "piece").sortWithinPartitions("tree", "piece", "place")


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            ids = table["piece_id"].to_numpy()
            end = int((np.flatnonzero(ids != ids[-1]) + 1).max(initial=0))
            if end:
                yield table.slice(0, end)
            held = table.slice(end).to_batches()
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _climb_table(table: pa.Table, levels: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    height = np.minimum(levels, _height(table["total"].to_numpy()))
    return climb(_words(table["digest"]), table["piece_id"].to_numpy(), table["place"].to_numpy() % FAN_OUT**levels, height)


def _tops(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_pieces(batches):
        *_, (_, top) = _climb_table(table, levels)
        ids = table["piece_id"].to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        rows = table.take(pa.array(first)).combine_chunks().to_batches()[0]
        total = -(-rows.column("total").to_numpy() // FAN_OUT**levels)
        yield pa.RecordBatch.from_arrays([rows.column("tree"), rows.column("piece"), pa.array(total), _binary(top[first])], ["tree", "place", "total", "digest"])


def _paths(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_pieces(batches):
        path: list[list[bytes]] = [[] for _ in range(len(table))]
        *steps_up, (_, top) = _climb_table(table, levels)
        for rows, steps in steps_up:
            for i, step in zip(rows, steps, strict=True):
                path[i].append(step.tobytes())
        columns = [table[c].combine_chunks() for c in ("tree", "place", "piece")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(map(b"".join, path), pa.binary()), _binary(top)], ["tree", "place", "piece", "path", "top"])


def place_in_trees(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, and the ``total`` of its nodes."""
    numbered = assign_keys(nodes, ["tree", *order], "at")
    trees = numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("total"))
    return numbered.join(trees, "tree").withColumn("place", F.col("at") - F.col("first")).drop("at", "first")


def tops_of_pieces(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``(tree, place, total, digest)`` for the top of each piece of the trees."""
    pieces = nodes.select("tree", "place", "total", "digest", _piece(levels))
    return _in_pieces(pieces).mapInArrow(partial(_tops, levels), "tree string, place long, total long, digest binary")


def paths_to_tops(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``(tree, place, path, top)``: the steps from each node to its tree's top, and the top."""
    nodes = nodes.checkpoint()
    found = _in_pieces(nodes.withColumn("piece", _piece(levels))).mapInArrow(partial(_paths, levels), "tree string, place long, piece long, path binary, top binary")
    if (nodes.agg(F.max("total")).first()[0] or 0) <= FAN_OUT**levels:
        return found.drop("piece")
    above = paths_to_tops(tops_of_pieces(nodes, levels), levels).select("tree", F.col("place").alias("piece"), F.col("path").alias("further"), "top")
    return found.drop("top").join(above, ["tree", "piece"]).select("tree", "place", F.concat("path", "further").alias("path"), "top")


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values of a row: each with its length in bytes, or a dash where it is null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def audit(docs: DataFrame, found_text: str, levels: int = LEVELS) -> DataFrame:
    """Checks every row of ``docs`` against the tree over all of them, with the text that was found in the column ``found_text``.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``: the
    root that results if the row as found stood in the leaf's place, and whether it is
    the true one. ``proof_sha256`` is over the siblings on the way up. A null source is a
    source of its own, before all others; rows with equal ids are in the order of their digests.
    """
    shared_dir(docs.sparkSession)
    digest = lambda text: F.unhex(row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)]))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = place_in_trees(docs.select("doc_id", source.alias("tree"), digest("text").alias("digest"), digest(found_text).alias("found")), ["doc_id", "digest"])
    in_source = paths_to_tops(tops_of_pieces(leaves, levels), levels).checkpoint()
    subroots = in_source.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("digest"))
    subroots = place_in_trees(subroots, ["source"]).checkpoint()
    to_root = subroots.select("source", "place").join(paths_to_tops(subroots.select("tree", "place", "total", "digest"), levels), "place").select(F.col("source").alias("tree"), F.col("path").alias("further"), F.col("top").alias("root"))
    above = in_source.join(to_root, "tree").select("tree", F.col("place").alias("piece"), F.lit(-1).cast("long").alias("place"), F.concat("path", "further").alias("path"), F.col("top").alias("subroot"), "root")
    pieces = leaves.withColumn("piece", _piece(levels)).unionByName(above, allowMissingColumns=True)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_pieces(batches):
            is_leaf = table["place"].to_numpy() >= 0
            of, tops = np.cumsum(~is_leaf)[is_leaf] - 1, table.filter(pa.array(~is_leaf))
            rows = table.filter(pa.array(is_leaf))
            leaf, new = _words(rows["digest"]), _words(rows["found"])
            proof, proved = start_states(len(rows)), np.zeros(len(rows), np.int64)
            *steps_up, _ = _climb_table(rows, levels)
            for at, steps in steps_up:
                fold(new, proof, proved, at, steps)
            paths = [np.frombuffer(x, STEP) for x in tops["path"].to_pylist()]
            length = np.array([len(x) for x in paths])
            for level in range(length.max()):
                at = np.flatnonzero(length[of] > level)
                steps = np.array([x[min(level, len(x) - 1)] if len(x) else np.zeros((), STEP) for x in paths], STEP)
                fold(new, proof, proved, at, steps[of[at]])
            subroot, root = _words(tops["subroot"])[of], _words(tops["root"])[of]
            digests = [leaf, subroot, root, finish(proof, proved), new]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].combine_chunks(), *map(_binary, digests), pa.array((new == root).all(axis=1))],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} binary' for c in names)}, verified boolean"
    checked = _in_pieces(pieces).mapInArrow(check, schema)
    return checked.select("doc_id", *[F.lower(F.hex(c)).alias(c) for c in names], "verified")
