"""Byte-level BPE over whole texts, however long a single text is.

Texts are cut into overlapping chunks that are split into pre-tokens
independently. Pre-token boundaries depend only on the text that follows them,
so once two neighbouring chunks share a boundary they agree from there on; the
stitcher switches from one chunk to the next at such a boundary and re-splits
the stretch between them where the overlap holds none. The pieces are then
encoded by merge rank, and decoding concatenates the tokens' raw bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's training split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A match can change if fewer characters than its longest fixed alternative follow.
LOOKAHEAD = 3
#: Pre-tokens whose ids a worker remembers, and texts whose ids it holds at once.
CACHED_PIECES, ROWS_AT_ONCE = 200_000, 256

_split = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> bytes:
    """The rank file's content: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary(dict):
    """Maps a pre-token to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self.tokens = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            self.tokens[rank] = token

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        # The usual call would split the piece again, which overflows the stack on millions of blanks.
        ids = np.array(self.encoding._encode_single_piece(piece), dtype="<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def piece_starts(text: str) -> np.ndarray:
    """Start position of every pre-token of a chunk."""
    lengths = np.fromiter(map(len, _split(text)), dtype=np.int64)
    return np.concatenate(([0], np.cumsum(lengths)[:-1])) if len(lengths) else np.zeros(0, np.int64)


def stitch(chunks: list[tuple[int, str, np.ndarray]]) -> Iterator[list[str]]:
    """Yields the pre-tokens of a text from its chunks ``(offset, text, starts)``.

    Chunks are in text order, and each but the last reaches into the next.
    """
    offset, text, starts = chunks[0]
    at = offset
    for next_offset, next_text, next_starts in chunks[1:]:
        settled = starts[:-1] + offset
        settled = settled[(settled >= at) & (settled <= offset + len(text) - LOOKAHEAD)]
        shared = np.intersect1d(settled, next_starts + next_offset, assume_unique=True)
        if len(shared):
            yield _pieces(offset, text, starts, at, int(shared[0]))
            at = int(shared[0])
            offset, text, starts = next_offset, next_text, next_starts
        else:
            text = text[at - offset : next_offset - offset] + next_text[max(0, at - next_offset) :]
            offset, starts = at, piece_starts(text)
    yield _pieces(offset, text, starts, at, offset + len(text))


def _pieces(offset: int, text: str, starts: np.ndarray, at: int, end: int) -> list[str]:
    own = starts[(starts >= at - offset) & (starts < end - offset)].tolist()
    return [text[a:b] for a, b in zip(own, [*own[1:], end - offset], strict=True)] if own else []


def encode_texts(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
    chunk_chars: int = 1 << 15, overlap: int = 1 << 9, read_back: bool = False,
) -> DataFrame:
    """One row ``(id, ids binary)`` per input row: the text's token ids, 4 bytes each.

    With ``read_back``, ``decoded`` holds the bytes that the ids decode to.

    A null text counts as empty and gives no ids; repeated rows are encoded each.
    Texts of one chunk are encoded where they are read. The chunks of longer
    texts spread over all tasks and only meet to be stitched.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def output(vocab: Vocabulary, ids: pd.Series, encoded: list[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"id": ids, "ids": encoded} | ({"decoded": list(map(vocab.decode, encoded))} if read_back else {}))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(shared.value)
        for pdf in batches:
            for i in range(0, len(pdf), ROWS_AT_ONCE):
                part = pdf.iloc[i : i + ROWS_AT_ONCE]
                yield output(vocab, part["id"], [vocab.encode(_split(t)) for t in part["text"]])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(starts=[piece_starts(t).tobytes() for t in pdf["chunk"]])

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        vocab = vocabulary(shared.value)
        pdf = pdf.sort_values("k")
        chunks = [(k * chunk_chars, t, np.frombuffer(s, np.int64)) for k, t, s in zip(pdf["k"], pdf["chunk"], pdf["starts"], strict=True)]
        return output(vocab, pdf["id"].iloc[:1], [b"".join(vocab.encode(p) for p in stitch(chunks))])

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, ids binary" + ", decoded binary" * read_back
    long = F.length("text") > chunk_chars
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    chunks = (
        rows.where(long)
        .select(F.monotonically_increasing_id().alias("row"), "id", parts.alias("parts"))
        .select("row", "id", F.posexplode(F.transform("parts", lambda p, i: F.concat(p, F.substring(F.coalesce(F.get("parts", i + 1), F.lit("")), 1, overlap)))).alias("k", "chunk"))
        .repartition("row", "k")
        .mapInPandas(split, f"row bigint, id {docs.schema[id_col].dataType.simpleString()}, k int, chunk string, starts binary")
    )
    return rows.where(~long).mapInPandas(encode, schema).unionByName(chunks.groupBy("row").applyInPandas(join, schema))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids in ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(vocabulary(shared.value).decode)

    return encoded.withColumn("decoded", decode("ids"))


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(ranks_file()), read_back=True)
    return encoded.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
