"""Repeated bytes of small made-up texts against a table of all passages."""

import random
from collections import Counter

import numpy as np

from seriesvault.llm import repeated_passages
from seriesvault.llm.repeated_passages import PASSAGE


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + PASSAGE] for t in data for i in range(len(t) - PASSAGE + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - PASSAGE + 1):
            if counts[t[i : i + PASSAGE]] > 1:
                gone[i : i + PASSAGE] = b"\1" * PASSAGE
        spans = [i for i in range(len(t) + 1) if (i > 0 and gone[i - 1]) != (i < len(t) and gone[i])]
        out.append((len(t), list(zip(spans[::2], spans[1::2])), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def cut(docs):
    rows = repeated_passages.text_key(docs).select("doc_id", "page").join(repeated_passages.distinct_texts_without_repeats(docs), "page").collect()
    return {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in rows}


def made_up(rng, n):
    return "".join(rng.choice("abcdefgh é漢") for _ in range(n))


def corpus():
    rng = random.Random(1)
    shared, copied = made_up(rng, 400), made_up(rng, 300)
    texts = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "ab" * 150, copied, copied, copied, made_up(rng, 900)]
    for _ in range(40):
        start = rng.randrange(200)
        part = list(shared[start : start + rng.randrange(100, 250)])
        if rng.random() < 0.4:
            part[rng.randrange(len(part))] = "#"
        texts.append(made_up(rng, rng.randrange(80)) + "".join(part) + made_up(rng, rng.randrange(80)))
    own = made_up(rng, 230)
    return [*texts, own + "x" + own + "y" + own[:210]]


def test_repeats_match_a_table_of_all_passages(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, page string")
    assert cut(docs) == dict(enumerate(expected(texts)))
    assert cut(docs.where("doc_id < 0")) == {}


def test_long_texts_are_marked_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 500)
    text = corpus()[10].encode() * 3
    pieces = [(p, x) for _, places, parts in repeated_passages._pieces([text]) for p, x in zip(places, parts)]
    starts = [p + i for p, x in pieces for i in range(len(x) - PASSAGE + 1)]
    assert starts == list(range(len(text) - PASSAGE + 1))


def test_blocks_are_compared_across_their_ends(spark):
    """A mark that is spread over blocks: each reports one of its equal passages for the others."""
    text = corpus()[10].encode()[:210]
    block = repeated_passages.compare_block(np.array([0, 0]), np.array([5 << 16, 5 << 16 | 3]), np.array([1, 2]), np.array([0, 40]), [text, text[3:] + b"abc"]).to_pydict()
    here = [x[:3] for x in zip(block["page"], block["start"], block["end"], block["repeated"]) if x[3]]
    assert here == [(1, 3, 210), (2, 40, 247)]
    assert len({h for h, here in zip(block["hash"], block["repeated"]) if not here}) == 11 + 3
