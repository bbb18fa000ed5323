"""The tree over small made-up rows against hashes taken one by one."""

import hashlib
import random

import pytest

from seriesvault.llm import hash_tree


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def proofs(nodes):
    """The root and each node's siblings on the way to it."""
    paths, of = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for member in of[i]:
                    paths[member] += [nodes[j] for j in run if j != i]
        nodes, of = [sha(*[nodes[i] for i in run]) for run in runs], [sum((of[i] for i in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Brute force: every changed row gets a tree of its own."""
    def root_of(leaves):
        order = lambda k: (k[0] is not None, (k[0] or "").encode(), k[1])
        sources = list(dict.fromkeys(k[0] for k in sorted(leaves, key=order)))
        trees = {s: proofs([leaves[k] for k in sorted(leaves, key=order) if k[0] == s]) for s in sources}
        return sources, trees, *proofs([trees[s][0] for s in sources])

    leaves = {(r[1], r[0]): leaf(r[:5]) for r in rows}
    sources, trees, root, above = root_of(leaves)
    out = {}
    for r in rows:
        own = sorted(k[1] for k in leaves if k[0] == r[1])
        siblings = trees[r[1]][1][own.index(r[0])] + above[sources.index(r[1])]
        folded = root_of(leaves | {(r[1], r[0]): leaf((*r[:4], r[5]))})[2]
        out[r[0]] = (leaves[r[1], r[0]], trees[r[1]][0], root, sha(*siblings), folded, r[4] == r[5])
    return out


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_row_folds_to_the_root(spark, levels):
    rng = random.Random(levels)
    texts = [None, "", "a\nb", "é 漢字\n𝒜", "x" * 500]
    rows = []
    for i in rng.sample(range(1000), 40):
        text = rng.choice(texts)
        source = rng.choice([None, "", "a", "a", "a", "é", "z"])
        rows.append((i, source, rng.choice([None, "en"]), rng.choice([None, 7]), text, text and text.replace("\n", "") if i % 2 else text))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, found string")
    found = {r["doc_id"]: tuple(r)[1:] for r in hash_tree.audit(table, "found", levels).collect()}
    assert found == expected(rows)


def test_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string"
    assert hash_tree.audit(spark.createDataFrame([], schema), "text").count() == 0
    alone = hash_tree.audit(spark.createDataFrame([(1, None, None, None, None, "x", None)], schema), "text").first()
    assert alone["verified"] and alone["leaf"] == alone["root"] == leaf((1, None, None, None, None)) and alone["proof_sha256"] == sha()
    same = [(None, "s", None, None, "text", "x", None)] * 5 + [(3, "s", None, None, "text", "x", None)] * 5
    rows = hash_tree.audit(spark.createDataFrame(same, schema), "text").collect()
    assert len(rows) == 10 and all(r["verified"] for r in rows)
