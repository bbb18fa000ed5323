"""Near words of small made-up vocabularies against comparing all pairs."""

import random
from collections import Counter

import pytest

from seriesvault.llm import spelling_variants


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(links[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(links[w]), counts.get(forms[w]))
    return out


@pytest.mark.parametrize("frequent", [2, 50])
def test_variants_match_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    rng = random.Random(frequent)
    words = [None, "", "short", "onceonly"]
    for _ in range(25):
        word, n = "".join(rng.choice("abcdé") for _ in range(rng.randrange(6, 14))), 300
        while n > 1:
            words += [word] * n
            for _ in range(6):
                i, letter = rng.randrange(len(word) + 1), rng.choice(["", *"abcdéÿ"])
                words += [word[:i] + letter + word[i + rng.randrange(2) :]] * rng.randrange(1, 4)
            i, n = rng.randrange(len(word)), n // 12
            word = word[:i] + rng.choice("xyz") + word[i + 1 :]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants.group_spellings(table).collect()}
    assert found == expected(words)


def test_runs_of_letters(spark):
    texts = [(1, "Größere ABCDEFGÉ-abcdefg abcdef 1abcdefgh1"), (2, None), (3, "")]
    table = spark.createDataFrame([(*r, "x") for r in texts], "doc_id long, text string, word string")
    rows = [tuple(r) for r in spelling_variants.letter_runs(table).collect()]
    assert rows == [(1, "größere"), (1, "abcdefgÉ"), (1, "abcdefg"), (1, "abcdefgh")]
    assert spelling_variants.group_spellings(table.where("doc_id > 3").select("word")).count() == 0
