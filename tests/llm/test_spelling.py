"""Spelling variants against brute force on words that the tests make up."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shardpack.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and (any(b[:i] + b[i + 1 :] == a for i in range(len(b))) or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1))


def _brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    roots = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        roots[word] = root
    return {w: (form[w], roots[w], counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def _words(n: int, seed: int = 3) -> dict[str, int]:
    draw = random.Random(seed)
    found = {"".join(draw.choices("aenirbéÀÿ", k=draw.randint(2, 6))): draw.choice([1, 2, 5, 9, 30, 200, 1200]) for _ in range(n)}
    return found | {"": 3, "x": 70, "nennen" * 400: 9, "nennen" * 399 + "nenne": 50, "東京タワー": 1, "東京タワ": 7}


@pytest.mark.parametrize("node_words", [20_000, 30])
def test_groups_equal_brute_force(spark, monkeypatch, node_words):
    monkeypatch.setattr(spelling, "NODE_WORDS", node_words)
    monkeypatch.setattr(spelling, "_TOGETHER", 500)
    counts = _words(900)
    rows = [(w, n - n // 2, 0) for w, n in counts.items()] + [(w, n // 2, 0) for w, n in counts.items()] + [(None, 5, 0)]
    table = spark.createDataFrame(rows, "word string, n long, node int")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(table).collect()}
    assert found == _brute_force(counts)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = ["Étude étude ÉTUDE naïve-naive", None, "", "abc" * 5000 + " ab1cdefg", "ÿÀé×÷ Œuvre", "naive", "naive"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
    expected = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t or "")) if len(w) >= 5)
    assert {r["word"]: r["n"] for r in spelling.count_words(table, 5).collect()} == expected


def test_search_finds_all_near_words():
    found = sorted(_words(400, 8))
    trie = spelling.Trie(pa.array(found), 0)
    one = trie.search(pa.array(found), *(pa.array([1] * len(found)).to_numpy() for _ in range(2)))
    assert sorted(zip(*(x.tolist() for x in one))) == [(i, j) for i, a in enumerate(found) for j, b in enumerate(found) if _near(a, b)]
