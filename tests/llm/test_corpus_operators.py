"""Operators that compare documents with each other, against brute force on rows built here."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shardpack.llm import blocks, language_model, near_duplicates, repeats


def _texts(seed: int = 5) -> list[str | None]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(draw.randint(2, 6)))
    base = [[word() for _ in range(120)] for _ in range(12)]
    near = [[w if i != 60 else "other" for i, w in enumerate(words)] for words in base[:6] for _ in range(2)]
    shared = [[*base[7][:60], *(word() for _ in range(100))] for _ in range(5)]
    return [" ".join(w) for w in base + near + shared] + [None, "", "one two", "One  TWO", "x" * 900, "ab " * 300, " ".join(base[0])]


def test_groups_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in near_duplicates.group(docs).collect()}
    assert [(rows[i]["n_shingles"], rows[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]
    assert near_duplicates.group(docs.limit(0)).count() == 0


def _check_removed(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, text in enumerate(data):
        gone = {at + j for at in range(len(text) - 199) if seen[text[at : at + 200]] > 1 for j in range(200)}
        assert (rows[i]["n_bytes"], rows[i]["n_removed"]) == (len(text), len(gone))
        assert bytes(rows[i]["kept"]) == bytes(b for j, b in enumerate(text) if j not in gone)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_removed_passages_equal_brute_force(spark):
    _check_removed(spark, _texts())


def _notices(seed: int = 6) -> list[str]:
    """Texts that share a passage, each between words of its own; some also share what follows."""
    draw = random.Random(seed)
    some = lambda n: "".join(draw.choice("abcdefg ") for _ in range(n))
    notice, ends = some(230), [some(90) for _ in range(40)]
    return [some(draw.randint(0, 200)) + notice[: draw.choice([150, 230])] + draw.choice(ends) + some(150) for _ in range(600)]


def test_passages_in_very_many_places_equal_brute_force(spark):
    _check_removed(spark, _notices() + _texts())


def test_one_group_never_gets_all_surroundings_of_a_frequent_anchor():
    texts = _notices()
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    found = repeats._Anchors(table)
    asked = {"bucket": 0, "block": 1, "keys": blocks.write_sorted(found.keys[found.asked]), **{name: getattr(found, name)[found.asked].tobytes() for name in ("around", "several", "many")}}
    shown = repeats._show(table, repeats._answer(pa.Table.from_pylist([asked])).to_pylist(), 3, 1)
    keys = Counter(key for row in shown if "keys" in row for key in np.frombuffer(row["keys"], np.uint64).tolist())
    assert max(Counter(found.keys.tolist()).values()) > repeats.MOST_IN_BLOCK >= max(keys.values(), default=0)


def test_intervals_of_a_suffix_array():
    text = "banana"
    suffixes = sorted(text[i:] for i in range(len(text)))
    common = [0] + [next((k for k in range(9) if a[k : k + 1] != b[k : k + 1] or not a[k : k + 1]), 0) for a, b in zip(suffixes, suffixes[1:])]
    assert {(suffixes[first][:length], last - first + 1) for length, first, last in repeats.intervals(np.array(common), 1)} == {("a", 3), ("ana", 2), ("na", 2)}


def test_language_model_counts_and_probabilities(spark):
    texts = ["a b a b c", "a b", None, "B a z"]
    docs = spark.createDataFrame([(i, t, 1 if i < 3 else 0) for i, t in enumerate(texts)], "doc_id long, text string, role int")
    rows = {r["doc_id"]: r for r in language_model.score(docs, "role").collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for t in tokens[:3] for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words))
        assert rows[i]["score"] < 0


def test_weights_prefer_the_better_estimate():
    weights = language_model.learn_weights([(3, 1040, 0, 90), (3, 0, 1008, 10)])[3]
    assert weights[0] > 0.8 and math.isclose(sum(weights), 1)


def test_many_copies_with_edits_of_their_own_equal_brute_force(spark):
    draw = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    edit = lambda words, share: [w if draw.random() > share else f"x{draw.random()}" for w in words]
    families = [edit(base, 0.02) for _ in range(4)]
    texts = [" ".join(edit(draw.choice(families), draw.choice([0.01, 0.03, 0.035, 0.05]))[: draw.choice([150, 120])]) for _ in range(260)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    nodes = spark.createDataFrame([(i, i, len(s)) for i, s in enumerate(sets)], "node long, component long, n_shingles long")
    table = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    met = near_duplicates.meet_in_rarest(nodes, table).distinct().checkpoint()
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert {tuple(r) for r in near_duplicates._similar(met, table).collect()} == similar
    assert 0 < len(similar) < len(sets) ** 2 / 4 and met.count() < 6 * len(similar)
