"""Benchmark passages against a plain comparison of every window with every place."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from shardpack.llm import decontaminate, words


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, ids = split_words(text), set(), set()
    for item_id, item in items:
        own = split_words(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(found) - size + 1):
            if tuple(found[at : at + size]) in windows:
                hit.update(range(at, at + size))
                ids.add(str(item_id))
    return len(found), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(found)


def test_equals_plain_comparison(spark):
    draw = random.Random(5)
    write = lambda n, vocabulary: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    few, many = ["a", "B", "é"], [f"W{i}" for i in range(40)]
    items = [(i, write(draw.choice([0, 1, 4, 12, 13, 14, 40]), draw.choice([few, many]))) for i in range(60)]
    items += [(100, "a " * 50), (101, "A " * 20), (102, items[5][1]), (103, None), (103, "b " * 15)]
    texts = [None, "", "a " * 60, "a " * 12] + [write(draw.randrange(200), draw.choice([few, many])) + (draw.choice(items)[1] or "") for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.judge(decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=2000))
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found.collect()}
    assert rows == {i: expected(t, items) for i, t in enumerate(texts)}
    assert any(r[3] for r in rows.values()) and not all(r[3] for r in rows.values())


def test_repeated_words_need_memory_in_proportion():
    index = decontaminate.WindowIndex(["x", "y"], pa.array(["word " * 5000, "word other " * 5000]))
    index.order_by_rarity(np.ones(len(index.vocabulary), np.int64))
    assert len(index.starts) == 3
    found, bounds = words.hash_words(pa.array(["word " * 50_000]), words.ALPHANUMERIC)
    tracemalloc.start()
    start, window = index.find(found, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(start) == 50_000 - 12 and index.items_with(window) == ["x"]
    assert peak < 60 << 20
