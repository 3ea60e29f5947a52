"""Distributed ranking and the skew-safe lookup join, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shardpack.operators.joins import lookup_join
from shardpack.operators.ordinal import rank_within_groups, with_dense_rank
from shardpack.operators.prefix import with_running_sum


def test_dense_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["m/b", "m/a", "M/a", "m/ä"]), i * 3 + rng.randint(0, 2)) for i in range(500)]
    rows = list({(p, n): None for p, n in rows})
    df = spark.createDataFrame(rows, "path string, n long").repartition(13)
    ranked = with_dense_rank(df, ["path", "n"], partitions=7)
    got = {(r.path, r.n): r.ordinal for r in ranked.collect()}
    expected = {k: i for i, k in enumerate(sorted(rows, key=lambda k: (k[0].encode(), k[1])))}
    assert got == expected
    within = rank_within_groups(ranked, "ordinal", "path", "pos").collect()
    for r in within:
        assert r.pos == sorted(n for p, n in rows if p == r.path).index(r.n)


def test_dense_rank_splits_one_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "path string, n long")
    ranked = with_dense_rank(df, ["path", "n"], partitions=8)
    per_part = ranked.filter("path = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_part) > 1
    assert sorted(r.ordinal for r in ranked.collect()) == list(range(3010))


def test_lookup_join_with_hot_keys_equals_plain_join(spark):
    rng = random.Random(3)
    many = [(i, rng.choice(["hot"] * 8 + ["a", "b", "c", None])) for i in range(800)]
    one = [("hot", 1), ("a", 2), ("b", 3), ("zz", 4)]
    m = spark.createDataFrame(many, "id long, k string")
    o = spark.createDataFrame(one, "k string, v long")
    for how in ["left", "inner", "left_semi", "left_anti"]:
        salted = lookup_join(m, o, ["k"], how, hot_rows=50)
        plain = m.join(o, ["k"], how)
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == \
            sorted(map(tuple, plain.collect()), key=str), how


def test_running_sum_is_exclusive_prefix(spark):
    vals = [(i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(vals, "r long, v long")
    got = {r.r: r.s for r in with_running_sum(df, "r", "v", "s", partitions=4).collect()}
    acc = 0
    for r, v in vals:
        assert got[r] == acc
        acc += v


def test_dense_rank_is_exact_when_adaptive_execution_merges_ranges(spark):
    rows = [(f"m{i % 7}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "path string, n long").repartition(9)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        ranked = with_dense_rank(df, ["path", "n"])
        got = {(r.path, r.n): r.ordinal for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {k: i for i, k in enumerate(sorted(rows))}
    assert got == expected
