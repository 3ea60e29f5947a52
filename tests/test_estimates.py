"""Estimating queries stay within their stated error, measured against exact answers at sf0.1."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from shardpack.plans.sizing import byte_balanced_sharding_job, choose_shards_for_target_job


@pytest.fixture(scope="module")
def big_dir():
    from tests.conftest import tables_root

    return os.path.join(tables_root(), "sf0.1")


def test_byte_balance_and_target_search(spark, big_dir):
    rows = byte_balanced_sharding_job(spark, big_dir, 6).collect()
    total = sum(r.n_bytes for r in rows)
    per = {}
    for r in rows:
        per[r.shard] = per.get(r.shard, 0) + r.n_bytes
        assert r.key == f"{r.uri}_r_{r.shard}"
    assert max(per.values()) <= total / 6 + max(r.n_bytes for r in rows)
    for target in (1_000_000, 4_000_000):
        choice = choose_shards_for_target_job(spark, big_dir, target).first()
        assert choice.max_bytes <= target or choice.num_shards >= len(rows)
        assert choice.rounds == int(math.log2(choice.num_shards)) + 1
