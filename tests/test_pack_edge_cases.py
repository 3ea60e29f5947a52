"""Shard balance across manifests, empty manifests and payloads larger than the fetch budget."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shardpack.api import assign_shards, fetch_blobs, pack, read_manifests, read_sequence_files
from shardpack.plans.pack import read_pointer


def test_two_manifests_by_ordinal_and_by_position(spark, tmp_path):
    # Manifest contents are made up for the test.
    a, b = tmp_path / "a.txt", tmp_path / "b.txt"
    a.write_text("a1\na2\na3\na4\n")
    b.write_text("b1\nb2\nb3\nb4\n")
    lines = read_manifests(spark, [str(a), str(b)])
    by_ordinal = sorted(r["count"] for r in assign_shards(lines, 3).groupBy("shard").count().collect())
    by_position = sorted(r["count"] for r in assign_shards(lines, 3, "position").groupBy("shard").count().collect())
    assert by_ordinal == [2, 3, 3]
    assert by_position == [2, 2, 4]


def test_empty_manifest_commits_an_empty_run(spark, tmp_path):
    m = tmp_path / "empty.txt"
    m.write_text("\n\n")
    root = str(tmp_path / "out")
    run = pack(spark, [str(m)], 4, root, "2024-05-06T07:08:09", base_dir=str(tmp_path))
    assert sorted(n for n in os.listdir(run) if not n.startswith(".")) == ["_SUCCESS"]
    assert read_sequence_files(spark, run).count() == 0
    assert read_pointer(spark, root) == run


def test_payload_larger_than_budget_is_returned_whole(spark, tmp_path):
    sizes = {"big": 5000, "s1": 10, "s2": 20, "huge": 20000}
    for name, n in sizes.items():
        (tmp_path / name).write_bytes(bytes([n % 251]) * n)
    df = spark.createDataFrame([(k,) for k in sizes], "uri string").coalesce(1)
    out = fetch_blobs(df, "uri", str(tmp_path), batch_bytes=100, threads=2)
    got = {r.uri: len(r.content) for r in out.collect()}
    assert got == sizes
    assert out.select(F.sum(F.octet_length("content"))).first()[0] == sum(sizes.values())
