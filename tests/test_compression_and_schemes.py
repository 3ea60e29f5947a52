"""Compressed runs, and files opened by the scheme of their URI."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shardpack.plans import run_ops
from shardpack.plans.pack import pack
from shardpack.sources import blobs
from shardpack.sources.hadoop_fs import HadoopFS
from shardpack.sources.sequencefile import compression_settings, read_compression, read_sequence_files


def test_compressed_runs_hold_the_same_records(spark, tables_dir):
    rows = {(r["compression"], r["shard"]): r for r in run_ops.compare_pack_compression_job(spark, tables_dir, 3).collect()}
    assert set(rows) == {(kind, shard) for kind in ("none", "record", "block") for shard in range(3)}
    packed = run_ops.packed_records(spark, tables_dir, 3).groupBy("shard").agg(F.count("*").alias("n"), F.sum(F.octet_length("content")).alias("bytes"))
    for row in packed.collect():
        assert {(rows[k, row["shard"]]["records"], rows[k, row["shard"]]["value_bytes"]) for k in ("none", "record", "block")} == {(row["n"], row["bytes"])}
        assert rows["none", row["shard"]]["file_bytes"] > row["bytes"]


def test_one_long_text_shrinks(spark, tmp_path):
    records = spark.createDataFrame([(0, f"k{i}", b"same bytes " * 500, i) for i in range(40)], "shard int, key string, content binary, ordinal long")
    rows = {r["compression"]: r["file_bytes"] for r in run_ops.compare_compression(records, str(tmp_path), 1, "gzip").collect()}
    assert rows["none"] > 5 * rows["record"] > 5 * rows["block"]
    with pytest.raises(ValueError):
        compression_settings("all")


def test_pack_takes_output_settings(spark, tmp_path):
    (tmp_path / "a b%20.bin").write_bytes(b"x" * 5000)
    (tmp_path / "list.txt").write_text(f"file:{tmp_path}/a b%20.bin\n")
    run = pack(spark, [str(tmp_path / "list.txt")], 1, str(tmp_path / "root"), conf=compression_settings("block"))
    assert read_compression(HadoopFS(spark, run), f"{run}/n0-r-00000") == ("block", "org.apache.hadoop.io.compress.DefaultCodec")
    assert [bytes(r["content"]) for r in read_sequence_files(spark, run).collect()] == [b"x" * 5000]


def test_schemes():
    expected = {
        "file:/a/b": ("file", "", "/a/b"), "file:///a": ("file", "", "/a"), "FILE://host/a": ("file", "host", "/a"), "/a:/b": (None, "", "/a:/b"),
        "a%20b:c": (None, "", "a%20b:c"), "abfss://c@x.y/p\n?#": ("abfss", "c@x.y", "/p\n?#"), "hdfs://nn:8020/x": ("hdfs", "nn:8020", "/x"), "": (None, "", ""),
    }
    assert {uri: blobs.split_uri(uri) for uri in expected} == expected


def test_files_are_opened_literally(spark, tmp_path):
    names = ["a b", "a%20b", "g[1]*?.bin", "_hidden", ".x", "é\u3000.gz"]
    for name in names:
        (tmp_path / name).write_bytes(name.encode())
    rows = [(form + str(tmp_path / name), name, form) for name in names for form in ("file:", "file://", "")]
    found = blobs.fetch_across_file_systems(spark.createDataFrame(rows, "uri string, name string, form string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row["scheme"], row["content_md5"]) == ("file" if row["form"] else None, hashlib.md5(row["name"].encode()).hexdigest())
    for missing in ("file:/no/such file", "odd:/x"):
        with pytest.raises(Exception, match=missing):
            blobs.fetch_across_file_systems(spark.createDataFrame([(missing,)], "uri string")).collect()


def test_paths_without_a_scheme_belong_to_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    table = spark.createDataFrame([("/a",), ("file:/a",), ("a",)], "uri string")
    show = lambda mount=None: [r[0] for r in table.select(blobs.qualified(spark, F.col("uri"), mount)).collect()]
    try:
        assert show() == ["/a", "file:/a", "a"]
        settings.set("fs.defaultFS", "viewfs://store/")
        assert show() == ["viewfs://store/a", "file:/a", "a"] and show("/mnt") == ["/a", "file:/a", "a"]
    finally:
        settings.set("fs.defaultFS", before)
