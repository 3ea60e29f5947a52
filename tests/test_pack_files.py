"""Packing real files: the worked example, file layout, odd names and bytes, failures, pointers."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from shardpack.plans.pack import RunExistsError, pack, pack_from_files, read_pointer
from shardpack.sources.blobs import MissingFilesError, fetch_files
from shardpack.sources.manifests import read_manifest_files
from shardpack.sources.sequencefile import read_sequence_files

RUN_TS = "2020-03-04T05:06:07"


def _manifest(tmp_path, name, lines):
    p = tmp_path / name
    p.write_text("".join(line + "\n" for line in lines))
    return str(p)


def _stage(tmp_path, files: dict[str, bytes]) -> str:
    base = tmp_path / "files"
    for name, data in files.items():
        target = base / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)
    return str(base)


def test_worked_example(spark, tmp_path):
    names = ["g", "f", "e", "d", "c", "b", "a"]
    base = _stage(tmp_path, {f"d/{n}": n.encode() * 3 for n in names})
    manifest = _manifest(tmp_path, "m.txt", [f"/d/{n}" for n in names])
    root = str(tmp_path / "out")
    run = pack(spark, [manifest], 3, root, RUN_TS, mount_dir=base)
    assert run == root + "/IToSeq04032020050607"
    assert sorted(os.listdir(run)) == ["_SUCCESS", "n0-r-00000", "n1-r-00001", "n2-r-00002"] or \
        sorted(n for n in os.listdir(run) if not n.startswith(".")) == ["_SUCCESS", "n0-r-00000", "n1-r-00001",
                                                                         "n2-r-00002"]
    back = read_sequence_files(spark, run).orderBy("file_name", "pos_in_file").collect()
    assert [(r.file_name, r.key) for r in back] == [
        ("n0-r-00000", "/d/a_r_0"), ("n0-r-00000", "/d/d_r_0"), ("n0-r-00000", "/d/g_r_0"),
        ("n1-r-00001", "/d/c_r_1"), ("n1-r-00001", "/d/f_r_1"),
        ("n2-r-00002", "/d/b_r_2"), ("n2-r-00002", "/d/e_r_2"),
    ]
    assert all(r.content == r.key.split("/")[2][0].encode() * 3 for r in back)
    assert read_pointer(spark, root) == run
    with open(os.path.join(root, "IToSeq.outputlocation"), "rb") as f:
        assert f.read() == run.encode()


def test_files_have_sequencefile_header_and_no_empty_shards(spark, tmp_path):
    base = _stage(tmp_path, {"x": b"1", "y": b"2"})
    run = pack(spark, [_manifest(tmp_path, "m.txt", ["x", "y"])], 5, str(tmp_path / "out"), RUN_TS, base_dir=base)
    visible = sorted(n for n in os.listdir(run) if not n.startswith("."))
    assert visible == ["_SUCCESS", "n0-r-00000", "n1-r-00001"]
    with open(os.path.join(run, "n0-r-00000"), "rb") as f:
        head = f.read(80)
    assert head.startswith(b"SEQ\x06\x19org.apache.hadoop.io.Text\x22org.apache.hadoop.io.BytesWritable")
    flags = head[4 + 1 + 25 + 1 + 34: 4 + 1 + 25 + 1 + 34 + 2]
    assert flags == b"\x00\x00"


def test_odd_names_and_bytes_come_back_unchanged(spark, tmp_path):
    files = {
        "s p.bin": b"space", "s%20p.bin": b"percent", "g[1].bin": b"bracket", "_h.bin": b"hidden underscore",
        ".d.bin": b"hidden dot", "empty.bin": b"", "all.bin": bytes(range(256)),
        "z.gz": gzip.compress(b"compressed stays compressed"), "Z": b"upper", "a.jpg": b"jpg", "a": b"plain",
        "～x": b"fullwidth tilde", "😀x": b"emoji", "dup_r": b"ends in _r", "x_r_y": b"has _r_",
    }
    base = _stage(tmp_path, files)
    listed = list(files) + ["a"]
    run = pack(spark, [_manifest(tmp_path, "m.txt", listed)], 1, str(tmp_path / "out"), RUN_TS, base_dir=base)
    back = read_sequence_files(spark, run).orderBy("pos_in_file").collect()
    keys = [r.key for r in back]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert keys.index("Z_r_0") < keys.index("a.jpg_r_0") < keys.index("a_r_0")
    assert keys.index("～x_r_0") < keys.index("😀x_r_0")
    assert keys.count("a_r_0") == 2
    by_uri = {}
    for r in back:
        by_uri.setdefault(r.key[: -len("_r_0")], []).append(bytes(r.content))
    assert {u: v[0] for u, v in by_uri.items()} == files


def test_missing_file_fails_naming_it_and_keeps_pointer(spark, tmp_path):
    base = _stage(tmp_path, {"ok.bin": b"ok"})
    root = str(tmp_path / "out")
    first = pack(spark, [_manifest(tmp_path, "good.txt", ["ok.bin"])], 2, root, RUN_TS, base_dir=base)
    bad = _manifest(tmp_path, "bad.txt", ["ok.bin", "nope.bin"])
    with pytest.raises(MissingFilesError, match="nope.bin"):
        pack(spark, [bad], 2, root, "2021-01-01T00:00:00", base_dir=base)
    assert read_pointer(spark, root) == first
    assert not os.path.exists(os.path.join(root, "IToSeq01012021000000"))
    os.makedirs(os.path.join(base, "adir"))
    with pytest.raises(Exception, match="adir"):
        pack(spark, [_manifest(tmp_path, "dir.txt", ["adir"])], 2, root, "2022-01-01T00:00:00", base_dir=base)
    assert read_pointer(spark, root) == first


def test_same_run_time_twice_fails_and_keeps_first_run(spark, tmp_path):
    base = _stage(tmp_path, {"a": b"1"})
    root = "file://" + str(tmp_path / "out")
    run = pack(spark, [_manifest(tmp_path, "m.txt", ["a"])], 1, root, RUN_TS, base_dir=base)
    with pytest.raises(RunExistsError):
        pack(spark, [_manifest(tmp_path, "m2.txt", ["a"])], 1, root, RUN_TS, base_dir=base)
    assert read_pointer(spark, root) == run
    assert read_sequence_files(spark, run).count() == 1


def test_fetch_files_reads_literal_paths(spark, tmp_path):
    base = _stage(tmp_path, {"s p.bin": b"1", "s%20p.bin": b"22", "g[1].bin": b"333"})
    df = spark.createDataFrame([("s p.bin",), ("s%20p.bin",), ("g[1].bin",)], "uri string")
    got = {r.uri: bytes(r.content) for r in fetch_files(df, "uri", base).collect()}
    assert got == {"s p.bin": b"1", "s%20p.bin": b"22", "g[1].bin": b"333"}
    with pytest.raises(Exception, match="missing.bin"):
        fetch_files(spark.createDataFrame([("missing.bin",)], "uri string"), "uri", base).collect()


def test_no_shuffle_carries_file_bytes(spark, tmp_path):
    base = _stage(tmp_path, {f"f{i}": b"x" * i for i in range(20)})
    lines = read_manifest_files(spark, [_manifest(tmp_path, "m.txt", [f"f{i}" for i in range(20)])])
    from shardpack.operators.shards import add_keys, assign_shards, route_to_shards, sort_within_shards

    keyed = add_keys(assign_shards(lines, 4))
    routed = sort_within_shards(route_to_shards(keyed.select("shard", "key", "ordinal", "uri"), 4), "key", ["ordinal"])
    plan = fetch_files(routed, "uri", base)._jdf.queryExecution().executedPlan().toString()
    exchange_lines = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchange_lines and not any("content" in line for line in exchange_lines)
    result = pack_from_files(lines, 4, str(tmp_path / "out"), RUN_TS, base)
    assert result.rows.filter(F.col("stored_key") != F.col("key")).count() == 0
