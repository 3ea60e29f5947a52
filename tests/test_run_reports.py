"""Run directories, pointers and retention over a small listing built for the test."""

from __future__ import annotations

import datetime as dt

from shardpack.plans.run_reports import (
    audit_run_directories, find_unfinished_runs, pointer_repair_plan, resolve_run_pointers, retention_cleanup_plan,
    storage_by_root,
)

T0 = dt.datetime(2026, 12, 1)
# Paths below are made up for the test.
R1 = "hdfs://nn/packs/a"
R2 = "s3a://b/packs/b"
ROWS = [
    (R1, True, 0, None),
    (R1 + "/IToSeq01122026000000", True, 0, None),  # 1 Dec, finished
    (R1 + "/IToSeq01122026000000/_SUCCESS", False, 0, None),
    (R1 + "/IToSeq01122026000000/n0-r-00000", False, 10, None),
    (R1 + "/IToSeq01122026000000/n2-r-00002", False, 20, None),
    (R1 + "/IToSeq01122026000000/n1-r-1", False, 5, None),
    (R1 + "/IToSeq02112026000000", True, 0, None),  # 2 Nov: later in text order, earlier in time
    (R1 + "/IToSeq02112026000000/_SUCCESS", False, 0, None),
    (R1 + "/IToSeq02112026000000/n0-r-00000", False, 7, None),
    (R1 + "/IToSeq15102026000000", True, 0, None),  # unfinished
    (R1 + "/IToSeq15102026000000/_temporary", True, 0, None),
    (R1 + "/IToSeq15102026000000/_temporary/part", False, 3, None),
    (R1 + "/IToSeq.outputlocation", False, 40, R1 + "/IToSeq02112026000000\n"),
    (R2, True, 0, None),
    (R2 + "/IToSeq31022026000000", True, 0, None),  # not a valid time
    (R2 + "/IToSeq.outputlocation", False, 40, R2 + "/IToSeq99999999999999"),
]


def _listing(spark):
    return spark.createDataFrame([(p, d, s, T0, t) for p, d, s, t in ROWS],
                                 "path string, is_dir boolean, size_bytes long, modified_at timestamp, text string")


def test_pointers_resolve_by_time_not_text(spark):
    got = {r.root: r for r in resolve_run_pointers(_listing(spark)).collect()}
    assert got[R1].state == "ok" and got[R1].latest_finished == R1 + "/IToSeq01122026000000"
    assert got[R1].target == R1 + "/IToSeq02112026000000" and got[R1].points_to_latest is False
    assert got[R2].state == "missing_target" and got[R2].latest_finished is None
    plan = {r.root: (r.current, r.proposed) for r in pointer_repair_plan(_listing(spark)).collect()}
    assert plan[R1][1] == R1 + "/IToSeq01122026000000" and plan[R2][1] is None


def test_audit_counts_shards_holes_and_leftovers(spark):
    got = {r.run_path: r for r in audit_run_directories(_listing(spark)).collect()}
    a = got[R1 + "/IToSeq01122026000000"]
    assert (a.finished, a.shard_files, a.shard_bytes, a.max_shard, a.holes, a.other_files) == (True, 2, 30, 2, 1, 1)
    assert got[R2 + "/IToSeq31022026000000"].run_ts is None
    assert got[R1 + "/IToSeq02112026000000"].pointed is True
    unfinished = {r.run_path: r for r in find_unfinished_runs(_listing(spark)).collect()}
    u = unfinished[R1 + "/IToSeq15102026000000"]
    assert (u.has_temporary, u.files, u.bytes) == (True, 1, 3)


def test_retention_keeps_pointed_and_newest(spark):
    got = {r.run_path: (r.action, r.reason, r.bytes_freed) for r in retention_cleanup_plan(_listing(spark), keep=1).collect()}
    assert got[R1 + "/IToSeq02112026000000"] == ("keep", "pointed", 0)
    assert got[R1 + "/IToSeq01122026000000"] == ("keep", "recent", 0)
    assert got[R1 + "/IToSeq15102026000000"] == ("delete", "unfinished", 3)


def test_storage_splits_all_bytes(spark):
    got = {r.root: r for r in storage_by_root(_listing(spark)).collect()}
    a = got[R1]
    assert (a.runs, a.finished_runs, a.finished_bytes, a.unfinished_bytes, a.other_bytes) == (3, 2, 42, 3, 40)
