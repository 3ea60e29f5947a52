"""Queries without a fixed SQL statement, checked against brute force or their laws."""

from __future__ import annotations

import datetime as dt
import os
import struct

import pyarrow.parquet as pq
import pytest

from shardpack.plans import run_ops
from shardpack.sources import tables
from tests.compare import assert_same_rows


def _dims(b: bytes):
    """Width and height read the slow way, one header at a time."""
    if b[:8] == b"\x89PNG\r\n\x1a\n" and len(b) >= 24:
        w, h = struct.unpack(">II", b[16:24])
        return (w if w < 2**31 else None, h if h < 2**31 else None)
    if b[:6] in (b"GIF87a", b"GIF89a") and len(b) >= 10:
        return struct.unpack("<HH", b[6:10])
    if b[:2] == b"BM" and len(b) >= 26:
        w, h = struct.unpack("<ii", b[18:26])
        return w, abs(h)
    if b[:2] == b"\xff\xd8":
        i = 2
        while i < len(b) and b[i] == 0xFF:
            if i + 1 >= len(b):
                break
            m = b[i + 1]
            if 0xC0 <= m <= 0xCF and m not in (0xC4, 0xC8, 0xCC):
                if i + 9 > len(b):
                    break
                return (b[i + 7] << 8) | b[i + 8], (b[i + 5] << 8) | b[i + 6]
            if i + 4 > len(b):
                break
            i += 2 + ((b[i + 2] << 8) | b[i + 3])
    return None, None


def test_compare_and_incremental_repack_match_reference_sql(spark, tables_dir):
    t = run_ops.median_ingest_time(tables.manifest_lines(spark, tables_dir))
    iso = t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00")
    assert_same_rows(run_ops.compare_runs_job(spark, tables_dir, t), tables_dir, run_ops.compare_runs_sql(iso))
    assert_same_rows(run_ops.incremental_repack_changed_job(spark, tables_dir, 7, t), tables_dir,
                     run_ops.incremental_repack_changed_sql(iso))


def test_versioned_run_refuses_a_listed_run_and_points_after_commit(spark, tables_dir, tmp_path):
    from shardpack.plans.pack import read_pointer

    records = run_ops.packed_records(spark, tables_dir, 3)
    root = "hdfs://nn/packs/v"  # made up for the test
    listing = spark.createDataFrame(
        [(root, True, 0, dt.datetime(2026, 1, 1), None), (root + "/IToSeq01012026000000", True, 0, dt.datetime(2026, 1, 1),
                                                         None)],
        "path string, is_dir boolean, size_bytes long, modified_at timestamp, text string")
    mount = str(tmp_path / "mount")
    with pytest.raises(FileExistsError):
        run_ops.write_versioned_run(records, root, 3, "2026-01-01T00:00:00", listing, mount)
    assert not os.path.exists(mount)
    rows = {r.path: r for r in run_ops.write_versioned_run(records, root, 3, "2026-01-02T00:00:00", listing,
                                                             mount).collect()}
    run_path = root + "/IToSeq02012026000000"
    assert rows[root + "/IToSeq.outputlocation"].text == run_path
    assert sum(r.records for p, r in rows.items() if p.startswith(run_path + "/n")) == records.count()
    assert read_pointer(spark, mount) == run_path
