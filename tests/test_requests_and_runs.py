"""Pack requests end to end, restarts of stopped runs, and work on finished runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shardpack.plans.pack import pack_with_quarantine
from shardpack.plans.run_ops import compare_runs, merge_runs, repack_run, verify_pack_roundtrip
from shardpack.sources.sequencefile import read_sequence_files
from tests.conftest_data import BAD, GOOD, T0, lines_df, store_df

ROOT = "hdfs://nn/packs/x"  # made up for the test


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, submitted_at timestamp, submitted_by string, args array<string>")


def _listing(spark, rows):
    return spark.createDataFrame([(p, d, 0, T0, None) for p, d in rows],
                                 "path string, is_dir boolean, size_bytes long, modified_at timestamp, text string")


def test_plans_do_not_grow_with_the_number_of_runs(spark, tmp_path):
    from shardpack.plans.run_ops import compact_runs, pack_runs_per_manifest

    lines = lines_df(spark, GOOD)
    runs = pack_runs_per_manifest(spark, lines, store_df(spark), 2, str(tmp_path), "2026-01-01T00:00:00")
    _, rows = compact_runs(spark, runs, 3, str(tmp_path), "2027-01-01T00:00:00", remove_inputs=True)
    assert {r.manifest_path for r in rows.collect()} == set(runs)
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert runs and not any(label in plan for label in runs)
    assert len([f for f in tmp_path.iterdir() if f.is_dir()]) == 1


def test_quarantine_pack_verifies_and_redeals(spark, tmp_path):
    ml, store = lines_df(spark, GOOD + BAD), store_df(spark)
    run = pack_with_quarantine(ml, store, 3, str(tmp_path / "q"), "2027-01-01T00:00:00",
                               quarantine_path=str(tmp_path / "quarantine"))
    rows = {r.line_id: r for r in run.rows.collect()}
    assert {i: rows[i].status for i in (7, 8, 9)} == {7: "missing", 8: "directory", 9: "missing"}
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 3
    checks = verify_pack_roundtrip(spark, run, store).collect()
    assert len(checks) == 5 and all(r.found and r.bytes_equal for r in checks)
    new_run, redealt = repack_run(spark, run.run_path, 2, str(tmp_path / "re"), "2027-01-02T00:00:00")
    assert redealt.count() == 5 and read_sequence_files(spark, new_run).count() == 5
    merged_path, merged = merge_runs(spark, {"A": run.run_path, "B": new_run}, 4, str(tmp_path / "mg"), "2027-01-03")
    assert merged.count() == 10
    assert sorted(r.ordinal for r in merged.select(F.col("shard").alias("ordinal")).collect()) == sorted(
        [i % 4 for i in range(10)])
    diff = {r.uri: r.change for r in compare_runs(spark, run.run_path, new_run).collect()}
    assert set(diff.values()) == {"same"}
