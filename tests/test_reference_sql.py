"""Each query against its reference SQL, on the regular tables and on the odd copy."""

from __future__ import annotations

import pytest

from shardpack.plans import  pack
from tests.compare import assert_same_rows


RUN_CASES = [
    ("read_sequence_files_job", "READ_SEQUENCE_FILES_SQL"),
    ("export_run_manifest_job", "EXPORT_RUN_MANIFEST_SQL"),
    ("write_sequence_files_job", "WRITE_SEQUENCE_FILES_SQL"),
    ("shard_balance_report_job", "SHARD_BALANCE_REPORT_SQL"),
    ("verify_pack_roundtrip_job", "VERIFY_PACK_ROUNDTRIP_SQL"),
    ("unpack_run_job", "UNPACK_RUN_SQL"),
    ("repack_run_job", "REPACK_RUN_SQL"),
    ("compact_small_runs_job", "COMPACT_SMALL_RUNS_SQL"),
    ("merge_runs_job", "MERGE_RUNS_SQL"),
    ("lookup_keys_in_run_job", "LOOKUP_KEYS_IN_RUN_SQL"),
]


@pytest.mark.parametrize("job,sql", RUN_CASES, ids=[c[0] for c in RUN_CASES])
def test_run_operations_match_reference_sql(spark, tables_dir, job, sql):
    from shardpack.plans import run_ops

    assert_same_rows(getattr(run_ops, job)(spark, tables_dir), tables_dir, getattr(run_ops, sql))
