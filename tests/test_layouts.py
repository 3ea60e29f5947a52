"""Runs with each content once, with files in pieces, and with records in URI order."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shardpack.plans import layouts, run_ops
from shardpack.plans.pack import read_pointer, write_run
from shardpack.sources.sequencefile import read_sequence_files
from tests.compare import assert_same_rows
from tests.conftest import tables_root
from tests.conftest_data import BAD, GOOD, lines_df, store_df


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(layouts.pack_distinct_contents_job, layouts.PACK_DISTINCT_CONTENTS_SQL), (layouts.pack_in_pieces_job, layouts.PACK_IN_PIECES_SQL)])
def test_matches_reference_sql(spark, job, sql, which):
    tables_dir = os.path.join(tables_root(), which)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_equal_digests_are_not_enough(spark):
    contents = {"e": b"xx", "d": b"yy", "c": b"xx", "b": b"zz", "a": b"", "f": b"yy", "g": b"x", "h": b""}
    files = spark.createDataFrame(list(contents.items()), "uri string, content binary")
    first = {c: min(u for u in contents if contents[u] == c) for c in contents.values()}
    for digest in (lambda c: F.octet_length(c), lambda c: F.sha2(c, 256)):  # the first one puts different files together
        rows = layouts.first_uri_with_same_bytes(files, digest).collect()
        assert sorted(map(tuple, rows)) == sorted((u, first[c]) for u, c in contents.items())
    assert layouts.first_uri_with_same_bytes(files.limit(0)).count() == 0


def test_each_content_is_stored_once(spark, tmp_path):
    lines = layouts.lines_with_files(lines_df(spark, GOOD + BAD + [(20, "m/z", 0, "/img/copy-of-a.jpg", 1)]), store_df(spark))
    run, rows = layouts.pack_distinct_contents(lines, store_df(spark), 2, str(tmp_path))
    stored = [r["key"] for r in read_sequence_files(spark, run).collect()]
    assert len(stored) == len(set(stored)) == 4 and {r["stored_key"] for r in rows.collect()} == set(stored)
    assert read_pointer(spark, str(tmp_path)) == run
    assert {r["uri"]: r["stored_uri"] for r in spark.read.parquet(run + ".contents").collect()}["/img/copy-of-a.jpg"] == "/img/a.jpg"


def test_pieces_restore_files_and_lost_pieces_are_noticed(spark, tmp_path):
    store = store_df(spark)
    lines = layouts.lines_with_files(lines_df(spark, GOOD), store)
    run, rows = layouts.pack_in_pieces(lines, store, 3, 4, str(tmp_path / "a"))
    counts = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert max(counts) - min(counts) <= 1 and rows.agg(F.max("n_bytes")).first()[0] == 4
    restored = layouts.restore_files(spark, run, str(tmp_path / "files"))
    layouts.confirm_restored(restored, lines, store)
    with pytest.raises(ValueError, match="differs"):
        layouts.confirm_restored(restored, lines, store.withColumn("content", F.lit(b"other")))
    kept = read_sequence_files(spark, run).filter(~F.col("key").contains("b.png_c_1_")).select(F.lit(0).alias("shard"), "key", "content")
    with pytest.raises(Exception, match="piece 1 of '/img/b.png' is lost"):
        layouts.restore_files(spark, write_run(kept, str(tmp_path / "b"), 1), str(tmp_path / "lost")).collect()


@pytest.mark.parametrize("shards", [1, 7, 50])
def test_sorted_run_keeps_records_in_even_ranges(spark, tables_dir, shards):
    rows = layouts.sort_run_by_uri_job(spark, tables_dir, shards).collect()
    before = run_ops.quarantine_run(spark, tables_dir, 7).rows.filter("status = 'packed'").collect()
    assert sorted((r["old_file"], r["old_pos"], r["uri"], r["n_bytes"], r["content_md5"]) for r in rows) == sorted((r["file_name"], r["pos_in_file"], r["uri"], r["n_bytes"], r["content_md5"]) for r in before)
    size, per_uri, uris, keys = defaultdict(int), defaultdict(int), defaultdict(set), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["pos_in_file"]):
        size[r["shard"]] += r["n_bytes"]
        per_uri[r["uri"]] += r["n_bytes"]
        uris[r["shard"]].add(r["uri"].encode())
        keys[r["shard"]].append(r["key"].encode())
        assert r["key"] == f"{r['uri']}_r_{r['shard']}" and r["pos_in_file"] == len(keys[r["shard"]]) - 1
    order = sorted(uris)
    assert 0 <= order[0] and order[-1] < shards and all(max(uris[a]) < min(uris[b]) for a, b in zip(order, order[1:]))
    assert all(k == sorted(k) for k in keys.values()) and max(size.values()) <= sum(size.values()) / shards + max(per_uri.values())


def test_sorted_run_of_empty_files(spark, tmp_path):
    records = spark.createDataFrame([(i % 2, f"u{i}_r_{i % 2}", b"") for i in range(6)], "shard int, key string, content binary")
    run, rows = layouts.sort_run_by_uri(spark, write_run(records, str(tmp_path / "a"), 2), 3, str(tmp_path / "b"))
    assert {r["shard"] for r in rows.collect()} == {0} and [tuple(r) for r in spark.read.parquet(run + ".ranges").collect()] == [("n0-r-00000", "u0", "u5")]
