"""Physical plans keep payload bytes off all shuffles but the routing one, and prune the scan."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardpack.operators.ordinal import with_dense_rank
from shardpack.operators.shards import route_to_shards, sort_within_shards
from shardpack.plans.pack import classify_lines, keyed_lines
from shardpack.sources import tables
from shardpack.sources.blobs import fetch_from_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges_carrying(df, column: str) -> list[str]:
    """Shuffle exchanges (not broadcasts) whose input holds ``column``, from the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    blocks = [b for b in text.split("\n\n") if b.strip().startswith("(")]
    out = []
    for b in blocks:
        head = b.strip().splitlines()[0]
        if head.split(")", 1)[1].strip().startswith("Exchange"):
            inputs = [line for line in b.splitlines() if line.startswith("Input")]
            if inputs and f"{column}#" in inputs[0]:
                out.append(b)
    return out


def test_blob_table_bytes_cross_only_the_routing_exchange(spark, tables_dir):
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    good = with_dense_rank(classify_lines(ml, store).filter(F.col("status") == "packed"), ["manifest_path", "line_no"])
    keyed = keyed_lines(good, 7).select("shard", "key", "ordinal", "uri")
    routed = sort_within_shards(route_to_shards(fetch_from_table(keyed, store, check=False), 7), "key", ["ordinal"])
    plan = _plan(routed)
    carrying = _exchanges_carrying(routed, "content")
    assert len(carrying) == 1 and "direct_shuffle_partition_id" in carrying[0]
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "file_store" in line]
    assert scan and "modified_at" not in scan[0] and "PushedFilters: [IsNotNull(is_dir), Not(EqualTo(is_dir,true))" in scan[0]


def test_salted_join_beyond_the_budget_still_routes_once_more(spark, tables_dir):
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    keyed = keyed_lines(with_dense_rank(classify_lines(ml, store).filter(F.col("status") == "packed"),
                                        ["manifest_path", "line_no"]), 7).select("shard", "key", "ordinal", "uri")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fetched = fetch_from_table(keyed, store, check=False, broadcast_bytes=0)
        assert "SortMergeJoin" in _plan(fetched)
        assert fetched.count() == keyed.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_are_dealt_again_without_moving_their_bytes(spark, tmp_path):
    from shardpack.plans.pack import write_run
    from shardpack.plans.run_ops import deal_again

    rows = spark.createDataFrame([(i % 2, f"u{i}_r_{i % 2}", bytes([i])) for i in range(9)], "shard int, key string, content binary")
    run = write_run(rows, str(tmp_path), 2)
    records, listed = deal_again(spark, {"": run}, 4)
    plan = records._jdf.queryExecution().executedPlan().toString()
    carrying = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line and "content" in line]
    assert not carrying and "SortMergeJoin" not in plan
    order = [f"u{i}" for i in (0, 2, 4, 6, 8, 1, 3, 5, 7)]
    assert {r["ordinal"]: (r["key"], bytes(r["content"])) for r in records.collect()} == {i: (f"{u}_r_{i % 4}", bytes([int(u[1:])])) for i, u in enumerate(order)}
    assert listed.count() == 9
