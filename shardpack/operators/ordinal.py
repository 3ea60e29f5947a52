"""A dense 0-based rank over a total order, computed without a single-partition window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task.  Instead the rows are
range-partitioned on the order (Spark samples the keys, so one hot manifest is split across
many partitions), sorted within partitions, tagged with their partition and a per-partition
counter, and checkpointed so those tags are fixed even if an executor is lost later.  The
count of each partition then gives its starting offset; that table has one row per partition,
so broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpack.session import checkpoint_dir


def _range_partitioned(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    """Range partitions on the order; without an explicit count, AQE may merge adjacent ranges.

    Adaptive execution only ever merges neighbouring ranges, so partition i still holds keys
    before partition i + 1 and the global order is kept.
    """
    if partitions:
        return df.repartitionByRange(partitions, *order_cols)
    return df.repartitionByRange(*order_cols)


def with_dense_rank(df: DataFrame, order_cols: list[str], name: str = "ordinal",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based place of each row in ``order_cols`` order.

    ``order_cols`` must identify a row (a total order); ties would be ranked arbitrarily.
    The result is checkpointed, so it can be reused by several actions at no extra cost.
    """
    checkpoint_dir(df.sparkSession)
    ordered = _range_partitioned(df, order_cols, partitions).sortWithinPartitions(*order_cols)
    tagged = (
        ordered.withColumn("_rk_part", F.spark_partition_id())
        .withColumn("_rk_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_rk_part").agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_row").alias("_rk_first")
    )
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_part", "_rk_first", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_rk_part")
        .withColumn(name, F.col("_rk_offset") + F.col("_rk_row") - F.col("_rk_first"))
        .drop("_rk_part", "_rk_row", "_rk_first", "_rk_offset")
    )


def rank_within_groups(df: DataFrame, rank_col: str, group_col: str, name: str,
                       max_groups: int | None = None) -> DataFrame:
    """``rank_col`` minus the smallest ``rank_col`` of the row's group.

    With a dense global rank whose order starts with ``group_col``, this is the 0-based place
    inside the group.  The per-group minimum is a partial aggregation.  When the caller knows
    the number of groups is at most ``max_groups`` (say, the shard count), that small table is
    broadcast; otherwise it is joined back with a skew-safe lookup join, so a group holding a
    third of all rows is still spread over many tasks.
    """
    starts = df.groupBy(group_col).agg(F.min(rank_col).alias("_grp_start"))
    if max_groups is not None:
        joined = df.join(F.broadcast(starts), group_col)
    else:
        from shardpack.operators.joins import lookup_join

        joined = lookup_join(df, starts, [group_col])
    return joined.withColumn(name, F.col(rank_col) - F.col("_grp_start")).drop("_grp_start")
