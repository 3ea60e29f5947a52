"""Running sums over a dense rank, computed per partition and stitched with partition offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardpack.session import checkpoint_dir


def with_running_sum(df: DataFrame, rank_col: str, value_col: str, name: str,
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value_col`` over rows with a smaller ``rank_col`` (exclusive).

    Rows are range-partitioned on the rank; inside each partition a window ordered by the
    rank but partitioned by a fixed-width rank bucket gives local sums, and a per-bucket total
    table (one row per bucket, bucket width chosen so it stays small) supplies the offsets.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumn(name, F.lit(0).cast("long"))
    parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    width = max(1, -(-n_rows // max(parts * 4, 1)))
    bucketed = df.withColumn("_rs_bucket", F.floor(F.col(rank_col) / F.lit(width)).cast("long"))
    totals = bucketed.groupBy("_rs_bucket").agg(F.sum(value_col).alias("_rs_total"))
    before = Window.orderBy("_rs_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rs_bucket", F.coalesce(F.sum("_rs_total").over(before), F.lit(0)).alias("_rs_offset"))
    local = Window.partitionBy("_rs_bucket").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.join(F.broadcast(offsets), "_rs_bucket")
        .withColumn(name, (F.col("_rs_offset") + F.coalesce(F.sum(value_col).over(local), F.lit(0))).cast("long"))
        .drop("_rs_bucket", "_rs_offset")
    )
