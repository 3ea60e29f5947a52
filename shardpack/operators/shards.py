"""Sharding: dealing records over N shards, routing, sorting and batching.

Shard and key depend only on a record's URI and ordinal, never on its bytes, so all of these
run on the small URI rows; payload bytes are attached after routing, or once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.functions.keys import clamp_shards, shard_file_name, shard_key, shard_of
from shardpack.operators.ordinal import rank_within_groups, with_dense_rank


def assign_shards(df: DataFrame, num_shards: int, ordinal_col: str = "ordinal") -> DataFrame:
    """Add ``shard`` = ordinal mod N (N below 1 is 1): the i-th record goes to shard i mod N."""
    return df.withColumn("shard", shard_of(F.col(ordinal_col), num_shards))


def add_keys(df: DataFrame, uri_col: str = "uri", shard_col: str = "shard") -> DataFrame:
    """Add the stored ``key`` (uri + '_r_' + shard) and the shard's ``file_name``."""
    return df.withColumn("key", shard_key(F.col(uri_col), F.col(shard_col))).withColumn(
        "file_name", shard_file_name(F.col(shard_col))
    )


def route_to_shards(df: DataFrame, num_shards: int, shard_col: str = "shard") -> DataFrame:
    """Exactly N partitions, partition i holding shard i, with no hashing.

    Shards outside [0, N) would silently wrap, so they fail the job instead.
    """
    n = clamp_shards(num_shards)
    checked = df.withColumn(
        shard_col,
        F.when(F.col(shard_col).between(0, n - 1), F.col(shard_col)).otherwise(
            F.raise_error(F.concat(F.lit("shard out of range: "), F.col(shard_col).cast("string")))
        ).cast("int"),
    )
    return checked.repartitionById(n, shard_col)


def sort_within_shards(df: DataFrame, key_col: str = "key", tie_cols: list[str] | None = None) -> DataFrame:
    """Each partition ordered by key in UTF-8 byte order (then ``tie_cols``); nothing dropped."""
    return df.sortWithinPartitions(key_col, *(tie_cols or []))


def layout_positions(df: DataFrame, shard_col: str = "shard", key_col: str = "key",
                     tie_col: str = "ordinal", name: str = "pos_in_file",
                     num_shards: int | None = None) -> DataFrame:
    """Add the 0-based place each record will take in its shard file.

    Files are sorted by (key, ``tie_col``), so the place is the rank in that order inside the
    shard, computed with a distributed dense rank rather than one task per shard.  With the
    shard count known, the per-shard offsets (one row per shard) are broadcast.
    """
    ranked = with_dense_rank(df, [shard_col, key_col, tie_col], "_layout_rank")
    return rank_within_groups(ranked, "_layout_rank", shard_col, name, max_groups=num_shards).drop("_layout_rank")


def key_ranks(df: DataFrame, shard_col: str = "shard", key_col: str = "key", name: str = "key_rank",
              num_shards: int | None = None) -> DataFrame:
    """Add ``name`` = records of the same shard with a smaller key (equal keys share a rank)."""
    with_pos = layout_positions(df, shard_col, key_col, "ordinal", "_pos", num_shards)
    first = with_pos.groupBy(shard_col, key_col).agg(F.min("_pos").alias(name))
    from shardpack.operators.joins import lookup_join

    return lookup_join(with_pos, first, [shard_col, key_col], "inner").drop("_pos")


def batch_size(approx_files: int, num_shards: int) -> int:
    """L = approx_files div N + 1, with N below 1 taken as 1; a negative count is an error."""
    if approx_files < 0:
        raise ValueError(f"approximate file count must not be negative: {approx_files}")
    return approx_files // clamp_shards(num_shards) + 1


def batch_uris(df: DataFrame, approx_files: int, num_shards: int, ordinal_col: str = "ordinal",
               uri_col: str = "uri") -> DataFrame:
    """batch_id, n_uris, uris: consecutive URIs grouped L at a time, in ordinal order.

    Each group holds at most L rows by construction, so no group grows with the data.
    """
    size = batch_size(approx_files, num_shards)
    return (
        df.withColumn("batch_id", F.floor(F.col(ordinal_col) / F.lit(size)).cast("long"))
        .groupBy("batch_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col(ordinal_col).alias("o"), F.col(uri_col).alias("u")))).alias("_b"))
        .select("batch_id", F.size("_b").cast("int").alias("n_uris"), F.col("_b.u").alias("uris"))
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """batch_id, pos, uri: one row per element of each batch, in order."""
    return batches.select("batch_id", F.posexplode("uris").alias("pos", "uri")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def byte_balanced_shards(df: DataFrame, num_shards: int, size_col: str = "n_bytes",
                         order_col: str = "ordinal") -> DataFrame:
    """Add ``shard`` so that shard byte totals are close, instead of dealing by count.

    Records keep their ``order_col`` order (a dense 0-based rank) and the running byte total is
    cut into N equal ranges: a record starting at byte b of the total T goes to shard
    floor(N * b / T).  Each shard then holds at most T/N bytes plus one record.  The running
    total is computed per partition with bounded offset tables, never in one task.
    """
    from shardpack.operators.prefix import with_running_sum

    n = clamp_shards(num_shards)
    summed = with_running_sum(df, order_col, size_col, "_bb_before")
    total = summed.agg(F.sum(size_col)).first()[0] or 0
    if total == 0:
        shard = F.pmod(F.col(order_col), F.lit(n)).cast("int")
    else:
        position = F.expr(f"(CAST(_bb_before AS DECIMAL(20, 0)) * {n}BD) DIV {total}BD")  # the product can pass a long
        shard = F.least(position, F.lit(n - 1)).cast("int")
    return summed.withColumn("shard", shard).drop("_bb_before")
