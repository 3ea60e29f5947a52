"""Choosing shard counts and forecasting shard sizes before a pack, from URI rows and lengths.

All of these work on the lines that name files, each with its content length and ordinal;
payload bytes are read once to measure lengths and never move through a shuffle.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpack.functions.keys import clamp_shards, shard_key
from shardpack.operators.joins import lookup_join
from shardpack.operators.ordinal import with_dense_rank
from shardpack.operators.shards import byte_balanced_shards
from shardpack.sources import tables
from shardpack.sources.manifests import LINE_URIS_SQL, kept_lines

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
FORECAST_COUNTS = [2**i for i in range(11)]


def sized_lines(manifest_lines: DataFrame, store: DataFrame) -> DataFrame:
    """Kept lines naming a file, with n_bytes and a 0-based ordinal (manifest_path, line_no)."""
    sizes = store.filter(~F.col("is_dir")).select(
        "uri", F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes")
    )
    lines = lookup_join(kept_lines(manifest_lines), sizes, ["uri"], "inner")
    return with_dense_rank(lines, ["manifest_path", "line_no"])


def plan_shard_count(sized: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """kept_lines, total_bytes, target_bytes, num_shards = max(1, ceil(total / target)), records_per_shard."""
    totals = sized.agg(F.count(F.lit(1)).alias("kept_lines"), F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("total_bytes"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes))).cast("int")
    return totals.select(
        "kept_lines", "total_bytes", F.lit(target_bytes).cast("long").alias("target_bytes"), shards.alias("num_shards"),
    ).withColumn("records_per_shard", F.ceil(F.col("kept_lines") / F.col("num_shards")).cast("long"))


def plan_shard_count_job(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Shard count for a pack from the listed files' total bytes and a target shard size."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return plan_shard_count(sized_lines(ml, store), target_bytes)


def shard_size_forecast(sized: DataFrame, counts: list[int] = FORECAST_COUNTS) -> DataFrame:
    """For each shard count: largest and smallest shard in bytes and records (empty shards are 0)."""
    spark = sized.sparkSession
    ns = F.array(*[F.lit(n) for n in counts])
    per_shard = (
        sized.select("ordinal", "n_bytes", F.explode(ns).alias("num_shards"))
        .groupBy("num_shards", F.pmod(F.col("ordinal"), F.col("num_shards")).alias("shard"))
        .agg(F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("r"))
    )
    per_n = per_shard.groupBy("num_shards").agg(
        F.max("b").alias("max_b"), F.min("b").alias("min_b"), F.max("r").alias("max_r"),
        F.min("r").alias("min_r"), F.count(F.lit(1)).alias("used"),
    )
    all_n = spark.createDataFrame([(n,) for n in counts], "num_shards int")
    full = F.col("used") == F.col("num_shards")
    return all_n.join(per_n, "num_shards", "left").select(
        F.col("num_shards").cast("int"),
        F.coalesce("max_b", F.lit(0)).cast("long").alias("max_bytes"),
        F.when(full, F.col("min_b")).otherwise(F.lit(0)).cast("long").alias("min_bytes"),
        F.coalesce("max_r", F.lit(0)).cast("long").alias("max_records"),
        F.when(full, F.col("min_r")).otherwise(F.lit(0)).cast("long").alias("min_records"),
    )


def shard_size_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How uneven round-robin shards would be in bytes, for shard counts 1 to 1024."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return shard_size_forecast(sized_lines(ml, store))


def choose_shards_for_target(sized: DataFrame, target_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """The first power-of-two N whose largest round-robin shard is at most ``target_bytes``.

    Counts are tried in turn, one aggregation of N groups each, stopping at the first that
    fits or at the first N not below the number of lines.
    """
    spark = sized.sparkSession
    slim = sized.select("ordinal", "n_bytes").checkpoint(eager=True)
    n_lines = slim.count()
    n, rounds = 1, 0
    while True:
        rounds += 1
        largest = (
            slim.groupBy(F.pmod(F.col("ordinal"), F.lit(n)).alias("s")).agg(F.sum("n_bytes").alias("b"))
            .agg(F.max("b")).first()[0]
        ) or 0
        if largest <= target_bytes or n >= n_lines:
            break
        n *= 2
    return spark.createDataFrame([(n, int(largest), rounds)], "num_shards int, max_bytes long, rounds int")


def choose_shards_for_target_job(spark: SparkSession, tables_dir: str, target_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Smallest power-of-two shard count whose shards all stay under a byte target."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return choose_shards_for_target(sized_lines(ml, store), target_bytes)


def byte_balanced_sharding(sized: DataFrame, num_shards: int) -> DataFrame:
    """line_id, uri, n_bytes, shard, key with shard byte totals within one file of total/N."""
    assigned = byte_balanced_shards(sized, clamp_shards(num_shards), "n_bytes", "ordinal")
    return assigned.select("line_id", "uri", "n_bytes", "shard", shard_key(F.col("uri"), F.col("shard")).alias("key"))


def byte_balanced_sharding_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Shards balanced by bytes instead of by record count."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return byte_balanced_sharding(sized_lines(ml, store), num_shards)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------------------


#: Kept lines naming a file, with their length and an ordinal over those lines only.
SIZED_LINES_SQL = LINE_URIS_SQL + """, sized AS (
  SELECT k.*, octet_length(coalesce(s.content, ''::BLOB)) AS n_bytes,
         row_number() OVER (ORDER BY k.manifest_path, k.line_no) - 1 AS ord
  FROM kept k JOIN file_store s ON s.uri = k.uri AND NOT s.is_dir
)"""

PLAN_SHARD_COUNT_SQL = f"""
WITH {SIZED_LINES_SQL}, t AS (SELECT count(*) AS kept_lines, coalesce(sum(n_bytes), 0) AS total_bytes FROM sized)
SELECT kept_lines, total_bytes, 134217728 AS target_bytes,
       CAST(greatest(1, ceil(total_bytes / 134217728)) AS INTEGER) AS num_shards,
       CAST(ceil(kept_lines / greatest(1, ceil(total_bytes / 134217728))) AS BIGINT) AS records_per_shard
FROM t
"""

SHARD_SIZE_FORECAST_SQL = f"""
WITH {SIZED_LINES_SQL}, ns AS (SELECT CAST(2 ** i AS BIGINT) AS num_shards FROM range(11) t(i)),
shards AS (SELECT num_shards, s.shard FROM ns, LATERAL (SELECT range AS shard FROM range(num_shards)) s),
per AS (
  SELECT sh.num_shards, sh.shard, coalesce(sum(z.n_bytes), 0) AS b, count(z.ord) AS r
  FROM shards sh LEFT JOIN sized z ON z.ord % sh.num_shards = sh.shard
  GROUP BY ALL
)
SELECT CAST(num_shards AS INTEGER) AS num_shards, max(b) AS max_bytes, min(b) AS min_bytes,
       max(r) AS max_records, min(r) AS min_records
FROM per GROUP BY num_shards
"""

CHOOSE_SHARDS_FOR_TARGET_SQL = f"""
WITH {SIZED_LINES_SQL}, total AS (SELECT count(*) AS k FROM sized),
ns AS (SELECT i, CAST(2 ** i AS BIGINT) AS n FROM range(0, 48) t(i), total WHERE 2 ** i < 2 * greatest(k, 1)),
per AS (SELECT ns.i, ns.n, z.ord % ns.n AS s, sum(z.n_bytes) AS b FROM ns JOIN sized z ON TRUE GROUP BY ALL),
mx AS (SELECT i, n, max(b) AS mb FROM per GROUP BY i, n),
pick AS (SELECT min(i) AS i FROM mx, total WHERE mb <= 67108864 OR n >= k)
SELECT CAST(n AS INTEGER) AS num_shards, mb AS max_bytes, CAST(i + 1 AS INTEGER) AS rounds FROM mx JOIN pick USING (i)
"""
