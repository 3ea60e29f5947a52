"""Other layouts of a run: each distinct content stored once, files stored in pieces, and records in URI order.

All three are ordinary runs: key-sorted shard files under a timestamped directory, with a pointer
that moves last.  A table that readers need besides lies next to its run (``<run>.contents`` or
``<run>.ranges``, Parquet) and is complete before the pointer moves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpack.functions.keys import clamp_shards, shard_file_name, uri_of_key
from shardpack.operators.joins import lookup_join
from shardpack.operators.ordinal import with_dense_rank
from shardpack.operators.prefix import with_running_sum
from shardpack.operators.shards import add_keys, assign_shards
from shardpack.plans.pack import classify_lines, packed_rows, publish_pointer, write_run
from shardpack.plans.run_ops import BUILD_RUN_TS, READ_SEQUENCE_FILES_SQL, deal_again, quarantine_run
from shardpack.session import checkpoint_dir, scratch_path, ship_package
from shardpack.sources import tables
from shardpack.sources.blobs import fetch_from_table, files_only, filesystem_for
from shardpack.sources.sequencefile import read_records, read_sequence_files

#: The key of a piece: its file's URI, '_c_' and its place in the file, '_r_' and its shard.
PIECE_KEY = r"(?s)^(.*)_c_([0-9]+)_r_[0-9]+\z"


def lines_with_files(manifest_lines: DataFrame, store: DataFrame) -> DataFrame:
    """line_id, uri and ordinal of the lines that name a file, numbered by manifest and line."""
    good = classify_lines(manifest_lines, store).filter(F.col("status") == "packed")
    return with_dense_rank(good, ["manifest_path", "line_no"]).select("line_id", "uri", "ordinal")


# --- each distinct content once ----------------------------------------------------------------

def first_uri_with_same_bytes(files: DataFrame, digest: Callable[[Column], Column] = lambda c: F.sha2(c, 256)) -> DataFrame:
    """uri and stored_uri, the first URI in byte order whose file (uri, content) has the same bytes.

    Digests only say which files to compare.  A file is compared with the first one of its digest;
    those that differ from it in spite of equal digests are compared among themselves in turn.
    """
    checkpoint_dir(files.sparkSession)
    left, settled = files.select("uri", digest(F.col("content")).alias("digest")).checkpoint(), []
    while not left.isEmpty():
        paired = lookup_join(left, left.groupBy("digest").agg(F.min("uri").alias("stored_uri")), ["digest"])
        settled.append(paired.filter("uri = stored_uri").select("uri", "stored_uri"))
        firsts = files.select(F.col("uri").alias("stored_uri"), F.col("content").alias("first_content"))
        others = paired.filter("uri <> stored_uri").join(files.select("uri", "content"), "uri")
        compared = lookup_join(others, firsts, ["stored_uri"], "inner").select(
            "uri", "digest", "stored_uri", (F.col("content") == F.col("first_content")).alias("same")).checkpoint()
        settled.append(compared.filter("same").select("uri", "stored_uri"))
        left = compared.filter("NOT same").select("uri", "digest")
    found = left.select("uri", F.col("uri").alias("stored_uri"))
    for part in settled:
        found = found.unionByName(part)
    return found


def pack_distinct_contents(lines: DataFrame, store: DataFrame, num_shards: int, root: str, run_ts=None) -> tuple[str, DataFrame]:
    """Store each distinct content of the listed files once; return the run and a row for each line.

    ``<run>.contents`` leads every listed URI to the record that holds its bytes.
    """
    spark, n = lines.sparkSession, clamp_shards(num_shards)
    listed = files_only(store).select("uri", "content").join(lines.select("uri").distinct(), "uri", "left_semi")
    same = first_uri_with_same_bytes(listed).checkpoint()
    records = with_dense_rank(same.select(F.col("stored_uri").alias("uri")).distinct(), ["uri"])
    keyed = add_keys(assign_shards(records, n)).select("uri", "ordinal", "shard", "key", "file_name")
    run = write_run(fetch_from_table(keyed.select("shard", "key", "ordinal", "uri"), store, check=False), root, n, run_ts, ["ordinal"], move_pointer=False)
    stored = read_records(spark, run).select(uri_of_key(F.col("key")).alias("stored_uri"), F.col("key").alias("stored_key"), "file_name", "pos_in_file", "n_bytes", "content_md5")
    lookup_join(same, stored, ["stored_uri"]).write.parquet(run + ".contents")
    publish_pointer(spark, root, run)
    places = spark.read.parquet(run + ".contents").select("uri", "stored_key", "file_name", "n_bytes", "content_md5")
    return run, lookup_join(lines.select("line_id", "uri"), places, ["uri"]).select("line_id", "uri", "stored_key", "file_name", "n_bytes", "content_md5")


def pack_distinct_contents_job(spark: SparkSession, tables_dir: str, num_shards: int = 7, root: str | None = None, run_ts=None) -> DataFrame:
    """Pack each distinct file content once and lead every listed URI to its record, so repeated files take no space."""
    store = tables.file_store(spark, tables_dir)
    lines = lines_with_files(tables.manifest_lines(spark, tables_dir), store)
    return pack_distinct_contents(lines, store, num_shards, root or scratch_path(spark, "distinct"), run_ts)[1]


# --- files in pieces ---------------------------------------------------------------------------

def pack_in_pieces(lines: DataFrame, store: DataFrame, num_shards: int, piece_bytes: int, root: str, run_ts=None) -> tuple[str, DataFrame]:
    """Cut the files of numbered lines into pieces of ``piece_bytes`` and deal these over the shards.

    Returns the run and a row for each line and piece.  An empty file has one empty piece.
    """
    spark, n = lines.sparkSession, clamp_shards(num_shards)
    if piece_bytes < 1:
        raise ValueError(f"a piece must have at least one byte, not {piece_bytes}")
    sizes = files_only(store).select("uri", F.greatest(F.lit(1), F.ceil(F.octet_length("content") / F.lit(piece_bytes))).alias("pieces"))
    counted = with_running_sum(lookup_join(lines, sizes, ["uri"], "inner").checkpoint(), "ordinal", "pieces", "first").drop("ordinal").checkpoint()

    def keyed(pieces: DataFrame) -> DataFrame:
        dealt = assign_shards(pieces.withColumn("ordinal", F.col("first") + F.col("piece")), n)
        key = F.concat("uri", F.lit("_c_"), F.col("piece").cast("string"), F.lit("_r_"), F.col("shard").cast("string"))
        return dealt.withColumn("key", key).withColumn("file_name", shard_file_name(F.col("shard")))

    cut = F.expr(f"transform(sequence(0, int(pieces) - 1), i -> substring(content, int(i * {int(piece_bytes)} + 1), {int(piece_bytes)}))")
    contents = fetch_from_table(counted.select("uri", "first", "pieces"), store, check=False).select("uri", "first", F.posexplode(cut).alias("piece", "content"))
    run = write_run(keyed(contents).select("shard", "key", "content", "ordinal"), root, n, run_ts, ["ordinal"])
    listed = keyed(counted.select("line_id", "uri", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")))
    return run, packed_rows(spark, run, listed, n).select("line_id", "piece", "uri", "shard", F.col("stored_key").alias("key"), "n_bytes", "content_md5")


def restore_files(spark: SparkSession, run_path: str, target_dir: str) -> DataFrame:
    """Write each file of a run of pieces under ``target_dir``, named by the SHA-1 of its URI.

    Returns uri, path, n_bytes and sha256.  Pieces stream through the writing task one after
    another, so no task holds a whole file.  Fails if a piece is lost.
    """
    ship_package(spark)
    part = lambda i: F.regexp_extract("key", PIECE_KEY, i)
    pieces = read_sequence_files(spark, run_path).select(part(1).alias("uri"), part(2).cast("long").alias("piece"), "content")
    ordered = pieces.dropDuplicates(["uri", "piece"]).repartition("uri").sortWithinPartitions("uri", "piece")

    def write(rows: Iterator) -> Iterator[tuple[str, str, int, str]]:
        from itertools import groupby

        fs, base = filesystem_for(target_dir)
        fs.create_dir(base, recursive=True)
        for uri, own in groupby(rows, lambda row: row["uri"]):
            path, digest, size = f"{base}/{hashlib.sha1(uri.encode()).hexdigest()}", hashlib.sha256(), 0
            with fs.open_output_stream(path) as out:
                for expected, row in enumerate(own):
                    if row["piece"] != expected:
                        raise ValueError(f"piece {expected} of {uri!r} is lost")
                    out.write(row["content"])
                    digest.update(row["content"])
                    size += len(row["content"])
            yield uri, path, size, digest.hexdigest()

    return spark.createDataFrame(ordered.rdd.mapPartitions(write), "uri string, path string, n_bytes long, sha256 string")


def confirm_restored(restored: DataFrame, lines: DataFrame, store: DataFrame) -> None:
    """Fail unless the restored files are those that the lines name, byte for byte."""
    source = files_only(store).select("uri", F.sha2("content", 256).alias("expected")).join(lines.select("uri").distinct(), "uri", "left_semi")
    wrong = source.join(restored.select("uri", "sha256"), "uri", "full_outer").filter(~F.col("expected").eqNullSafe(F.col("sha256"))).first()
    if wrong:
        raise ValueError(f"restored file differs from its source: {wrong['uri']!r}")


def pack_in_pieces_job(spark: SparkSession, tables_dir: str, num_shards: int = 7, piece_bytes: int = 4096, root: str | None = None, run_ts=None) -> DataFrame:
    """Pack files as pieces of limited size, then restore every file from the run and confirm its bytes."""
    store = tables.file_store(spark, tables_dir)
    lines = lines_with_files(tables.manifest_lines(spark, tables_dir), store)
    run, rows = pack_in_pieces(lines, store, num_shards, piece_bytes, root or scratch_path(spark, "pieces"), run_ts)
    confirm_restored(restore_files(spark, run, scratch_path(spark, "restored")), lines, store)
    return rows


# --- records in URI order ----------------------------------------------------------------------

def uri_ranges(records: DataFrame, num_shards: int) -> Callable[[Column], Column]:
    """A function from a URI to its shard, so that shards are consecutive ranges of URIs with about equal bytes.

    ``records`` has uri and n_bytes.  A shard holds at most an equal share and the bytes of one URI.
    """
    per_uri = with_dense_rank(records.groupBy("uri").agg(F.sum("n_bytes").alias("n_bytes")), ["uri"], "place")
    total = per_uri.agg(F.sum("n_bytes")).first()[0] or 0
    shard = F.expr(f"int(least({num_shards - 1}, (CAST(before AS DECIMAL(20, 0)) * {num_shards}BD) DIV {max(1, total)}BD))")
    summed = with_running_sum(per_uri, "place", "n_bytes", "before").withColumn("shard", shard)
    starts = summed.groupBy("shard").agg(F.min("uri").alias("uri")).orderBy("shard").collect()  # a row for each shard
    if not starts:
        return lambda uri: F.lit(0)
    firsts, shards = F.array(*(F.lit(r["uri"]) for r in starts)), F.array(*(F.lit(r["shard"]) for r in starts))
    return lambda uri: F.element_at(shards, F.size(F.filter(firsts, lambda first: first <= uri)))


def sort_run_by_uri(spark: SparkSession, run_path: str, num_shards: int, root: str, run_ts=None) -> tuple[str, DataFrame]:
    """Write a run anew with its records in URI order across the shard files; return the run and its rows.

    ``<run>.ranges`` gives the first and last URI of each shard file.
    """
    n = clamp_shards(num_shards)
    records, rows = deal_again(spark, {"": run_path}, n, lambda index: uri_ranges(index, n))
    run = write_run(records, root, n, run_ts, ["ordinal"], move_pointer=False)
    rows.groupBy("file_name").agg(F.min("uri").alias("first_uri"), F.max("uri").alias("last_uri")).write.parquet(run + ".ranges")
    publish_pointer(spark, root, run)
    placed = packed_rows(spark, run, rows.select("old_file", "old_pos", "uri", "shard", "key", "file_name", "ordinal"), n)
    return run, placed.select("old_file", "old_pos", "uri", "shard", F.col("stored_key").alias("key"), "pos_in_file", "n_bytes", "content_md5")


def sort_run_by_uri_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Write a 7-shard run anew in URI order, so that a lookup or a directory opens few of its files."""
    run = quarantine_run(spark, tables_dir, 7)
    return sort_run_by_uri(spark, run.run_path, num_shards, scratch_path(spark, "sorted"), BUILD_RUN_TS)[1]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------------------

_PACKED = READ_SEQUENCE_FILES_SQL.rsplit("SELECT file_name", 1)[0].rstrip()

PACK_DISTINCT_CONTENTS_SQL = f"""{_PACKED}, heads AS (
  SELECT content, min(uri) AS stored_uri FROM packed GROUP BY content
), n AS (SELECT *, row_number() OVER (ORDER BY stored_uri) - 1 AS num FROM heads)
SELECT line_id, uri, stored_uri || '_r_' || (num % 7) AS stored_key, printf('n%d-r-%05d', num % 7, num % 7) AS file_name,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM packed JOIN n USING (content)
"""

PACK_IN_PIECES_SQL = f"""{_PACKED}, cut AS (
  SELECT line_id, uri, ordinal, unnest(range(greatest(1, CAST(ceil(octet_length(content) / 4096) AS BIGINT)))) AS piece, hex(content) AS h
  FROM packed
), n AS (
  SELECT *, row_number() OVER (ORDER BY ordinal, piece) - 1 AS num, unhex(substr(h, piece * 8192 + 1, 8192)) AS bytes FROM cut
)
SELECT line_id, piece, uri, CAST(num % 7 AS INTEGER) AS shard, uri || '_c_' || piece || '_r_' || (num % 7) AS key,
       octet_length(bytes) AS n_bytes, md5(bytes) AS content_md5
FROM n
"""
