"""Packing: manifests in, one run of N key-sorted SequenceFile shards out.

The packing plan keeps payload bytes off every shuffle but one:

1. lines are deduplicated, turned into URIs and numbered (URI rows only);
2. shard = ordinal mod N and key = uri + '_r_' + shard are plain column expressions;
3. every URI is checked against the store before anything is written, so a missing file fails
   the job and names the URI, leaving the previous run and pointer untouched;
4. the bytes are attached (a skew-safe join with the blob table, or a read from the file
   system inside the writing tasks) and routed so that partition i is shard i;
5. each partition is sorted by key and written by Hadoop's SequenceFile writer; the shard files
   are renamed to ``n<i>-r-<iiiii>``, ``_SUCCESS`` is written, and only then does the pointer
   file move, through a temporary file and an atomic rename.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardpack.functions.keys import clamp_shards
from shardpack.functions.runs import POINTER_NAME, run_path_for
from shardpack.operators.ordinal import with_dense_rank
from shardpack.operators.shards import add_keys, assign_shards, layout_positions
from shardpack.session import checkpoint_dir, scratch_path, ship_package
from shardpack.sources import tables
from shardpack.sources.blobs import (
    check_all_files, check_files_exist, fetch_from_table, file_reader, qualified, with_verdict,
)
from shardpack.sources.hadoop_fs import HadoopFS
from shardpack.sources.manifests import (
    LINE_URIS_SQL, kept_lines, ordered_kept_lines, read_manifest_files, unique_paths,
)
from shardpack.sources.sequencefile import read_records, write_sequence_files


class RunExistsError(FileExistsError):
    """The timestamped run directory is already there; runs are never overwritten."""


@dataclass
class PackResult:
    run_path: str
    rows: DataFrame
    quarantine: DataFrame | None = None


def pointer_path(root: str) -> str:
    return root.rstrip("/") + "/" + POINTER_NAME


def publish_pointer(spark: SparkSession, root: str, run_path: str) -> None:
    """Point ``<root>/IToSeq.outputlocation`` at ``run_path`` (UTF-8, no line feed).

    The text goes to a temporary file first and is renamed over the pointer in one step, so a
    reader sees either the old or the new pointer, never a partial one.
    """
    fs = HadoopFS(spark, root)
    target = pointer_path(root)
    tmp = f"{root.rstrip('/')}/.{POINTER_NAME}.{uuid.uuid4().hex}.tmp"
    fs.write_bytes(tmp, run_path.encode("utf-8"))
    fs.replace_file(tmp, target)


def read_pointer(spark: SparkSession, root: str) -> str | None:
    data = HadoopFS(spark, root).read_bytes(pointer_path(root))
    return None if data is None else data.decode("utf-8")


def write_run(records: DataFrame, root: str, num_shards: int, run_ts: datetime | str | None = None,
              tie_cols: list[str] | None = None, move_pointer: bool = True, conf: dict | None = None) -> str:
    """Write ``records`` (shard, key, content) as a new run under ``root``; return its path.

    ``conf`` holds Hadoop output settings, such as those of ``compression_settings``.

    Fails with :class:`RunExistsError` if the run directory exists.  The pointer moves only
    after every shard file is committed and renamed.
    """
    spark = records.sparkSession
    run_path = run_path_for(root, run_ts)
    fs = HadoopFS(spark, run_path)
    if fs.exists(run_path):
        raise RunExistsError(f"run directory already exists: {run_path}")
    write_sequence_files(records, run_path, num_shards, tie_cols=tie_cols, conf=conf)
    if move_pointer:
        publish_pointer(spark, root, run_path)
    return run_path


def keyed_lines(lines: DataFrame, num_shards: int) -> DataFrame:
    """shard, key and file_name for numbered lines (``ordinal`` column)."""
    return add_keys(assign_shards(lines, num_shards))


def packed_rows(spark: SparkSession, run_path: str, keyed: DataFrame, num_shards: int | None = None) -> DataFrame:
    """Each keyed line joined to the record read back from its place in its shard file.

    The writer orders a file by (key, ordinal), so a line's place is known in advance; the
    join is on (file_name, pos_in_file), unique on both sides.
    """
    layout = layout_positions(keyed, num_shards=num_shards)
    back = read_records(spark, run_path).withColumnRenamed("key", "stored_key")
    return layout.join(back, ["file_name", "pos_in_file"], "left")


def pack_from_table(lines: DataFrame, store: DataFrame, num_shards: int, root: str,
                    run_ts: datetime | str | None = None) -> PackResult:
    """Pack numbered lines (uri, ordinal, ...) with bytes taken from a blob table."""
    spark = lines.sparkSession
    n = clamp_shards(num_shards)
    keyed = keyed_lines(lines, n)
    check_all_files(keyed, store)
    records = fetch_from_table(keyed.select("shard", "key", "ordinal", "uri"), store, check=False)
    run_path = write_run(records, root, n, run_ts, tie_cols=["ordinal"])
    return PackResult(run_path, packed_rows(spark, run_path, keyed, n))


def pack_from_files(lines: DataFrame, num_shards: int, root: str, run_ts: datetime | str | None = None,
                    base_dir: str | None = None, mount_dir: str | None = None, with_rows: bool = True,
                    conf: dict | None = None) -> PackResult:
    """Pack numbered lines whose URIs name files on a file system.

    The result has a row for each packed line only if ``with_rows`` asks for them.

    URI rows are routed and sorted by Spark; each writing task then reads its files in key
    order and hands the bytes straight to the SequenceFile writer, so no shuffle carries
    payload and each byte crosses from Python to the JVM once.
    """
    spark = lines.sparkSession
    n = clamp_shards(num_shards)
    keyed = keyed_lines(lines, n)
    run_path = run_path_for(root, run_ts)
    fs = HadoopFS(spark, run_path)
    if fs.exists(run_path):
        raise RunExistsError(f"run directory already exists: {run_path}")
    ship_package(spark)
    check_files_exist(keyed, "uri", base_dir, mount_dir)
    write_sequence_files(keyed.select("shard", "key", "ordinal", qualified(spark, F.col("uri"), mount_dir).alias("content")), run_path, n,
                         tie_cols=["ordinal"], value_of=file_reader(base_dir, mount_dir), conf=conf)
    publish_pointer(spark, root, run_path)
    return PackResult(run_path, packed_rows(spark, run_path, keyed, n) if with_rows else None)


def pack(spark: SparkSession, manifests: list[str], num_shards: int, root: str,
         run_ts: datetime | str | None = None, base_dir: str | None = None, mount_dir: str | None = None,
         conf: dict | None = None) -> str:
    """The packer's command: manifest text files in, one run of N shards out; returns the run path.

    ``conf`` holds Hadoop output settings, such as those of ``compression_settings``.  Relative URIs resolve against ``base_dir``; absolute local paths are read under
    ``mount_dir`` when given.
    """
    lines = read_manifest_files(spark, manifests)
    return pack_from_files(lines, num_shards, root, run_ts, base_dir, mount_dir, with_rows=False, conf=conf).run_path


# ---------------------------------------------------------------------------------------------
# Packing the manifest_lines table against the file_store table
# ---------------------------------------------------------------------------------------------

def sorted_paths(manifests):
    """A list of paths in UTF-8 byte order (a DataFrame of manifests is ordered by Spark)."""
    if manifests is None or isinstance(manifests, DataFrame):
        return manifests
    return sorted(unique_paths(manifests), key=lambda p: p.encode("utf-8"))


def pack_manifests(manifest_lines: DataFrame, store: DataFrame, manifests, num_shards: int,
                   root: str, run_ts: datetime | str | None = None) -> PackResult:
    """Pack every kept line of the chosen manifests (all by default), failing on a missing file."""
    lines = ordered_kept_lines(manifest_lines, sorted_paths(manifests))
    result = pack_from_table(lines, store, num_shards, root, run_ts)
    rows = result.rows.select(
        "line_id", "ordinal", "uri", "shard", F.col("stored_key").alias("key"), "file_name", "pos_in_file",
        "n_bytes", "content_md5",
    )
    return PackResult(result.run_path, rows)


PACK_MANIFESTS_COLUMNS = [
    "line_id", "ordinal", "uri", "shard", "key", "file_name", "pos_in_file", "n_bytes", "content_md5",
]


def pack_manifests_job(spark: SparkSession, tables_dir: str, manifests=None,
                       num_shards: int = 7, root: str | None = None,
                       run_ts: datetime | str | None = None, on_missing: str = "skip") -> DataFrame:
    """Pack the listed files into N shards and return each packed line's record as read back.

    Lines that name no file are written to a table of their own and skipped; with
    ``on_missing="fail"`` they stop the job before anything is written.
    """
    root = root or scratch_path(spark, "pack-root")
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    if on_missing != "fail":
        result = pack_with_quarantine(ml, store, num_shards, root, run_ts, scratch_path(spark, "skipped-lines"), manifests)
        return result.rows.filter("status = 'packed'").select(*PACK_MANIFESTS_COLUMNS)
    return pack_manifests(ml, store, manifests, num_shards, root, run_ts).rows


def pack_ready_manifests_job(spark: SparkSession, tables_dir: str, num_shards: int = 7, root: str | None = None,
                             run_ts: datetime | str | None = None) -> DataFrame:
    """Pack the manifests whose every line names a file (a pack of the others would fail)."""
    from shardpack.plans.stages import ready_manifests

    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return pack_manifests_job(spark, tables_dir, ready_manifests(ml, store), num_shards, root, run_ts, on_missing="fail")


def classify_lines(manifest_lines: DataFrame, store: DataFrame, manifests=None,
                   line_filter=None) -> DataFrame:
    """Kept lines with status 'packed', 'directory' or 'missing'.

    ``line_filter`` (a Column over the line's columns) selects lines after their URIs are
    known, so a manifest's first line is still found on the whole manifest.
    """
    lines = kept_lines(manifest_lines, manifests)
    if line_filter is not None:
        lines = lines.filter(line_filter)
    lines = with_verdict(lines, store, "uri", "status")
    return lines.withColumn("status", F.when(F.col("status") == "file", F.lit("packed")).otherwise(F.col("status")))


def pack_with_quarantine(manifest_lines: DataFrame, store: DataFrame, num_shards: int, root: str,
                         run_ts: datetime | str | None = None, quarantine_path: str | None = None,
                         manifests=None, line_filter=None) -> PackResult:
    """Pack lines naming files; set lines naming nothing or a directory aside instead of failing.

    Quarantined lines are written as a Parquet table at ``quarantine_path`` when given.
    """
    spark = manifest_lines.sparkSession
    checkpoint_dir(spark)
    classified = classify_lines(manifest_lines, store, sorted_paths(manifests), line_filter).checkpoint(eager=True)
    good = with_dense_rank(classified.filter(F.col("status") == "packed"), ["manifest_path", "line_no"])
    bad = classified.filter(F.col("status") != "packed")
    if quarantine_path:
        bad.select("line_id", "manifest_path", "line_no", "line", "uri", "status", "ingested_at") \
            .write.mode("errorifexists").parquet(quarantine_path)
    n = clamp_shards(num_shards)
    keyed = keyed_lines(good, n)
    records = fetch_from_table(keyed.select("shard", "key", "ordinal", "uri"), store, check=False)
    run_path = write_run(records, root, n, run_ts, tie_cols=["ordinal"])
    rows = packed_rows(spark, run_path, keyed, n)
    packed = rows.select(
        "line_id", "manifest_path", "uri", "status", "ordinal", "shard", F.col("stored_key").alias("key"),
        "file_name", "n_bytes", "content_md5", "pos_in_file",
    )
    quarantined = bad.select(
        "line_id", "manifest_path", "uri", "status",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("ordinal", "long"), ("shard", "int"), ("key", "string"), ("file_name", "string"),
            ("n_bytes", "long"), ("content_md5", "string"), ("pos_in_file", "long")]],
    )
    return PackResult(run_path, packed.unionByName(quarantined), bad)


PACK_WITH_QUARANTINE_COLUMNS = [
    "line_id", "manifest_path", "uri", "status", "ordinal", "shard", "key", "file_name", "n_bytes", "content_md5",
]


def pack_with_quarantine_job(spark: SparkSession, tables_dir: str, num_shards: int = 7, root: str | None = None,
                             run_ts: datetime | str | None = None) -> DataFrame:
    """Pack all manifests, quarantining lines that name missing files or directories."""
    root = root or scratch_path(spark, "pack-root")
    quarantine = scratch_path(spark, "quarantine")
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    result = pack_with_quarantine(ml, store, num_shards, root, run_ts, quarantine)
    return result.rows.select(*PACK_WITH_QUARANTINE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------------------


PACK_WITH_QUARANTINE_SQL = f"""
WITH {LINE_URIS_SQL}, st AS (
  SELECT k.line_id, k.manifest_path, k.line_no, k.uri, s.content,
         CASE WHEN s.is_dir IS NULL THEN 'missing' WHEN s.is_dir THEN 'directory' ELSE 'packed' END AS status
  FROM kept k LEFT JOIN file_store s ON s.uri = k.uri
), o AS (
  SELECT *, row_number() OVER (ORDER BY manifest_path, line_no) - 1 AS ordinal FROM st WHERE status = 'packed'
)
SELECT line_id, manifest_path, uri, status, ordinal, CAST(ordinal % 7 AS INTEGER) AS shard,
       uri || '_r_' || (ordinal % 7) AS key, printf('n%d-r-%05d', ordinal % 7, ordinal % 7) AS file_name,
       octet_length(coalesce(content, ''::BLOB)) AS n_bytes, md5(coalesce(content, ''::BLOB)) AS content_md5
FROM o
UNION ALL
SELECT line_id, manifest_path, uri, status, NULL, NULL, NULL, NULL, NULL, NULL FROM st WHERE status <> 'packed'
"""

PACK_MANIFESTS_SQL = f"""
WITH {LINE_URIS_SQL}, r AS (
  SELECT k.*, coalesce(s.content, ''::BLOB) AS content,
         row_number() OVER (ORDER BY k.manifest_path, k.line_no) - 1 AS ordinal
  FROM kept k JOIN file_store s ON s.uri = k.uri AND NOT s.is_dir
), keyed AS (
  SELECT *, CAST(ordinal % 7 AS INTEGER) AS shard, uri || '_r_' || (ordinal % 7) AS key FROM r
)
SELECT line_id, ordinal, uri, shard, key, printf('n%d-r-%05d', shard, shard) AS file_name,
       row_number() OVER (PARTITION BY shard ORDER BY key, ordinal) - 1 AS pos_in_file,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM keyed
"""

PACK_READY_MANIFESTS_SQL = f"""
WITH {LINE_URIS_SQL}, ready AS (
  SELECT k.manifest_path FROM kept k LEFT JOIN file_store s ON s.uri = k.uri
  GROUP BY k.manifest_path HAVING bool_and(coalesce(NOT s.is_dir, false))
), r AS (
  SELECT k.*, coalesce(s.content, ''::BLOB) AS content,
         row_number() OVER (ORDER BY k.manifest_path, k.line_no) - 1 AS ordinal
  FROM kept k JOIN file_store s ON s.uri = k.uri
  WHERE k.manifest_path IN (SELECT manifest_path FROM ready)
), keyed AS (
  SELECT *, CAST(ordinal % 7 AS INTEGER) AS shard, uri || '_r_' || (ordinal % 7) AS key FROM r
)
SELECT line_id, ordinal, uri, shard, key, printf('n%d-r-%05d', shard, shard) AS file_name,
       row_number() OVER (PARTITION BY shard ORDER BY key, ordinal) - 1 AS pos_in_file,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM keyed
"""
