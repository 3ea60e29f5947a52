"""Working with finished runs: read back, verify, re-deal, merge, unpack, look up and diff.

A run's records are read back with Hadoop's SequenceFile reader (one task per shard file), so
every record keeps its file and position.  A record's URI is its key without the final
``_r_<digits>``.  New runs written from old ones go through the same writer as a pack and
move the pointer only after they commit.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardpack.functions.keys import clamp_shards, shard_file_name, shard_key, uri_of_key
from shardpack.functions.runs import run_path_for
from shardpack.functions.uris import has_scheme, parent_of, uri_path
from shardpack.operators.joins import lookup_join
from shardpack.operators.ordinal import rank_within_groups, with_dense_rank
from shardpack.plans.pack import PackResult, pack_with_quarantine, publish_pointer, write_run
from shardpack.session import checkpoint_dir, scratch_path, ship_package
from shardpack.sources import tables
from shardpack.sources.blobs import fetch_from_table, files_only, with_digest
from shardpack.sources.hadoop_fs import HadoopFS, for_each
from shardpack.sources.manifests import LINE_URIS_SQL
from shardpack.sources.sequencefile import (
    CODECS, compression_settings, read_compression, read_records, read_runs, read_sequence_files, shard_files,
    write_many_runs, write_sequence_files,
)

#: Run time used for runs that jobs build as their own input, so that repeated runs of a
#: job produce the same directory names.
BUILD_RUN_TS = "2027-01-01T00:00:00"


def quarantine_run(spark: SparkSession, tables_dir: str, num_shards: int = 7, line_filter=None,
                   manifests=None, run_ts=BUILD_RUN_TS, label: str = "run") -> PackResult:
    """A run packed from the tables with missing files set aside, under a fresh root."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    return pack_with_quarantine(ml, store, num_shards, scratch_path(spark, label), run_ts,
                                manifests=manifests, line_filter=line_filter)


def old_shard(file_name_col: Column) -> Column:
    """The shard number in a shard file name n<i>-r-<iiiii>."""
    return F.regexp_extract(file_name_col, r"^n([0-9]+)-r-", 1).cast("int")


# ---------------------------------------------------------------------------------------------

def read_sequence_files_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """The records of a packed run read back: file, position, key, bytes and length."""
    run = quarantine_run(spark, tables_dir, num_shards)
    return read_sequence_files(spark, run.run_path).withColumn("n_bytes", F.octet_length("content").cast("long"))


def packed_records(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """key, shard, content of the lines a quarantining pack would store (no run is written)."""
    from shardpack.plans.pack import classify_lines, keyed_lines

    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    good = with_dense_rank(classify_lines(ml, store).filter(F.col("status") == "packed"), ["manifest_path", "line_no"])
    keyed = keyed_lines(good, num_shards)
    return fetch_from_table(keyed.select("shard", "key", "ordinal", "uri"), store, check=False)


def shard_file_summary(records: DataFrame) -> DataFrame:
    """file_name, shard, records, bytes, first_key, last_key per shard file read back."""
    return records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("content")).cast("long").alias("bytes"),
        F.min("key").alias("first_key"), F.max("key").alias("last_key"),
    ).select("file_name", old_shard(F.col("file_name")).alias("shard"), "records", "bytes", "first_key", "last_key")


def write_sequence_files_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Write keyed records as one SequenceFile per non-empty shard and list what was written."""
    n = clamp_shards(num_shards)
    out = scratch_path(spark, "shards")
    write_sequence_files(packed_records(spark, tables_dir, n), out, n, tie_cols=["ordinal"])
    return shard_file_summary(read_sequence_files(spark, out))


def write_versioned_run(records: DataFrame, root: str, num_shards: int, run_ts, listing: DataFrame | None = None,
                        physical_root: str | None = None) -> DataFrame:
    """Write a run under ``root`` and report the files it added: path, records, text.

    ``physical_root`` (default ``root``) is where the bytes really go, for roots that are
    mounted elsewhere; reported paths always use ``root``.  The job fails, changing nothing,
    when ``listing`` (or the file system) already holds the run directory.
    """
    spark = records.sparkSession
    n = clamp_shards(num_shards)
    run_path = run_path_for(root.rstrip("/") + "/", run_ts)
    if listing is not None and listing.filter(F.col("path") == run_path).limit(1).count() > 0:
        raise FileExistsError(f"run directory already exists: {run_path}")
    target_root = physical_root or root
    physical_run = write_run(records, target_root, n, run_ts, tie_cols=["ordinal"], move_pointer=False)
    back = read_sequence_files(spark, physical_run).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    publish_pointer(spark, target_root, run_path)
    shard_rows = back.select(F.concat(F.lit(run_path + "/"), F.col("file_name")).alias("path"),
                             F.col("records").cast("long"), F.lit(None).cast("string").alias("text"))
    pointer = spark.createDataFrame([(root.rstrip("/") + "/IToSeq.outputlocation", None, run_path)],
                                    "path string, records long, text string")
    return shard_rows.unionByName(pointer)


def write_versioned_run_job(spark: SparkSession, tables_dir: str, root: str | None = None, run_ts=BUILD_RUN_TS,
                            num_shards: int = 7) -> DataFrame:
    """Pack into a new timestamped run under an output root and move its pointer after commit.

    The root defaults to the first root of the output listing; its files are written to a
    scratch mount of that root, since the listed file systems are not reachable from here.
    """
    from shardpack.plans.run_reports import listing_model

    listing = tables.output_listing(spark, tables_dir)
    if root is None:
        root = listing_model(listing).roots.agg(F.min("root")).first()[0]
    records = packed_records(spark, tables_dir, num_shards)
    return write_versioned_run(records, root, num_shards, run_ts, listing, scratch_path(spark, "mount"))


def verify_pack_roundtrip(spark: SparkSession, run: PackResult, store: DataFrame) -> DataFrame:
    """Match each packed line to a read-back record by file, key and bytes (one record per line)."""
    lines = run.rows.filter(F.col("status") == "packed").select(
        "line_id", "uri", "key", F.col("file_name").alias("expected_file")
    )
    stored = files_only(store).select(F.col("uri").alias("_u"), F.col("content").alias("_src"))
    back = read_sequence_files(spark, run.run_path).withColumn("_u", uri_of_key(F.col("key")))
    checked = lookup_join(back, stored, ["_u"], "left").select(
        "file_name", "pos_in_file", "key", F.md5("content").alias("_md5"),
        F.coalesce(F.col("content") == F.col("_src"), F.lit(False)).alias("_equal"),
    )
    digests = stored.select("_u", F.md5("_src").alias("_md5"))  # taken while scanning, so these bytes don't move
    src_md5 = lookup_join(lines.withColumn("_u", F.col("uri")), digests, ["_u"], "left").select(
        "line_id", "uri", "key", "expected_file", "_md5"
    )
    rl = rank_within_groups(with_dense_rank(src_md5.withColumn("_g", F.concat_ws("\u0000", "expected_file", "key", "_md5")),
                                            ["_g", "line_id"], "_o"), "_o", "_g", "_k")
    rr = rank_within_groups(with_dense_rank(checked.withColumn("_g", F.concat_ws("\u0000", "file_name", "key", "_md5")),
                                            ["_g", "pos_in_file"], "_o"), "_o", "_g", "_k")
    matched = rl.join(rr.select("_g", "_k", "_equal"), ["_g", "_k"], "left")
    return matched.select(
        "line_id", "uri", "key", "expected_file", F.col("_equal").isNotNull().alias("found"),
        F.coalesce(F.col("_equal"), F.lit(False)).alias("bytes_equal"),
    )


def verify_pack_roundtrip_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Pack, read the run back, and check every record's bytes and shard file."""
    run = quarantine_run(spark, tables_dir, num_shards)
    return verify_pack_roundtrip(spark, run, tables.file_store(spark, tables_dir))


def shard_balance_report(packed: DataFrame) -> DataFrame:
    """records, bytes, largest and byte_share per non-empty shard."""
    per = packed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n_bytes").cast("long").alias("bytes"),
        F.max("n_bytes").cast("long").alias("largest"),
    )
    total = F.sum("bytes").over(Window.partitionBy(F.lit(1)))
    return per.withColumn("byte_share", F.when(total > 0, F.col("bytes") / total))


def shard_balance_report_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Records and bytes per shard: counts balance, bytes may not."""
    run = quarantine_run(spark, tables_dir, num_shards)
    return shard_balance_report(run.rows.filter(F.col("status") == "packed"))


def compare_compression(records: DataFrame, root: str, num_shards: int, codec: str = "deflate", run_ts=None) -> DataFrame:
    """Write ``records`` (shard, key, content, ordinal) uncompressed, record- and block-compressed; compare the files.

    Fails if a file's header names another compression, or if a run does not return the same records.
    """
    spark = records.sparkSession
    runs, sizes = {}, []
    for kind in ("none", "record", "block"):
        runs[kind] = write_run(records, f"{root}/{kind}", num_shards, run_ts, ["ordinal"], conf=compression_settings(kind, codec))
        fs = HadoopFS(spark, runs[kind])
        for name, path in shard_files(spark, runs[kind]):
            expected = (kind, None if kind == "none" else CODECS.get(codec, codec))
            if read_compression(fs, path) != expected:
                raise ValueError(f"{path} is not written as {expected}")
            sizes.append((kind, name, fs.total_size(path)))
    back = read_runs(spark, runs).withColumnRenamed("run", "compression").groupBy("compression", "file_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.octet_length("content")).cast("long").alias("value_bytes"),
        *(F.bit_xor(F.xxhash64(F.lit(i), "pos_in_file", "key", "content")).alias(f"digest_{i}") for i in range(2)),
    ).checkpoint(eager=True)
    unequal = back.groupBy("file_name").agg(F.count_distinct("digest_0", "digest_1").alias("n"), F.count(F.lit(1)).alias("runs")).filter("n > 1 OR runs < 3")
    if not unequal.isEmpty():
        raise ValueError("the compressed runs do not return the same records")
    lengths = spark.createDataFrame(sizes, "compression string, file_name string, file_bytes long")
    return back.join(lengths, ["compression", "file_name"]).select(
        "compression", old_shard(F.col("file_name")).alias("shard"), "file_name", "records", "value_bytes", "file_bytes")


def compare_pack_compression_job(spark: SparkSession, tables_dir: str, num_shards: int = 7, codec: str = "deflate") -> DataFrame:
    """Pack the listed files uncompressed, record-compressed and block-compressed, to choose how runs are stored."""
    n = clamp_shards(num_shards)
    records = packed_records(spark, tables_dir, n).select("shard", "key", "content", "ordinal").checkpoint(eager=True)
    return compare_compression(records, scratch_path(spark, "compression"), n, codec, BUILD_RUN_TS)


def deal_again(spark: SparkSession, runs: dict[str, str], num_shards: int,
               choose: Callable[[DataFrame], Callable[[Column], Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal the records of runs ({label: path}, in order) round-robin over N new shards.

    ``choose`` replaces the round-robin: from the records' uri and n_bytes it makes a function from a URI to its shard.

    Returns the records to write (shard, key, content, ordinal), and a row without the bytes for each:
    run, old_key, old_file, old_pos, uri, ordinal, shard, key, file_name, n_bytes and content_md5.  A record's
    number is its file's first number plus its place in the file, so no bytes move before they are
    written, and reading a file again gives the same numbers.
    """
    n = clamp_shards(num_shards)
    checkpoint_dir(spark)
    records = read_runs(spark, runs)
    index = with_digest(records).drop("content").checkpoint(eager=True)
    shard_of_uri = choose(index.select(uri_of_key(F.col("key")).alias("uri"), "n_bytes")) if choose else None
    places = F.broadcast(spark.createDataFrame(list(zip(runs, range(len(runs)))), "run string, _place int"))  # a row per run
    files = index.groupBy("run", "file_name").agg(F.count(F.lit(1)).alias("_n")).join(places, "run")
    before = Window.orderBy("_place", old_shard(F.col("file_name"))).rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(files.select("run", "file_name", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))  # a row per file

    def deal(rows: DataFrame) -> DataFrame:
        numbered = rows.join(starts, ["run", "file_name"]).withColumn("ordinal", F.col("_start") + F.col("pos_in_file"))
        renamed = numbered.withColumnsRenamed({"key": "old_key", "file_name": "old_file", "pos_in_file": "old_pos"})
        shard = shard_of_uri(F.col("uri")) if shard_of_uri else F.pmod("ordinal", F.lit(n)).cast("int")
        named = renamed.withColumn("uri", uri_of_key(F.col("old_key"))).withColumn("shard", shard)
        return named.withColumn("key", shard_key(F.col("uri"), F.col("shard"))).withColumn("file_name", shard_file_name(F.col("shard")))

    return deal(records).select("shard", "key", "content", "ordinal"), deal(index)


def repack_run(spark: SparkSession, run_path: str, num_shards: int, root: str, run_ts=None) -> tuple[str, DataFrame]:
    """Re-deal a run's records over M shards as a new run; return (new run path, rows)."""
    records, rows = deal_again(spark, {"": run_path}, num_shards)
    new_run = write_run(records, root, clamp_shards(num_shards), run_ts, tie_cols=["ordinal"])
    return new_run, rows.select("old_key", "old_file", "old_pos", "uri", "shard", "key", "file_name", "n_bytes", "content_md5")


def repack_run_job(spark: SparkSession, tables_dir: str, num_shards: int = 5) -> DataFrame:
    """Re-deal the records of a 7-shard run into M shards as a new run."""
    run = quarantine_run(spark, tables_dir, 7)
    return repack_run(spark, run.run_path, num_shards, scratch_path(spark, "repack"), BUILD_RUN_TS)[1]


def merge_runs(spark: SparkSession, runs: dict[str, str], num_shards: int, root: str, run_ts=None) -> tuple[str, DataFrame]:
    """Combine runs ({label: path}, in order) into one run of N shards, keeping every record."""
    records, rows = deal_again(spark, runs, num_shards)
    new_run = write_run(records, root, clamp_shards(num_shards), run_ts, tie_cols=["ordinal"])
    return new_run, rows.select("run", "old_key", "old_file", "old_pos", "shard", "key", "n_bytes", "content_md5")


def merge_runs_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """Two 4-shard runs over the two halves of the manifests, merged into one run of N shards."""
    ml = tables.manifest_lines(spark, tables_dir)
    paths = with_dense_rank(ml.select("manifest_path").distinct(), ["manifest_path"], "_m")
    half = (paths.count() + 1) // 2
    a = quarantine_run(spark, tables_dir, 4, manifests=paths.filter(F.col("_m") < half), label="merge-a")
    b = quarantine_run(spark, tables_dir, 4, manifests=paths.filter(F.col("_m") >= half), label="merge-b")
    return merge_runs(spark, {"A": a.run_path, "B": b.run_path}, num_shards, scratch_path(spark, "merged"), BUILD_RUN_TS)[1]


#: Longest file name component most file systems accept, in bytes.
MAX_NAME_BYTES = 255


def _safe_component(part: str) -> str:
    import hashlib

    if len(part.encode("utf-8")) <= MAX_NAME_BYTES:
        return part
    return "~" + hashlib.sha1(part.encode("utf-8")).hexdigest()


def unpack_run(spark: SparkSession, run_path: str, target_dir: str) -> DataFrame:
    """Extract a run into one file per distinct URI under ``target_dir``; return every record.

    A URI's file goes to ``target_dir`` + its path below the scheme and authority.  Records of
    the same URI hold the same bytes, so each URI is written once (copies are combined before
    the shuffle); the files are written by the executors.  A name component longer than the
    file system allows is stored as '~' + its SHA-1; ``<target_dir>.index`` (Parquet) lists
    the file written for every URI.
    """
    import pyarrow as pa

    ship_package(spark)
    recs = read_sequence_files(spark, run_path).withColumn("uri", uri_of_key(F.col("key")))
    one = recs.select("uri", "content").dropDuplicates(["uri"])
    rel = F.when(has_scheme(F.col("uri")), uri_path(F.col("uri"))).otherwise(F.col("uri"))
    targets = one.select("uri", "content", F.regexp_replace(F.regexp_replace(rel, "/+", "/"), "^/", "").alias("rel"))
    clash = targets.groupBy("rel").count().filter("count > 1").limit(5).collect()
    if clash:
        raise ValueError(f"different URIs would unpack to the same file: {[r['rel'] for r in clash]}")
    base = target_dir.rstrip("/")

    def write(batches):
        from shardpack.sources.blobs import filesystem_for

        cache: dict = {}
        fs, root_path = filesystem_for(base, cache)
        made: set = set()
        for batch in batches:
            uris = batch.column("uri").to_pylist()
            rels = batch.column("rel").to_pylist()
            datas = batch.column("content").to_pylist()
            written = []
            for rel_path, data in zip(rels, datas):
                parts = rel_path.split("/")
                if any(p in ("..", ".") for p in parts):
                    raise ValueError(f"refusing to write outside the target: {rel_path!r}")
                safe = [_safe_component(p) for p in parts]
                path = "/".join([root_path.rstrip("/"), *safe])
                parent = path.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                with fs.open_output_stream(path) as out:
                    out.write(data)
                written.append("/".join([base, *safe]))
            yield pa.RecordBatch.from_pydict({"uri": uris, "written_path": written})

    targets.mapInArrow(write, "uri string, written_path string").write.mode("errorifexists").parquet(base + ".index")
    return with_digest(recs).select("key", "uri", "n_bytes", "content_md5")


def unpack_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract a 7-shard run back into one file per URI."""
    run = quarantine_run(spark, tables_dir, 7)
    return unpack_run(spark, run.run_path, scratch_path(spark, "unpacked"))


def lookup_keys(spark: SparkSession, run_path: str, uris: DataFrame) -> DataFrame:
    """For each query URI: every record of the run whose key's URI equals it, or one null row."""
    queries = uris.select("uri").distinct()
    recs = read_records(spark, run_path).withColumn("uri", uri_of_key(F.col("key")))
    hits = lookup_join(recs, queries.withColumn("_q", F.lit(True)), ["uri"], "inner").select(
        "uri", "file_name", "pos_in_file", "n_bytes", "content_md5"
    )
    misses = queries.join(hits.select("uri").distinct(), "uri", "left_anti").select(
        "uri", *[F.lit(None).cast(t).alias(c) for c, t in
                 [("file_name", "string"), ("pos_in_file", "long"), ("n_bytes", "long"), ("content_md5", "string")]]
    )
    return hits.unionByName(misses)


def lookup_keys_in_run_job(spark: SparkSession, tables_dir: str, directory: str | None = None) -> DataFrame:
    """Where the files of one directory (and one unlisted URI) sit in a 7-shard run."""
    from shardpack.plans.manifest_reports import unlisted_files

    store = tables.file_store(spark, tables_dir)
    ml = tables.manifest_lines(spark, tables_dir)
    files = store.filter(~F.col("is_dir")).select("uri", parent_of(F.col("uri")).alias("parent"))
    if directory is None:
        directory = (files.groupBy("parent").count().orderBy(F.desc("count"), "parent").first() or [None])[0]
    chosen = files.filter(F.col("parent") == directory).select("uri")
    extra = unlisted_files(ml, store).select("uri").orderBy("uri").limit(1)
    run = quarantine_run(spark, tables_dir, 7)
    return lookup_keys(spark, run.run_path, chosen.unionByName(extra))


def compare_runs(spark: SparkSession, run_a: str, run_b: str) -> DataFrame:
    """uri, in_a, in_b and change (added, removed, changed, same) between two runs."""
    def per_uri(path, n, s):
        return read_records(spark, path).groupBy(uri_of_key(F.col("key")).alias("uri")).agg(
            F.count(F.lit(1)).alias(n), F.array_sort(F.collect_set("content_md5")).alias(s)
        )

    a, b = per_uri(run_a, "in_a", "_sa"), per_uri(run_b, "in_b", "_sb")
    j = a.join(b, "uri", "full_outer")
    change = (
        F.when(F.col("in_a").isNull(), F.lit("added")).when(F.col("in_b").isNull(), F.lit("removed"))
        .when(F.col("_sa") != F.col("_sb"), F.lit("changed")).otherwise(F.lit("same"))
    )
    return j.select("uri", F.coalesce("in_a", F.lit(0)).cast("long").alias("in_a"),
                    F.coalesce("in_b", F.lit(0)).cast("long").alias("in_b"), change.alias("change"))


def median_ingest_time(manifest_lines: DataFrame) -> datetime:
    """A cutoff between earlier and later deliveries: the approximate median ingest time (UTC)."""
    from datetime import timezone

    micros = manifest_lines.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5, 10000)).first()[0]
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)


def compare_runs_job(spark: SparkSession, tables_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Diff a run of the lines delivered before a cutoff against a run of all lines."""
    ml = tables.manifest_lines(spark, tables_dir)
    t = cutoff or median_ingest_time(ml)
    a = quarantine_run(spark, tables_dir, 7, line_filter=F.col("ingested_at") < F.lit(t), label="cmp-a")
    b = quarantine_run(spark, tables_dir, 7, label="cmp-b")
    return compare_runs(spark, a.run_path, b.run_path)


def pack_runs_per_manifest(spark: SparkSession, manifest_lines: DataFrame, store: DataFrame, num_shards: int,
                           root: str, base_ts) -> dict[str, str]:
    """One quarantining run per manifest under ``root``, all written by one Spark job.

    Manifest k (in UTF-8 byte order) gets run time ``base_ts + k seconds``.  Returns
    {manifest path: run path}.
    """
    from datetime import timedelta

    from shardpack.functions.runs import to_utc
    from shardpack.plans.pack import classify_lines
    from shardpack.sources.blobs import fetch_from_table

    n = clamp_shards(num_shards)
    checkpoint_dir(spark)
    good = classify_lines(manifest_lines, store).filter(F.col("status") == "packed").checkpoint(eager=True)
    paths = sorted((r[0] for r in good.select("manifest_path").distinct().collect()), key=lambda p: p.encode("utf-8"))
    base = to_utc(base_ts)
    runs = {p: run_path_for(root, base + timedelta(seconds=k)) for k, p in enumerate(paths)}
    numbers = spark.createDataFrame(list(zip(paths, range(len(paths)))), "manifest_path string, run_idx int")  # a row per manifest
    numbered = with_dense_rank(good.join(F.broadcast(numbers), "manifest_path"), ["run_idx", "line_no"], "_g")
    numbered = rank_within_groups(numbered, "_g", "run_idx", "ordinal")
    keyed = numbered.withColumn("shard", F.pmod("ordinal", F.lit(n)).cast("int")).withColumn(
        "key", shard_key(F.col("uri"), F.col("shard")))
    records = fetch_from_table(keyed.select("run_idx", "shard", "key", "ordinal", "uri"), store, check=False)
    write_many_runs(records, [(runs[p], n) for p in paths], root.rstrip("/") + "/_staging", tie_cols=["ordinal"])
    return runs


def compact_runs(spark: SparkSession, runs: dict[str, str], num_shards: int, root: str, run_ts,
                 remove_inputs: bool = False) -> tuple[str, DataFrame]:
    """Fold runs ({label: path}, labels in UTF-8 byte order) into one run; the pointer moves last."""
    ordered = dict(sorted(runs.items(), key=lambda kv: kv[0].encode("utf-8")))
    records, rows = deal_again(spark, ordered, num_shards)
    new_run = write_run(records, root, clamp_shards(num_shards), run_ts, tie_cols=["ordinal"])
    if remove_inputs:
        fs = HadoopFS(spark, root)
        for_each(lambda path: fs.delete(path, recursive=True), ordered.values())
    rows = rows.withColumnRenamed("run", "manifest_path")
    return new_run, rows.select("manifest_path", "old_file", "old_pos", "shard", "key", "n_bytes", "content_md5")


def compact_small_runs_job(spark: SparkSession, tables_dir: str, num_shards: int = 7) -> DataFrame:
    """One 2-shard run per manifest under one root, folded into a single run of N shards.

    The per-manifest runs are made by this job, so it removes them once the pointer has moved
    to the compacted run.
    """
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    root = scratch_path(spark, "compact")
    runs = pack_runs_per_manifest(spark, ml, store, 2, root, "2026-01-01T00:00:00")
    return compact_runs(spark, runs, num_shards, root, BUILD_RUN_TS, remove_inputs=True)[1]


def export_run_manifest(spark: SparkSession, run_path: str, index_path: str | None = None) -> DataFrame:
    """file_name, pos_in_file, key, uri, n_bytes for every record; written beside the run."""
    checkpoint_dir(spark)
    index = read_records(spark, run_path).select(
        "file_name", "pos_in_file", "key", uri_of_key(F.col("key")).alias("uri"), "n_bytes"
    ).checkpoint(eager=True)
    index.write.mode("errorifexists").parquet(index_path or run_path.rstrip("/") + ".index")
    return index


def export_run_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sidecar index of a 7-shard run: key, file and position of every record."""
    run = quarantine_run(spark, tables_dir, 7)
    return export_run_manifest(spark, run.run_path)


def incremental_repack_changed(spark: SparkSession, run_a: str, candidates: DataFrame, store: DataFrame,
                               num_shards: int, root: str, run_ts) -> DataFrame:
    """Pack candidate URIs (uri, first ordinal) that ``run_a`` lacks with today's bytes."""
    n = clamp_shards(num_shards)
    digest = F.sha2("content", 256).alias("digest")
    current = with_digest(files_only(store)).select("uri", digest, "n_bytes", "content_md5").checkpoint(eager=True)
    old = read_sequence_files(spark, run_a).select(uri_of_key(F.col("key")).alias("uri"), digest)
    selected = candidates.join(old.join(current, ["uri", "digest"], "left_semi"), "uri", "left_anti")
    numbered = with_dense_rank(selected.join(current.select("uri"), "uri", "left_semi"), ["_first"], "_n")
    keyed = numbered.withColumn("shard", F.pmod("_n", F.lit(n)).cast("int")).withColumn(
        "key", shard_key(F.col("uri"), F.col("shard")))
    records = fetch_from_table(keyed.select("shard", "key", F.col("_n").alias("ordinal"), "uri"), store, check=False)
    write_run(records, root, n, run_ts, tie_cols=["ordinal"])
    return keyed.join(current, "uri").select("uri", "shard", "key", "n_bytes", "content_md5")


def incremental_repack_changed_job(spark: SparkSession, tables_dir: str, num_shards: int = 7,
                                   cutoff: datetime | None = None) -> DataFrame:
    """Pack only URIs that are new or whose bytes changed since an earlier run."""
    ml, store = tables.manifest_lines(spark, tables_dir), tables.file_store(spark, tables_dir)
    t = cutoff or median_ingest_time(ml)
    a = quarantine_run(spark, tables_dir, num_shards, line_filter=F.col("ingested_at") < F.lit(t), label="inc-a")
    whole = quarantine_run(spark, tables_dir, num_shards, label="inc-all").rows.filter(F.col("status") == "packed")
    candidates = whole.groupBy("uri").agg(F.min("ordinal").alias("_first"))
    return incremental_repack_changed(spark, a.run_path, candidates, store, num_shards,
                                      scratch_path(spark, "inc-repack"), BUILD_RUN_TS)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.
# ---------------------------------------------------------------------------------------------

def packed_records_sql(num_shards: int = 7, where: str = "TRUE", partition: str = "", source: str = "kept") -> str:
    """WITH-clause (after LINE_URIS_SQL) defining ``packed``: the records of a quarantining pack.

    ``where`` filters kept lines; ``partition`` (e.g. 'manifest_path,') numbers each group apart.
    """
    order = f"{partition} manifest_path, line_no" if partition else "manifest_path, line_no"
    over = f"PARTITION BY {partition.rstrip(', ')} " if partition else ""
    return f""", st AS (
  SELECT k.* EXCLUDE (content), coalesce(s.content, ''::BLOB) AS content
  FROM {source} k JOIN file_store s ON s.uri = k.uri AND NOT s.is_dir WHERE {where}
), o AS (
  SELECT *, row_number() OVER ({over}ORDER BY {order}) - 1 AS ordinal FROM st
), packed AS (
  SELECT *, CAST(ordinal % {num_shards} AS INTEGER) AS shard,
         uri || '_r_' || (ordinal % {num_shards}) AS key,
         printf('n%d-r-%05d', ordinal % {num_shards}, ordinal % {num_shards}) AS file_name,
         row_number() OVER (PARTITION BY {partition} ordinal % {num_shards}
                            ORDER BY uri || '_r_' || (ordinal % {num_shards}), ordinal) - 1 AS pos_in_file
  FROM o
)"""


_PACKED7 = LINE_URIS_SQL + ", kept_c AS (SELECT *, NULL::BLOB AS content FROM kept)" + packed_records_sql(7, source="kept_c")

READ_SEQUENCE_FILES_SQL = f"""
WITH {_PACKED7}
SELECT file_name, pos_in_file, key, content, octet_length(content) AS n_bytes FROM packed
"""

EXPORT_RUN_MANIFEST_SQL = f"""
WITH {_PACKED7}
SELECT file_name, pos_in_file, key, uri, octet_length(content) AS n_bytes FROM packed
"""

WRITE_SEQUENCE_FILES_SQL = f"""
WITH {_PACKED7}
SELECT file_name, shard, count(*) AS records, sum(octet_length(content)) AS bytes, min(key) AS first_key,
       max(key) AS last_key
FROM packed GROUP BY file_name, shard
"""

SHARD_BALANCE_REPORT_SQL = f"""
WITH {_PACKED7}, per AS (
  SELECT shard, count(*) AS records, sum(octet_length(content)) AS bytes, max(octet_length(content)) AS largest
  FROM packed GROUP BY shard
)
SELECT *, CASE WHEN sum(bytes) OVER () > 0 THEN bytes / sum(bytes) OVER () END AS byte_share FROM per
"""

VERIFY_PACK_ROUNDTRIP_SQL = f"""
WITH {_PACKED7}
SELECT line_id, uri, key, file_name AS expected_file, true AS found, true AS bytes_equal FROM packed
"""

UNPACK_RUN_SQL = f"""
WITH {_PACKED7}
SELECT key, uri, octet_length(content) AS n_bytes, md5(content) AS content_md5 FROM packed
"""

REPACK_RUN_SQL = f"""
WITH {_PACKED7}, n AS (
  SELECT *, row_number() OVER (ORDER BY shard, pos_in_file) - 1 AS num FROM packed
)
SELECT key AS old_key, file_name AS old_file, pos_in_file AS old_pos, uri, CAST(num % 5 AS INTEGER) AS shard,
       uri || '_r_' || (num % 5) AS key, printf('n%d-r-%05d', num % 5, num % 5) AS file_name,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM n
"""

INCREMENTAL_PACK_NEW_LINES_SQL = f"""
WITH {_PACKED7}
SELECT line_id, uri, ordinal, shard, key, octet_length(content) AS n_bytes, md5(content) AS content_md5 FROM packed
"""

COMPACT_SMALL_RUNS_SQL = f"""
WITH {LINE_URIS_SQL}, kept_c AS (SELECT *, NULL::BLOB AS content FROM kept)
{packed_records_sql(2, partition="manifest_path,", source="kept_c")}, n AS (
  SELECT *, row_number() OVER (ORDER BY manifest_path, shard, pos_in_file) - 1 AS num FROM packed
)
SELECT manifest_path, file_name AS old_file, pos_in_file AS old_pos, CAST(num % 7 AS INTEGER) AS shard,
       uri || '_r_' || (num % 7) AS key, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM n
"""

MERGE_RUNS_SQL = f"""
WITH {LINE_URIS_SQL}, mp AS (
  SELECT manifest_path, row_number() OVER (ORDER BY manifest_path) AS i, count(*) OVER () AS c
  FROM (SELECT DISTINCT manifest_path FROM manifest_lines)
), halves AS (
  SELECT k.*, CASE WHEN mp.i <= (mp.c + 1) // 2 THEN 'A' ELSE 'B' END AS run, NULL::BLOB AS content
  FROM kept k JOIN mp USING (manifest_path)
){packed_records_sql(4, partition="run,", source="halves")}, n AS (
  SELECT *, row_number() OVER (ORDER BY run, shard, pos_in_file) - 1 AS num FROM packed
)
SELECT run, key AS old_key, file_name AS old_file, pos_in_file AS old_pos, CAST(num % 7 AS INTEGER) AS shard,
       uri || '_r_' || (num % 7) AS key, octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM n
"""

LOOKUP_KEYS_IN_RUN_SQL = f"""
WITH {_PACKED7}, files AS (
  SELECT uri, regexp_extract(uri, '^(.*)/', 1) AS parent FROM file_store WHERE NOT is_dir
), chosen AS (SELECT parent FROM files GROUP BY parent ORDER BY count(*) DESC, parent LIMIT 1),
unl AS (SELECT uri FROM file_store WHERE NOT is_dir AND uri NOT IN (SELECT uri FROM lines) ORDER BY uri LIMIT 1),
q AS (SELECT uri FROM files WHERE parent IN (SELECT parent FROM chosen) UNION SELECT uri FROM unl)
SELECT q.uri, p.file_name, p.pos_in_file, octet_length(p.content) AS n_bytes, md5(p.content) AS content_md5
FROM q LEFT JOIN packed p ON p.uri = q.uri
"""


def compare_runs_sql(cutoff_iso: str) -> str:
    """Reference SQL of compare_runs for runs split at ``cutoff_iso`` (UTC)."""
    return f"""
WITH {LINE_URIS_SQL}, files AS (
  SELECT uri, md5(coalesce(content, ''::BLOB)) AS m FROM file_store WHERE NOT is_dir
), a AS (
  SELECT k.uri, count(*) AS n, list_sort(list_distinct(list(f.m))) AS ms FROM kept k JOIN files f USING (uri)
  WHERE k.ingested_at < TIMESTAMPTZ '{cutoff_iso}' GROUP BY k.uri
), b AS (
  SELECT k.uri, count(*) AS n, list_sort(list_distinct(list(f.m))) AS ms FROM kept k JOIN files f USING (uri)
  GROUP BY k.uri
)
SELECT coalesce(a.uri, b.uri) AS uri, coalesce(a.n, 0) AS in_a, coalesce(b.n, 0) AS in_b,
       CASE WHEN a.uri IS NULL THEN 'added' WHEN b.uri IS NULL THEN 'removed'
            WHEN a.ms <> b.ms THEN 'changed' ELSE 'same' END AS change
FROM a FULL JOIN b USING (uri)
"""


def incremental_repack_changed_sql(cutoff_iso: str) -> str:
    """Reference SQL of incremental_repack_changed for an earlier run split at ``cutoff_iso``."""
    return f"""
WITH {LINE_URIS_SQL}, files AS (
  SELECT uri, coalesce(content, ''::BLOB) AS c FROM file_store WHERE NOT is_dir
), packed AS (
  SELECT k.*, f.c, row_number() OVER (ORDER BY k.manifest_path, k.line_no) - 1 AS ordinal
  FROM kept k JOIN files f USING (uri)
), a AS (SELECT DISTINCT k.uri FROM kept k JOIN files f USING (uri) WHERE k.ingested_at < TIMESTAMPTZ '{cutoff_iso}'),
cand AS (SELECT uri, min(ordinal) AS first FROM packed GROUP BY uri),
sel AS (SELECT c.uri, row_number() OVER (ORDER BY c.first) - 1 AS num FROM cand c WHERE c.uri NOT IN (SELECT uri FROM a))
SELECT s.uri, CAST(s.num % 7 AS INTEGER) AS shard, s.uri || '_r_' || (s.num % 7) AS key,
       octet_length(f.c) AS n_bytes, md5(f.c) AS content_md5
FROM sel s JOIN files f USING (uri)
"""
