"""Fetching file bytes for listed URIs.

Two stores are supported:

* a **blob table** with one row per file or directory (``uri, is_dir, content``), such as a
  Parquet or Delta table of images.  Fetching is a many-to-one join on the URI, made skew-safe
  by :func:`shardpack.operators.joins.lookup_join`; the store is scanned once and only the
  columns needed are read.
* a **file system**, the one that each URI's scheme names (local, HDFS, ViewFs, S3, Google or
  Azure storage), or the session's default one for paths without a scheme: the bytes are read inside
  the tasks with ``mapInArrow``, so no payload crosses a shuffle when the rows were routed
  first.  Each URI is opened literally: no globbing and no percent-decoding, so ``s%20p.bin``,
  ``s p.bin`` and ``g[1].bin`` are three different files; hidden, empty and ``.gz`` files are
  returned byte for byte.

A URI that names no file, or names a directory, fails the job with the URI in the message.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardpack.operators.joins import lookup_join
from shardpack.sources.hadoop_fs import HadoopFS

#: Rows returned per Arrow batch are cut once they hold this many payload bytes.
DEFAULT_BATCH_BYTES = 64 * 1024 * 1024
#: Largest listing side (estimated bytes) sent to every task so the blob table is scanned in
#: place instead of being shuffled for the join.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


class MissingFilesError(FileNotFoundError):
    """Listed URIs that name no file (or name a directory)."""


# ---------------------------------------------------------------------------------------------
# Blob table
# ---------------------------------------------------------------------------------------------

def store_entries(store: DataFrame) -> DataFrame:
    """uri and is_dir only, so the payload column is never read for a lookup."""
    return store.select(F.col("uri").alias("_store_uri"), F.col("is_dir").alias("_store_is_dir"))


def with_verdict(df: DataFrame, store: DataFrame, uri_col: str = "uri", name: str = "verdict") -> DataFrame:
    """Add ``name`` = 'file', 'directory' or 'missing' for the URI of each row."""
    entries = store_entries(store)
    joined = lookup_join(df.withColumn("_store_uri", F.col(uri_col)), entries, ["_store_uri"], "left")
    verdict = (
        F.when(F.col("_store_is_dir").isNull(), F.lit("missing"))
        .when(F.col("_store_is_dir"), F.lit("directory"))
        .otherwise(F.lit("file"))
    )
    return joined.withColumn(name, verdict).drop("_store_uri", "_store_is_dir")


def content_or_empty(col: str = "content"):
    """A file's bytes; a file row without content holds zero bytes."""
    return F.coalesce(F.col(col), F.lit(bytearray()).cast("binary"))


def files_only(store: DataFrame) -> DataFrame:
    """File rows (not directories), with missing content read as zero bytes."""
    return store.filter(~F.col("is_dir")).withColumn("content", content_or_empty())


def check_all_files(df: DataFrame, store: DataFrame, uri_col: str = "uri") -> None:
    """Raise :class:`MissingFilesError` naming URIs that are missing or are directories."""
    bad = (
        with_verdict(df.select(uri_col).distinct(), store, uri_col)
        .filter(F.col("verdict") != "file")
        .limit(20)
        .collect()
    )
    if bad:
        names = ", ".join(f"{r[uri_col]!r} ({r['verdict']})" for r in bad)
        raise MissingFilesError(f"listed URIs name no file: {names}")


def fetch_from_table(df: DataFrame, store: DataFrame, uri_col: str = "uri", check: bool = True,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Add ``content`` (the file's bytes) to every row; fail first if any URI is not a file.

    The listing rows are small (URIs and numbers) and the blob table is large, so when the
    listing is measured to fit ``broadcast_bytes`` and no URI is listed more than a join task's
    row budget, the listing is broadcast and the blob table is scanned where it lies: its bytes
    then cross no shuffle here.  Otherwise the skew-safe lookup join shuffles both sides by URI.
    """
    from shardpack.operators.joins import DEFAULT_HOT_ROWS

    if check:
        check_all_files(df, store, uri_col)
    listing = df.withColumn("_store_uri", F.col(uri_col))
    blobs = files_only(store).select(F.col("uri").alias("_store_uri"), "content")
    width = sum(8 if f.dataType.typeName() in ("long", "integer", "double", "timestamp", "boolean") else 0
                for f in listing.schema.fields)
    text_cols = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
                 for f in listing.schema.fields if f.dataType.typeName() == "string"]
    size = (
        listing.groupBy("_store_uri")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(sum(text_cols, F.lit(0))).alias("b"))
        .agg(F.sum("n").alias("n"), F.sum("b").alias("b"), F.max("n").alias("top"))
        .first()
    )
    estimate = (size["b"] or 0) + (size["n"] or 0) * (width + 32)
    if estimate <= broadcast_bytes and (size["top"] or 0) <= DEFAULT_HOT_ROWS:
        return blobs.join(F.broadcast(listing), "_store_uri", "inner").select(*df.columns, "content")
    joined = lookup_join(listing, blobs, ["_store_uri"], "inner")
    return joined.drop("_store_uri")


def stage_files(uris: DataFrame, store: DataFrame, folder: str) -> DataFrame:
    """uri and place (path, start, length) of each listed file's bytes, written once below the new ``folder``.

    Each task writes the files that it finds one after another.  So many records of the same files can be
    sorted and routed by these places, and ``staged_reader`` gets the bytes where they are needed.
    """
    import uuid

    from shardpack.session import ship_package

    ship_package(uris.sparkSession)
    HadoopFS(uris.sparkSession, folder).mkdirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem_for(folder)
        name, at = f"{uuid.uuid4().hex}.bin", 0
        with fs.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                places = []
                for content in batch.column("content"):
                    data = content.as_buffer()
                    out.write(data)
                    places.append({"path": f"{folder}/{name}", "start": at, "length": data.size})
                    at += data.size
                kind = pa.struct([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
                yield pa.RecordBatch.from_arrays([batch.column("uri"), pa.array(places, kind)], names=["uri", "place"])

    found = fetch_from_table(uris.select("uri").distinct(), store, check=False)
    return found.select("uri", "content").mapInArrow(write, "uri string, place struct<path: string, start: long, length: long>").checkpoint(eager=True)


def staged_reader(pairs):
    """(key, file bytes) for each pair of a key and a place that ``stage_files`` returned."""
    import functools

    @functools.lru_cache(maxsize=32)
    def opened(path: str):
        fs, own = filesystem_for(path)
        return fs.open_input_file(own)

    for key, place in pairs:
        yield key, bytearray(opened(place["path"]).read_at(place["length"], place["start"]))


def with_digest(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add n_bytes and content_md5 (lower-case hex) of the payload."""
    c = F.col(content_col)
    return df.withColumn("n_bytes", F.octet_length(c).cast("long")).withColumn("content_md5", F.md5(c))


# ---------------------------------------------------------------------------------------------
# File systems
# ---------------------------------------------------------------------------------------------

#: scheme:/path or scheme://authority/path
_SCHEMED = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*):(?://([^/]*))?(/.*|)\Z", re.DOTALL)


def split_uri(uri: str) -> tuple[str | None, str, str]:
    """(scheme, authority, path): ('file', '', '/a') for 'file:/a' and 'file:///a'; no scheme leaves the whole text as path."""
    found = _SCHEMED.match(uri)
    return (found[1].lower(), found[2] or "", found[3]) if found and (found[3] or found[2]) else (None, "", uri)


def qualified(spark: SparkSession, uri: Column, mount_dir: str | None = None) -> Column:
    """An absolute path without a scheme gets that of the session's default file system, as Hadoop's settings name it."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/")
    if mount_dir or split_uri(default + "/")[0] == "file":
        return uri
    return F.when(uri.startswith("/"), F.concat(F.lit(default), uri)).otherwise(uri)


def _open_fs(uri: str, base_dir: str | None, cache: dict, mount_dir: str | None = None):
    """(file system, path) for a URI, by its scheme; paths are used as they are, never decoded.

    Relative paths resolve against ``base_dir``; absolute local paths are read under
    ``mount_dir`` when the store is mounted somewhere else.  HDFS and ViewFs are opened with
    Hadoop's own client library and settings.
    """
    import pyarrow.fs as pafs

    scheme, authority, path = split_uri(uri)
    if scheme in (None, "file"):
        if not path.startswith("/"):
            if not base_dir:
                raise ValueError(f"relative URI {uri!r} needs a base directory")
            path = base_dir.rstrip("/") + "/" + path
        elif mount_dir:
            path = mount_dir.rstrip("/") + path
        return cache.setdefault("file", pafs.LocalFileSystem()), path
    container, _, account = authority.rpartition("@")
    kinds = {
        "hdfs": (lambda: pafs.HadoopFileSystem(f"hdfs://{authority}" if authority else "default", 0), path),
        "viewfs": (lambda: pafs.HadoopFileSystem(f"viewfs://{authority}", 0), path),
        **dict.fromkeys(("s3", "s3a", "s3n"), (lambda: pafs.S3FileSystem(), authority + path)),
        **dict.fromkeys(("gs", "gcs"), (lambda: pafs.GcsFileSystem(), authority + path)),
        **dict.fromkeys(("abfs", "abfss"), (lambda: pafs.AzureFileSystem(account.partition(".")[0]), container + path)),
    }
    if scheme not in kinds:
        raise ValueError(f"no file system for the scheme of {uri!r}")
    make, place = kinds[scheme]
    if (scheme, authority) not in cache:
        cache[scheme, authority] = make()
    return cache[scheme, authority], place


def filesystem_for(path: str, cache: dict | None = None):
    """(pyarrow file system, path) for a directory or file path given as a URI or plain path."""
    return _open_fs(path, None, {} if cache is None else cache)


def read_file_bytes(uri: str, base_dir: str | None = None, cache: dict | None = None,
                    mount_dir: str | None = None) -> bytes:
    """Every byte of the file a URI names, read without decompression."""
    import pyarrow.fs as pafs

    fs, path = _open_fs(uri, base_dir, {} if cache is None else cache, mount_dir)
    info = fs.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise MissingFilesError(f"listed URI names no file: {uri!r}")
    if info.type == pafs.FileType.Directory:
        raise MissingFilesError(f"listed URI names a directory: {uri!r}")
    with fs.open_input_file(path) as f:
        return f.readall()


def fetch_files(df: DataFrame, uri_col: str = "uri", base_dir: str | None = None,
                batch_bytes: int = DEFAULT_BATCH_BYTES, mount_dir: str | None = None,
                threads: int = 8) -> DataFrame:
    """Add ``content`` read from the file system inside the tasks, keeping row order.

    Each task reads up to ``threads`` files at a time with an order-preserving thread pool,
    so a pack with few shards still keeps many reads in flight on slow storage.  Output
    batches are cut on a byte budget, so a task holds about ``batch_bytes`` of payload plus
    one read window, never a whole input batch.
    """
    from shardpack.session import ship_package

    ship_package(df.sparkSession)
    out_schema = T.StructType([*df.schema.fields, T.StructField("content", T.BinaryType(), False)])
    workers = max(1, int(threads))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        cache: dict = {}
        window = workers * 2
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                uris = batch.column("_open").to_pylist()
                batch = batch.drop_columns(["_open"])
                start, held, contents = 0, 0, []
                for w in range(0, len(uris), window):
                    chunk = uris[w: w + window]
                    datas = list(pool.map(lambda u: read_file_bytes(u, base_dir, cache, mount_dir), chunk))
                    for j, data in enumerate(datas):
                        contents.append(data)
                        held += len(data)
                        i = w + j
                        if held >= batch_bytes:
                            part = batch.slice(start, i + 1 - start)
                            yield part.append_column("content", pa.array(contents, type=pa.binary()))
                            start, held, contents = i + 1, 0, []
                if start < batch.num_rows:
                    part = batch.slice(start, batch.num_rows - start)
                    yield part.append_column("content", pa.array(contents, type=pa.binary()))

    return df.withColumn("_open", qualified(df.sparkSession, F.col(uri_col), mount_dir)).mapInArrow(fetch, out_schema)


def fetch_across_file_systems(df: DataFrame, uri_col: str = "uri", base_dir: str | None = None) -> DataFrame:
    """Add scheme (null if the URI has none), n_bytes and content_md5 of the file that each URI names."""
    scheme = F.regexp_extract(uri_col, "^([A-Za-z][A-Za-z0-9+.-]*):/", 1)
    fetched = with_digest(fetch_files(df, uri_col, base_dir)).drop("content")
    return fetched.withColumn("scheme", F.when(scheme != "", F.lower(scheme))).select(*df.columns, "scheme", "n_bytes", "content_md5")


def file_reader(base_dir: str | None = None, mount_dir: str | None = None, threads: int = 8):
    """A partition function turning (key, uri) pairs into (key, file bytes), in order.

    Files are read ``threads`` at a time by an order-preserving pool; only one read window of
    payload is held at once.
    """
    workers = max(1, int(threads))

    def read(pairs):
        from concurrent.futures import ThreadPoolExecutor
        from itertools import islice

        cache: dict = {}
        it = iter(pairs)
        with ThreadPoolExecutor(max_workers=workers) as pool:
            while True:
                chunk = list(islice(it, workers * 2))
                if not chunk:
                    return
                datas = pool.map(lambda kv: read_file_bytes(kv[1], base_dir, cache, mount_dir), chunk)
                for (key, _), data in zip(chunk, datas):
                    yield key, bytearray(data)

    return read


def check_files_exist(df: DataFrame, uri_col: str = "uri", base_dir: str | None = None,
                      mount_dir: str | None = None, threads: int = 16) -> None:
    """Fail, naming them, if listed URIs name no file or a directory (metadata calls only).

    Every listed URI is checked in place by the executors (no shuffle), before anything is
    written; each task stats its files ``threads`` at a time.
    """
    import pyarrow as pa

    from shardpack.session import ship_package

    ship_package(df.sparkSession)
    workers = max(1, int(threads))

    def stat(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pyarrow.fs as pafs

        cache: dict = {}

        def kind(uri):
            fs, path = _open_fs(uri, base_dir, cache, mount_dir)
            t = fs.get_file_info(path).type
            return None if t == pafs.FileType.File else ("directory" if t == pafs.FileType.Directory else "missing")

        with ThreadPoolExecutor(max_workers=workers) as pool:
            for batch in batches:
                uris = batch.column(uri_col).to_pylist()
                kinds = list(pool.map(kind, uris))
                bad = [(u, k) for u, k in zip(uris, kinds) if k]
                yield pa.RecordBatch.from_pydict({"uri": [u for u, _ in bad], "problem": [k for _, k in bad]},
                                                 schema=pa.schema([("uri", pa.string()), ("problem", pa.string())]))

    bad = df.select(qualified(df.sparkSession, F.col(uri_col), mount_dir).alias(uri_col)).mapInArrow(stat, "uri string, problem string").limit(20).collect()
    if bad:
        names = ", ".join(f"{r['uri']!r} ({r['problem']})" for r in bad)
        raise MissingFilesError(f"listed URIs name no file: {names}")
