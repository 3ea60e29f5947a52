"""Hadoop SequenceFiles of (Text key, BytesWritable value): the packed shard format.

Writing goes through Hadoop's own ``SequenceFileOutputFormat`` wrapped in ``LazyOutputFormat``
(so a shard with no records leaves no file), uncompressed, from an RDD whose partition i is
shard i.  Hadoop names the files ``part-r-<i 5 digits>``; they are renamed to the packer's
``n<i>-r-<i 5 digits>`` and only then is ``_SUCCESS`` written, so a run with ``_SUCCESS`` always
has its final file names.

Reading uses Hadoop's ``SequenceFileInputFormat`` with splitting disabled, one task per
shard file, so every record's place in its file is known.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardpack.functions.keys import clamp_shards, shard_file_name_py, shard_of_file_name
from shardpack.functions.runs import SUCCESS_NAME
from shardpack.operators.shards import route_to_shards, sort_within_shards
from shardpack.sources.hadoop_fs import HadoopFS, for_each

TEXT = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
LAZY_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.LazyOutputFormat"
SEQ_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
SEQ_INPUT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
#: Hadoop's codecs by their usual names.
CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
    "zstd": "org.apache.hadoop.io.compress.ZStandardCodec",
}
_PART_FILE = re.compile(r"^part-r-([0-9]{5,})$")

RECORD_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("pos_in_file", T.LongType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("content", T.BinaryType(), False),
])


def _hadoop_conf(conf: dict | None) -> dict:
    return {
        "mapreduce.output.lazyoutputformat.outputformat": SEQ_OUTPUT,
        "mapreduce.output.fileoutputformat.compress": "false",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        **(conf or {}),
    }


def compression_settings(kind: str, codec: str = "deflate") -> dict[str, str]:
    """Output settings that compress nothing ('none'), each value ('record') or many records together ('block')."""
    if kind not in ("none", "record", "block"):
        raise ValueError(f"compression must be none, record or block, not {kind!r}")
    prefix = "mapreduce.output.fileoutputformat.compress"
    return {prefix: "false"} if kind == "none" else {prefix: "true", f"{prefix}.type": kind.upper(), f"{prefix}.codec": CODECS.get(codec, codec)}


def read_compression(fs: HadoopFS, path: str) -> tuple[str, str | None]:
    """How a SequenceFile is compressed, and the class of its codec, as its header says."""
    data = fs.read_start(path, 1024)
    if data[:3] != b"SEQ":
        raise ValueError(f"not a SequenceFile: {path}")
    at = 4
    for _ in range(2):  # names of the key's and the value's class, each after its length
        at += 1 + data[at]
    compressed, blocks = data[at], data[at + 1]
    if not compressed:
        return "none", None
    return "block" if blocks else "record", data[at + 3 : at + 3 + data[at + 2]].decode()


def _save_partitions(df: DataFrame, path: str, n_parts: int, part_col: str, key_col: str, value_col: str,
                     tie_cols: list[str] | None, conf: dict | None, value_of=None) -> dict[int, str]:
    """Write partition i (rows whose ``part_col`` is i) as ``part-r-<i>`` under ``path``.

    With ``value_of`` (a function from an iterator of (key, value column) pairs to an iterator
    of (key, bytes)), values are produced inside the writing task, for example by reading the
    file a URI names, so the bytes cross from Python to the writer only once.
    Returns {partition index: file path} for the non-empty partitions.
    """
    spark = df.sparkSession
    routed = route_to_shards(df.select(part_col, key_col, value_col, *(tie_cols or [])), n_parts, part_col)
    ordered = sort_within_shards(routed, key_col, tie_cols)
    pairs = ordered.select(key_col, value_col).rdd.map(lambda row: (row[0], row[1]))
    if value_of is not None:
        pairs = pairs.mapPartitions(value_of, preservesPartitioning=True)
    pairs.saveAsNewAPIHadoopFile(path, LAZY_OUTPUT, TEXT, BYTES_WRITABLE, conf=_hadoop_conf(conf))
    saved = {}
    for entry in HadoopFS(spark, path).list(path):
        m = _PART_FILE.match(entry.name)
        if m:
            saved[int(m.group(1))] = f"{path.rstrip('/')}/{entry.name}"
    return saved


def write_sequence_files(df: DataFrame, path: str, num_shards: int, key_col: str = "key",
                         value_col: str = "content", shard_col: str = "shard",
                         tie_cols: list[str] | None = None, conf: dict | None = None, value_of=None) -> list[str]:
    """Write one SequenceFile per non-empty shard under ``path``; return the file names.

    Rows are routed so that partition i is shard i, sorted by key (then ``tie_cols``) inside the
    partition, and written in that order.  ``path`` must not exist.  Extra Hadoop settings in
    ``conf`` are passed to the output format.
    """
    n = clamp_shards(num_shards)
    fs = HadoopFS(df.sparkSession, path)
    saved = _save_partitions(df, path, n, shard_col, key_col, value_col, tie_cols, conf, value_of)
    written = []
    for shard in sorted(saved):
        target = shard_file_name_py(shard)
        fs.rename(saved[shard], f"{path.rstrip('/')}/{target}")
        written.append(target)
    fs.write_bytes(f"{path.rstrip('/')}/{SUCCESS_NAME}", b"")
    return written


def write_many_runs(df: DataFrame, runs: list[tuple[str, int]], staging_dir: str, run_col: str = "run_idx",
                    key_col: str = "key", value_col: str = "content", shard_col: str = "shard",
                    tie_cols: list[str] | None = None, conf: dict | None = None, value_of=None) -> dict[str, list[str]]:
    """Write several runs in one Spark job.

    ``runs[k]`` is (run path, N) for the rows whose ``run_col`` is k.  Every (run, shard) pair
    gets its own partition, all written by one job into ``staging_dir`` (which must be on the
    same file system as the runs and must not exist); the files are then moved into their
    run directories as ``n<i>-r-<iiiii>``, each run gets ``_SUCCESS``, and the staging directory,
    made here, is removed.  ``value_of`` may produce the values inside the writing tasks.  Returns
    {run path: shard file names}.
    """
    spark = df.sparkSession
    sizes = [clamp_shards(n) for _, n in runs]
    offsets = [0]
    for n in sizes:
        offsets.append(offsets[-1] + n)
    fs = HadoopFS(spark, staging_dir)
    for (path, _), exists in zip(runs, for_each(lambda run: fs.exists(run[0]), runs)):
        if exists:
            raise FileExistsError(f"run directory already exists: {path}")
    if offsets[-1] > 0 and runs:
        starts = spark.createDataFrame(list(enumerate(offsets[:-1])), f"`{run_col}` int, _start int")  # a row per run
        parted = df.join(F.broadcast(starts), run_col).withColumn("_part", (F.col("_start") + F.col(shard_col)).cast("int"))
        saved = _save_partitions(parted, staging_dir, offsets[-1], "_part", key_col, value_col, tie_cols, conf, value_of)
    else:
        saved = {}

    def finish(k: int) -> list[str]:
        path = runs[k][0]
        fs.mkdirs(path)
        names = []
        for shard in range(sizes[k]):
            src = saved.get(offsets[k] + shard)
            if src is not None:
                names.append(shard_file_name_py(shard))
                fs.rename(src, f"{path.rstrip('/')}/{names[-1]}")
        fs.write_bytes(f"{path.rstrip('/')}/{SUCCESS_NAME}", b"")
        return names

    result = {path: names for (path, _), names in zip(runs, for_each(finish, range(len(runs))))}
    if fs.exists(staging_dir):
        fs.delete(staging_dir, recursive=True)
    return result


def shard_files(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(file name, full path) of the shard files n<i>-r-<iiiii> directly under ``path``."""
    fs = HadoopFS(spark, path)
    files = [(e.name, e.path) for e in fs.list(path) if not e.is_dir and shard_of_file_name(e.name) is not None]
    return sorted(files, key=lambda f: shard_of_file_name(f[0]))


def _escape_input_path(path: str) -> str:
    """Escape glob characters and commas so Hadoop reads the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def _read_files(spark: SparkSession, files: list[tuple[str, str, str]]):
    """RDD of (label, file name, position, key, value bytes) for (label, name, path) files.

    All files go through one Hadoop input with splitting disabled, so partition i is file i
    and positions count records from the start of the file.
    """
    sc = spark.sparkContext
    conf = {
        "mapreduce.input.fileinputformat.split.minsize": str(2**62),
        "mapreduce.input.fileinputformat.list-status.num-threads": "1",  # lists the files in the given order
    }
    labels = [(label, name) for label, name, _ in files]
    rdd = sc.newAPIHadoopFile(
        ",".join(_escape_input_path(p) for _, _, p in files), SEQ_INPUT, TEXT, BYTES_WRITABLE, conf=conf
    )
    if rdd.getNumPartitions() == len(files):
        def tag(index, records):
            label, name = labels[index]
            for pos, (key, value) in enumerate(records):
                yield (label, name, pos, key, bytes(value))

        return rdd.mapPartitionsWithIndex(tag)
    parts = []
    for label, name, p in files:
        one = sc.newAPIHadoopFile(_escape_input_path(p), SEQ_INPUT, TEXT, BYTES_WRITABLE, conf=conf)
        parts.append(one.zipWithIndex().map(
            lambda kv_i, lb=label, n=name: (lb, n, kv_i[1], kv_i[0][0], bytes(kv_i[0][1]))))
    return sc.union(parts)


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """file_name, pos_in_file, key, content for every record of the shard files under ``path``.

    Other files (``_SUCCESS``, pointers, indexes) are ignored.  Each shard file is one input
    split, so positions are exact; records stream through the task one at a time.
    """
    return read_runs(spark, {"": path}).drop("run")


def read_runs(spark: SparkSession, runs: dict[str, str]) -> DataFrame:
    """run, file_name, pos_in_file, key, content for several runs given as {label: run path}."""
    found = for_each(lambda path: shard_files(spark, path), runs.values())
    files = [(label, name, p) for label, named in zip(runs, found) for name, p in named]
    schema = T.StructType([T.StructField("run", T.StringType(), False), *RECORD_SCHEMA.fields])
    if not files:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(_read_files(spark, files), schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read-back records with n_bytes and content_md5 instead of the payload itself."""
    return read_sequence_files(spark, path).select(
        "file_name", "pos_in_file", "key",
        F.octet_length("content").cast("long").alias("n_bytes"), F.md5("content").alias("content_md5"),
    )
