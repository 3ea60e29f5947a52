"""Apply Arrow functions to whole document texts, a bounded slice of rows at a time."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardpack.llm import words
from shardpack.session import ship_package

#: Bytes of text handed to a transform at once; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

Transform = Callable[[pa.Array], list[pa.Array]]


def read_documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(doc_id: Column, parts: int) -> Column:
    """Which of `parts` equal folds a document belongs to; a null id belongs to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most `limit` bytes together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate(docs: DataFrame, make: Callable[[], Transform], fields: str, keep: list[str] | None = None, text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from each whole text.

    `make` runs once per task and returns a function from an array of texts (null texts come
    as empty ones) to one array per column of `fields`, a DDL string.  All columns of `docs`
    stay unless `keep` names some; a column of `docs` with the name of an added one is replaced.
    """
    ship_package(docs.sparkSession)
    added = T.StructType.fromDDL(fields)
    taken = {name.lower() for name in added.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    at = kept.index(text) if text in kept else len(kept)
    source = docs.select(*(F.col(f"`{c}`") for c in kept), *([] if text in kept else [F.col(f"`{text}`").alias("__text")]))
    schema = T.StructType([docs.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = make()
        for batch in batches:
            for part in slices(batch, at, slice_bytes):
                new = transform(pc.fill_null(part.column(at), ""))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(kept))] + new, names=schema.names)
        pa.default_memory_pool().release_unused()  # the worker may next run a task that needs it otherwise

    return source.mapInArrow(run, schema)


def labelled_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About `at_most` rows spread evenly by a hash of their key, and never over twice as many."""
    share = min(1.0, at_most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000 + 1)).limit(2 * at_most)


def passage(text: Column, key: Column, at_most: int) -> Column:
    """The whole text, or `at_most` characters of a longer one from a place that a hash of `key` picks."""
    start = F.pmod(F.xxhash64(F.lit(11), key), F.greatest(F.lit(0), F.length(text) - at_most) + 1)
    return F.substring(text, (start + 1).cast("int"), F.lit(at_most))


def sample_places(docs: DataFrame, kinds_at: Callable[[str], list[int]], show: Callable[[str, list[int]], list[bytes]], at_most: dict[int, int]) -> tuple[list[tuple[int, bytes]], dict[int, int]]:
    """About `at_most[kind]` places of each kind, spread evenly over all texts, and how many there are of each kind.

    `kinds_at` returns the kind of every place in a text, and `show` what to keep of the chosen ones.
    A kind is never missing because others are more frequent.
    """

    def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
        for batch in batches:
            for part in slices(batch, 1):
                yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for _, text in texts_of(batches):
            found.update(kinds_at(text))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], names=["kind", "n"])

    source = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    counts = {r["kind"]: r["n"] for r in source.mapInArrow(count, "kind int, n long").groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    shares = np.array([min(1.0, at_most[kind] / counts.get(kind, 1)) for kind in range(len(at_most))])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text in texts_of(batches):
            if kinds := kinds_at(text):
                seed = np.uint64(zlib.crc32(text.encode("utf-8", "replace"), zlib.crc32(str(doc_id).encode())) << 32)
                places = words.mix(words.mix(np.arange(len(kinds), dtype=np.uint64) + seed))
                if len(chosen := np.flatnonzero(places / 2.0**64 <= shares[kinds])):
                    shown = show(text, chosen.tolist())
                    yield pa.RecordBatch.from_arrays([pa.array(places[chosen].view(np.int64)), pa.array([kinds[i] for i in chosen], pa.int32()), pa.array(shown, pa.binary())], names=["place", "kind", "shown"])

    # A row delivered many times counts once, so that it cannot fill the sample.
    rows = source.mapInArrow(choose, "place long, kind int, shown binary").distinct().collect()
    return [(r["kind"], bytes(r["shown"])) for r in sorted(rows, key=lambda r: r["place"])], counts
