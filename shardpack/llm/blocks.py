"""Look up facts about hashed items of all documents without sending a row for each of them.

Documents are packed into blocks of a few megabytes.  A block asks about its distinct items: it sends
sorted arrays of hashes, one for each bucket of the hash range.  A bucket sees each item at most once
per block, however frequent it is, and sends back one answer per hash asked.  The arrays are laid out
so that the shuffle compresses them well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents

#: Bytes of text in one block; one longer text forms a block of its own.
BLOCK_BYTES = 6 << 20


def pack(docs: DataFrame, role: str = "0") -> DataFrame:
    """Blocks (block, role, packed) of the columns doc_id and text; documents of different roles never share one."""
    source = docs.select(F.expr(role).cast("int").alias("role"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, {}

        def flush(role: int) -> pa.RecordBatch:
            nonlocal number
            number += 1
            parts, _ = waiting.pop(role)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([role], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "role", "packed"])

        for batch in batches:
            roles = batch.column(0).to_numpy()
            for role in map(int, np.unique(roles)):
                for part in documents.slices(batch.filter(pa.array(roles == role)).select([1, 2]), 1, BLOCK_BYTES):
                    parts, size = waiting.get(role, ([], 0))
                    if parts and size + part.nbytes > BLOCK_BYTES:
                        yield flush(role)
                        parts, size = [], 0
                    waiting[role] = ([*parts, part], size + part.nbytes)
        for role in list(waiting):
            yield flush(role)

    return source.mapInArrow(run, "block long, role int, packed binary")


def unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def write_numbers(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes, and so on."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def read_numbers(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def write_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as the steps between them."""
    return write_numbers(np.diff(values, prepend=np.uint64(0)))


def read_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(read_numbers(data, np.uint64), dtype=np.uint64)


def bucket_bits(blocks: DataFrame) -> int:
    """Buckets, as a power of two, so that each answers about as many items as two blocks hold."""
    return max(3, int(blocks.count() / 2).bit_length())


def by_bucket(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that sorted hashes fall into, and which of them."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else np.zeros(0, np.int64)
    for start, end in zip(first, np.append(first[1:], len(buckets))[: len(first)], strict=True):
        yield int(buckets[start]), slice(int(start), int(end))


def with_answers(blocks: DataFrame, answers: DataFrame, use: Callable[[pa.Table, list[dict]], pa.Table], schema: str) -> DataFrame:
    """Call `use` with the unpacked documents of each block and the rows of `answers` for it."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.concat_tables(use(unpack(packed), right.to_pylist()) for packed in left["packed"].to_pylist()) if len(left) else empty

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    empty = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
