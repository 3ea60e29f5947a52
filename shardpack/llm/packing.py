"""Pack tokenised documents into as few training sequences of a fixed length as best fit allows.

Documents are range-sorted by length, and so are the gaps that started sequences still have.  A sweep
goes from the longest length to the shortest: its documents take the successor gap, the smallest that
holds them; where several want the same gaps, their rank decides who gets which; the gaps shrink, and
the sweep goes on until every document has a place.  Documents of one length are interchangeable, and so
are gaps of one size.  So sweeps move counts, at most one for each length up to the sequence length,
however many documents there are, and every document finds its own place from its rank.

Null and empty texts have only their end mark.  Repeated rows are packed each for itself, equal lengths
in the order of their ids.  An empty table gives no rows.  Other columns of the documents are not read.
"""

from __future__ import annotations

import functools
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents, tokens
from shardpack.operators.ordinal import with_dense_rank
from shardpack.session import checkpoint_dir, ship_package

#: Bytes of text whose words are looked up together, and bytes of words and their ids that a worker remembers.
SLICE_BYTES, REMEMBERED_BYTES = 8 << 20, 64 << 20
SEQUENCE_TOKENS = 4096
END_ID = 1


@functools.lru_cache(maxsize=1)
def _memory(vocabulary: str) -> tokens.WordMemory:
    """The encoder of a worker process, which keeps its words from one task to the next."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokens.WordMemory(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], REMEMBERED_BYTES)


def cut(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Encode each document, end it with `end_id`, and cut it into pieces of at most `longest` tokens.

    Returns doc_id, piece (from 0), start, length, ids_crc32 and, if asked for, token_ids.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"][: 6 if with_ids else 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in documents.slices(batch, 1, SLICE_BYTES)):
            encoded = _memory(shared.value).encode(pc.fill_null(part.column(1), ""))
            ids, ends = encoded.values.to_numpy(), encoded.offsets.to_numpy()
            rows, shown = [], []
            for row, (first, last) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                own = np.append(ids[first:last], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(own), longest)):
                    held = own[start : start + longest]
                    rows.append((row, piece, start, len(held), zlib.crc32(held.tobytes())))
                    if with_ids:
                        shown.append(held.astype(np.int32))
            row, piece, start, length, crc = np.array(rows, np.int64).T
            columns = [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(shown, pa.list_(pa.int32()))] if with_ids else []), names=names)
        pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + (", token_ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(run, fields)


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for `counts[length]` pieces of each length, the longest first.

    Each row (length, rank, n, each, sequence, offset) places the `n` pieces of a length from `rank` on:
    `each` of them go into every sequence from `sequence` on, one after the other from `offset`.
    """
    rows, spaces, gaps, opened = [], [], {}, 0  # gaps[space]: runs (first sequence, how many) with that much space

    def keep(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in gaps:
                insort(spaces, space)
            gaps.setdefault(space, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):
                new = -(-left // (capacity // length))
                keep(capacity, opened, new)
                opened += new
                continue
            space = spaces[at]
            first, n = gaps[space].pop()
            if not gaps[space]:
                del gaps[space], spaces[at]
            each = min(left, space // length)
            filled = min(n, left // each)
            rows.append((length, rank, filled * each, each, first, capacity - space))
            keep(space - each * length, first, filled)
            keep(space, first + filled, n - filled)
            rank, left = rank + filled * each, left - filled * each
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...) of 1 to `capacity` tokens."""
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    ranked = with_dense_rank(pieces.checkpoint(), ["length", "doc_id", "piece"], "__rank")
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens, not {min(counts)} to {max(counts)}")
    before = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))]).tolist()))
    places = [(length, before[length] + rank, before[length] + rank + n, *rest) for length, rank, n, *rest in sweep(counts, capacity)]
    plan = F.broadcast(spark.createDataFrame(places, "__length long, __from long, __to long, __each long, __first long, __at long"))
    own = (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    turn = F.col("__rank") - F.col("__from")
    return ranked.join(plan, own).select(
        *pieces.columns,
        (F.col("__first") + F.floor(turn / F.col("__each"))).cast("long").alias("sequence_id"),
        (F.col("__at") + turn % F.col("__each") * F.col("length")).alias("offset"),
    )


def join_pieces(packed: DataFrame) -> DataFrame:
    """The token_ids of each sequence_id, from packed pieces that carry theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["token_ids"]).alias("token_ids"))


def pack_documents_job(spark, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    return pack(cut(documents.read_documents(spark, tables_dir), tokens.load_vocabulary()))
