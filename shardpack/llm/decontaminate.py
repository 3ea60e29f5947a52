"""Find passages of benchmark items in documents.

Every 13 consecutive words of an item form a window; an item of fewer words is one window.  A
document holds a window only if it holds all of its words, so it is enough to look for one of
them: the rarest, by its count over all documents.  Each place where a document has that word
fixes where the window would start; windows that would begin before the text or end after it are
dropped, and the rest is compared word by word.

Items are taken in blocks of bounded size, each of which goes over all documents once, so the
benchmark may be of any size.  Words are runs of ASCII letters and digits and of characters beyond
ASCII, without regard to ASCII case.  A null or empty text has no words and no hits, and an item
without words never occurs.  Items with equal ids count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents, words

WINDOW = 13
#: Bytes of item text in one block; its windows take about 30 times as much memory.
BLOCK_BYTES = 4 << 20
#: Places compared at once; more of them are compared in turn, so that repeated words need no more memory.
PORTION = 1 << 18
#: A document is contaminated if at least one in this many of its words lies in a window.
CONTAMINATED_SHARE = 20


def _concatenate(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers start, start + 1, ... of every range, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class WindowIndex:
    """Distinct windows of items, found by their rarest word; equal windows are kept once, with the items that hold them."""

    def __init__(self, ids: list[str], texts: pa.Array):
        self.ids = ids
        self.words, bounds = words.hash_words(texts, words.ALPHANUMERIC)
        sizes = np.diff(bounds)
        per_item = np.where(sizes > 0, np.maximum(1, sizes - WINDOW + 1), 0)
        starts = _concatenate(bounds[:-1], per_item)
        items = np.repeat(np.arange(len(ids)), per_item)
        lengths = np.minimum(WINDOW, sizes)[items]
        digests = lengths.astype(np.uint64)
        for i in range(WINDOW):
            inside = np.flatnonzero(i < lengths)
            digests[inside] = words.mix(digests[inside] * np.uint64(0x9E3779B97F4A7C15) + self.words[starts[inside] + i])
        _, first, window = np.unique(digests, return_index=True, return_inverse=True)
        self.starts, self.lengths = starts[first], lengths[first]
        held = np.unique(window * max(1, len(ids)) + items)
        self.holders = held % max(1, len(ids))
        self.holder_bounds = np.searchsorted(held // max(1, len(ids)), np.arange(len(first) + 1))
        self.vocabulary = np.unique(self.words)

    def order_by_rarity(self, counts: np.ndarray) -> None:
        """Key each window by its word with the smallest count; `counts` follow `vocabulary`."""
        rarity = counts[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else np.zeros(0, np.int64)
        self.shift = np.zeros(len(self.starts), np.int64)
        for i in range(1, WINDOW):
            inside = np.flatnonzero(i < self.lengths)
            rarer = rarity[self.starts[inside] + i] < rarity[self.starts[inside] + self.shift[inside]]
            self.shift[inside[rarer]] = i
        keys = self.words[self.starts + self.shift]
        self.by_key = np.argsort(keys, kind="stable")
        self.keys, first = np.unique(keys[self.by_key], return_index=True)
        self.bounds = np.append(first, len(keys))

    def find(self, found: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and number of each window that occurs in texts of the words `found`, text by text.

        At most one window of each length starts at a word, so the result grows with the texts alone.
        """
        if not len(self.keys) or not len(found):
            return (np.zeros(0, np.int64),) * 2
        slot = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        at = np.flatnonzero(self.keys[slot] == found)
        slot = slot[at]
        many = self.bounds[slot + 1] - self.bounds[slot]
        portion = (np.cumsum(many) - many) // PORTION
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1), len(at)]
        parts = [self._confirm(found, bounds, at[a:b], slot[a:b], many[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _confirm(self, found: np.ndarray, bounds: np.ndarray, at: np.ndarray, slot: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compare every window keyed by the words at `at` with the text around them."""
        window, at = self.by_key[_concatenate(self.bounds[slot], many)], np.repeat(at, many)
        start, length = at - self.shift[window], self.lengths[window]
        text = np.searchsorted(bounds, at, "right")
        fits = (start >= bounds[text - 1]) & (start + length <= bounds[text])
        start, length, window = start[fits], length[fits], window[fits]
        for i in range(WINDOW):
            same = i >= length
            same[~same] = found[start[~same] + i] == self.words[self.starts[window[~same]] + i]
            start, length, window = start[same], length[same], window[same]
        return start, window

    def items_with(self, windows: np.ndarray) -> list[str]:
        """Ids of the items that hold any of the windows, sorted as strings."""
        windows = np.unique(windows)
        first = self.holder_bounds[windows]
        return sorted({self.ids[i] for i in np.unique(self.holders[_concatenate(first, self.holder_bounds[windows + 1] - first)])})


def item_block(items: DataFrame, block: int, blocks: int) -> WindowIndex:
    """Windows of one of `blocks` equal parts of the items."""
    rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
    return WindowIndex(rows["id"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()))


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each hash of a sorted vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for part in documents.slices(batch, 0):
                found = words.hash_words(part.column(0).fill_null(""), words.ALPHANUMERIC)[0]
                slot = np.searchsorted(shared.value, found)
                slot[np.append(shared.value, 0)[slot] != found] = len(shared.value)
                counts += np.bincount(slot, minlength=len(counts))
        at = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())], names=["at", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow().to_pylist():
        out[row["at"]] = row["n"]
    return out


def _merged(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that cover the same words as the given ones, without overlaps."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate((start + length)[order])
    first = np.append(True, start[1:] > end[:-1])
    return start[first], end[np.append(np.flatnonzero(first)[1:] - 1, len(end) - 1)]


def find_items(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add n_words, hits and items to each document.

    `hits` are the ranges of words (from 0, end exclusive) in windows, `items` the ids of the
    items with such windows, sorted as strings.
    """
    context = docs.sparkSession.sparkContext
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "hits", "items")]
    filled = items.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    blocks = 1 + (filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found, out = [], docs
    for block in range(blocks):
        index = item_block(filled, block, blocks)
        index.order_by_rarity(count_words(docs, index.vocabulary))
        shared = context.broadcast(index)

        def make(shared=shared):
            def transform(texts: pa.Array) -> list[pa.Array]:
                found, bounds = words.hash_words(texts, words.ALPHANUMERIC)
                start, window = shared.value.find(found, bounds)
                ranges: list[list] = [[] for _ in texts]
                ids: list[list[str]] = [[] for _ in texts]
                text, first = np.unique(np.searchsorted(bounds, start, "right") - 1, return_index=True)
                for i, a, b in zip(text, first, np.append(first, len(start))[1:], strict=True):
                    merged = _merged(start[a:b] - bounds[i], shared.value.lengths[window[a:b]])
                    ranges[i] = [{"start": int(x), "end": int(y)} for x, y in zip(*merged, strict=True)]
                    ids[i] = shared.value.items_with(window[a:b])
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                return [pa.array(np.diff(bounds), pa.int64()), pa.array(ranges, spans), pa.array(ids, pa.list_(pa.string()))]

            return transform

        fields = f"n_words long, __hits_{block} array<struct<start: long, end: long>>, __items_{block} array<string>"
        carried = [*kept, *found] if block == blocks - 1 else [*dict.fromkeys([*kept, "text"]), *found]
        out = documents.annotate(out, make, fields, carried)
        found += [f"__hits_{block}", f"__items_{block}"]
    return out.select(*(F.col(f"`{c}`") for c in kept), "n_words", F.concat(*found[::2]).alias("hits"), F.array_sort(F.array_distinct(F.concat(*found[1::2]))).alias("items"))


def covered(ranges: Column) -> Column:
    """How many words lie in at least one of the ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    add = lambda a, r: F.struct((a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], a["end"]))).alias("n"), F.greatest(a["end"], r["end"]).alias("end"))
    return F.aggregate(F.array_sort(ranges), start, add, lambda a: a["n"])


def judge(found: DataFrame) -> DataFrame:
    """Replace the ranges by n_hit, the number of words in them, and contaminated."""
    return found.withColumn("n_hit", covered(F.col("hits"))).withColumn("contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).drop("hits")


def find_contamination_job(spark, tables_dir: str) -> DataFrame:
    """Report for every document which benchmark items it holds and how much of it they make up."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    judged = judge(find_items(documents.read_documents(spark, tables_dir), items, keep=["doc_id"]))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
