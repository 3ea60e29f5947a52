"""Remove passages of 200 bytes or more that occur more than once in a corpus.

Every 200-byte string contains an anchor: the position whose next 64 bytes have the smallest hash in
it.  Equal strings have equal anchors, so comparing what stands around equal anchors finds every
repeat.  An anchor's surroundings are all 200-byte strings that hold it, at most 336 bytes.

First, blocks of documents ask which anchors occur elsewhere, and whether with equal surroundings.
Equal surroundings are repeats as a whole; this settles the inside of all copies.  The others, found
where copies begin, end or were edited, go into an enhanced suffix array: sorted by the text from the
anchor on, with the common prefix of neighbours.  A scan with a stack turns it into the tree of
common-prefix intervals, each a group of all occurrences of one string.  Within a group, occurrences
are ordered by what stands before them, which shows how far each extends to the left together with
another one: the maximal repeats.

An anchor with very many different surroundings, such as a short notice in most documents, would put
too much text into one group.  For these anchors, blocks ask about the hash of each 200-byte string
that holds one, and such hashes spread over all groups.

Texts are compared as UTF-8 bytes and matches never cross documents.  A null or empty text has none.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardpack.llm import blocks, documents, words
from shardpack.session import checkpoint_dir

LENGTH, GRAM = 200, 64
#: Starting points of the anchors that a string of LENGTH bytes can contain.
WINDOW = LENGTH - GRAM + 1
LEFT, RIGHT = WINDOW - 1, LENGTH
#: What is known of an anchor: it is unique; its surroundings occur elsewhere too; they do not, or they do and this block shows them to the others.
UNIQUE, REPEATED, OPEN, SHOWN = 0, 1, 2, 3
#: It has more different surroundings than one block (first number) or all blocks (second) may show, so its strings are looked up one by one.
SPREAD, MOST_IN_BLOCK, MOST_SHOWN = 4, 64, 5000
_PIECE = 1 << 17


def _extreme(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The extreme of each WINDOW neighbouring values."""
    size, out = 1, values
    while 2 * size <= WINDOW:
        out = pick(out[:-size], out[size:])
        size *= 2
    return pick(out[: len(values) - WINDOW + 1], out[WINDOW - size :][: len(values) - WINDOW + 1])


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the anchors of all strings of LENGTH bytes in each text."""
    last = np.repeat(offsets[1:], np.diff(offsets)) - LENGTH  # the last start of such a string in the same text
    found = []
    for start in range(0, max(0, len(data) - LENGTH + 1), _PIECE):
        piece = data[max(0, start - LEFT) : start + _PIECE + LENGTH - 1]
        base = max(0, start - LEFT)
        sums, scale = words.prefix_hashes(piece)
        count = len(piece) - GRAM + 1
        hashes = (words.mix((sums[GRAM:] - sums[:count]) * scale[:count]) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        if count < WINDOW:
            continue
        lowest = _extreme(hashes, np.minimum)
        lowest[np.arange(base, base + len(lowest)) > last[base : base + len(lowest)]] = 0
        padded = np.concatenate([np.zeros(LEFT, np.uint32), lowest, np.zeros(LEFT, np.uint32)])
        found.append(base + np.flatnonzero(_extreme(padded, np.maximum) == hashes))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


class _Anchors:
    """Anchors of a block's documents: keys, surroundings, and the distinct combinations of both."""

    def __init__(self, table: pa.Table):
        self.data, self.offsets = words.text_bytes(table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0))
        self.at = find_anchors(self.data, self.offsets)
        text = np.searchsorted(self.offsets, self.at, "right")
        self.start, self.end = np.maximum(self.offsets[text - 1], self.at - LEFT), np.minimum(self.offsets[text], self.at + RIGHT)
        keys = words.hash_spans(self.data, self.at, self.at + GRAM)
        around = words.mix(words.hash_spans(self.data, self.start, self.end) + (self.at - self.start).astype(np.uint64))
        order = np.lexsort((around, keys))
        keys, around = keys[order], around[order]
        new = np.ones(len(order), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (around[1:] != around[:-1])
        self.keys, self.around, self.example = keys[new], around[new], order[new]
        self.slot = np.empty(len(order), np.int64)
        self.slot[order] = np.cumsum(new) - 1
        self.several = np.bincount(self.slot, minlength=len(self.keys)) > 1
        first = np.flatnonzero(np.append(True, self.keys[1:] != self.keys[:-1])[: len(self.keys)])
        sizes = np.diff(np.append(first, len(self.keys)))
        self.asked, self.many = np.arange(len(self.keys)) - np.repeat(first, sizes) < MOST_IN_BLOCK, np.repeat(sizes > MOST_IN_BLOCK, sizes)

    def known(self, answers: list[dict]) -> np.ndarray:
        """What is known of each combination; those not asked about belong to anchors that are spread."""
        known = np.full(len(self.keys), SPREAD, np.uint8)
        known[self.asked] = _in_order(answers, "known", np.uint8)
        return known

    def strings(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string of LENGTH bytes that holds an anchor that is spread."""
        chosen = (known == SPREAD)[self.slot]
        size = len(self.data) + 1
        depth = np.bincount(self.start[chosen], minlength=size) - np.bincount(self.end[chosen] - LENGTH + 1, minlength=size)
        at = np.flatnonzero(np.cumsum(depth) > 0)
        return at, words.hash_spans(self.data, at, at + LENGTH) if len(at) else np.zeros(0, np.uint64)


def _ask(packed: DataFrame, bits: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = _Anchors(blocks.unpack(data))
                keys, around, several, many = (x[found.asked] for x in (found.keys, found.around, found.several, found.many))
                rows = [(bucket, block, blocks.write_sorted(keys[own]), around[own].tobytes(), several[own].tobytes(), many[own].tobytes()) for bucket, own in blocks.by_bucket(keys, bits)]
                yield pa.RecordBatch.from_pylist([dict(zip(_ASKED.names, row, strict=True)) for row in rows], _ASKED)

    return packed.select("block", "packed").mapInArrow(run, "bucket int, block long, keys binary, around binary, several binary, many binary")


_ASKED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("around", pa.binary()), ("several", pa.binary()), ("many", pa.binary())])
_ANSWERED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("known", pa.binary())])


def _answer(asked: pa.Table) -> pa.Table:
    """What is known of each anchor that a block asked about."""
    rows = asked.to_pylist()
    parts = [blocks.read_sorted(r["keys"]) for r in rows]
    keys, around = np.concatenate(parts), np.concatenate([np.frombuffer(r["around"], np.uint64) for r in rows])
    several, many = (np.concatenate([np.frombuffer(r[name], bool) for r in rows]) for name in ("several", "many"))
    order = np.lexsort((around, keys))
    new_key = np.append(True, keys[order][1:] != keys[order][:-1])
    new = new_key | np.append(True, around[order][1:] != around[order][:-1])
    group, key = np.cumsum(new) - 1, np.cumsum(new_key) - 1
    repeated = (np.bincount(group) + np.bincount(group, several[order]) > 1)[group]
    different = np.bincount(key, new)
    mixed, spread = (different > 1)[key], ((different > MOST_SHOWN) | (np.bincount(key, many[order]) > 0))[key]
    known = np.empty(len(order), np.uint8)
    known[order] = np.where(spread, SPREAD, np.where(repeated, np.where(mixed & new, SHOWN, REPEATED), np.where(mixed, OPEN, UNIQUE)))
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.Table.from_pylist([{"bucket": r["bucket"], "block": r["block"], "known": k.tobytes()} for r, k in zip(rows, np.split(known, cuts), strict=True)], _ANSWERED)


def _in_order(answers: list[dict], name: str, dtype: type) -> np.ndarray:
    """The answers of one kind from all buckets, in the order of the hashes asked about."""
    return np.concatenate([np.frombuffer(data, dtype) for _, data in sorted((r["bucket"], r[name]) for r in answers if r[name] is not None)] or [np.zeros(0, dtype)])


def _common(one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each two rows, at most `most`."""
    differ = one != two
    return np.minimum(np.where(differ.any(1), differ.argmax(1), one.shape[1]), most)


def intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Common-prefix intervals (length, first, last) of a suffix array.

    `common[i]` is the length of the common prefix of suffixes i - 1 and i.  Every interval is a
    maximal run of suffixes that share at least `length` bytes, for each length that occurs.
    """
    found, stack = [], []
    for i, length in enumerate([*common.tolist()[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > length:
            longer, first = stack.pop()
            found.append((longer, first, i - 1))
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return found


def extend(keys: np.ndarray, before: np.ndarray, after: np.ndarray, n_before: np.ndarray, n_after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each occurrence of a key repeats to the left and right of its anchor, in strings of LENGTH bytes or more.

    `before` holds the bytes before each anchor, nearest first, `after` those from the anchor on.
    """
    left, right = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    if len(keys) < 2:
        return left, right
    order = np.lexsort((np.ascontiguousarray(after).view(f"S{RIGHT}").ravel(), keys))
    common = np.zeros(len(keys), np.int64)
    common[1:] = _common(after[order[1:]], after[order[:-1]], np.minimum(n_after[order[1:]], n_after[order[:-1]])) * (keys[order[1:]] == keys[order[:-1]])
    rank = np.empty(len(keys), np.int64)
    rank[np.argsort(np.ascontiguousarray(before).view(f"S{LEFT}").ravel(), kind="stable")] = np.arange(len(keys))
    groups, waiting = intervals(common, GRAM), 0
    for i, (_, first, last) in enumerate(groups):
        waiting += last - first + 1
        if waiting < 50_000 and i + 1 < len(groups):
            continue
        done = groups[: i + 1]
        groups[: i + 1] = [(0, 0, -1)] * (i + 1)
        done, waiting = np.array([g for g in done if g[2] >= g[1]]), 0
        sizes = done[:, 2] - done[:, 1] + 1
        group = np.repeat(np.arange(len(done)), sizes)
        member = order[np.arange(len(group)) + np.repeat(done[:, 1] - np.cumsum(sizes) + sizes, sizes)]
        by_left = np.lexsort((rank[member], group))
        group, member = group[by_left], member[by_left]
        a, b = member[:-1], member[1:]
        shared = np.where(group[1:] == group[:-1], _common(before[a], before[b], np.minimum(n_before[a], n_before[b])), -1)
        best = np.maximum(np.append(shared, -1), np.append(-1, shared))
        length = done[group, 0]
        enough = (best >= 0) & (best + length >= LENGTH)
        np.maximum.at(left, member[enough], best[enough])
        np.maximum.at(right, member[enough], length[enough])
    return left, right


def _show(table: pa.Table, answers: list[dict], bits: int, block: int) -> list[dict]:
    """The surroundings of a block's anchors that are to be compared, and the strings to be counted, for each bucket."""
    found = _Anchors(table)
    known = found.known(answers)
    chosen = np.flatnonzero((known == OPEN) | (known == SHOWN))
    padded = np.concatenate([np.zeros(LEFT, np.uint8), found.data + np.uint8(1), np.zeros(RIGHT, np.uint8)])  # no byte of UTF-8 is 255
    out = []
    for bucket, own in blocks.by_bucket(found.keys[chosen], bits):
        slots = chosen[own]
        anchor = found.example[slots]
        at, start, end = found.at[anchor], found.start[anchor], found.end[anchor]
        position = at[:, None] + np.arange(-LEFT, RIGHT)
        around = np.where((position >= start[:, None]) & (position < end[:, None]), padded[position + LEFT], 0).astype(np.uint8)
        out.append({"bucket": bucket, "block": block, "slots": slots.tobytes(), "keys": found.keys[slots].tobytes(), "around": around.tobytes()})
    strings, counts = np.unique(found.strings(known)[1], return_counts=True)
    out += [{"bucket": bucket, "block": block, "strings": blocks.write_sorted(strings[own]), "several": (counts[own] > 1).tobytes()} for bucket, own in blocks.by_bucket(strings, bits)]
    return out


_SHOWN = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("slots", pa.binary()), ("keys", pa.binary()), ("around", pa.binary()), ("strings", pa.binary()), ("several", pa.binary())])
_EXTENDED = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("slots", pa.binary()), ("left", pa.binary()), ("right", pa.binary()), ("repeated", pa.binary())])


def _count(rows: list[dict]) -> list[dict]:
    """Whether each string that a block asked about occurs more than once."""
    parts = [blocks.read_sorted(r["strings"]) for r in rows]
    _, place, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    several = np.concatenate([np.frombuffer(r["several"], bool) for r in rows])
    repeated = several | (counts > 1)[place]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return [{"bucket": r["bucket"], "block": r["block"], "repeated": x.tobytes()} for r, x in zip(rows, np.split(repeated, cuts), strict=True)]


def _extend(rows: list[dict]) -> list[dict]:
    """How far the surroundings shown by each block repeat."""
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
    around = np.frombuffer(b"".join(r["around"] for r in rows), np.uint8).reshape(-1, LEFT + RIGHT)
    before, after = np.ascontiguousarray(around[:, :LEFT][:, ::-1]), np.ascontiguousarray(around[:, LEFT:])
    left, right = extend(keys, before, after, (before > 0).sum(1), (after > 0).sum(1))
    cuts = np.cumsum([len(r["keys"]) // 8 for r in rows])[:-1]
    return [{"bucket": r["bucket"], "block": r["block"], "slots": r["slots"], "left": a.tobytes(), "right": b.tobytes()} for r, a, b in zip(rows, np.split(left, cuts), np.split(right, cuts), strict=True)]


def _compare(shown: pa.Table) -> pa.Table:
    rows = shown.to_pylist()
    around, strings = [r for r in rows if r["strings"] is None], [r for r in rows if r["strings"] is not None]
    return pa.Table.from_pylist((_extend(around) if around else []) + (_count(strings) if strings else []), _EXTENDED)


def _remove(table: pa.Table, answers: list[dict]) -> pa.Table:
    """Mark repeated bytes, and return what is left of each document."""
    found = _Anchors(table)
    known = found.known(answers)
    whole = ((known == REPEATED) | (known == SHOWN))[found.slot]
    left, right = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    for row in answers:
        if row["slots"] is not None:
            slots = np.frombuffer(row["slots"], np.int64)
            left[slots], right[slots] = np.frombuffer(row["left"], np.int64), np.frombuffer(row["right"], np.int64)
    start = np.where(whole, found.start, found.at - left[found.slot])
    end = np.where(whole, found.end, found.at + right[found.slot])
    at, strings = found.strings(known)
    if len(at):
        at = at[_in_order(answers, "repeated", bool)[np.unique(strings, return_inverse=True)[1]]]
        start, end = np.concatenate([start, at]), np.concatenate([end, at + LENGTH])
    depth = np.bincount(start, minlength=len(found.data) + 1) - np.bincount(end, minlength=len(found.data) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    first = found.offsets[:-1][np.diff(found.offsets) > 0]
    begins[first] = removed[first]
    kept, ends = found.data[~removed].tobytes(), np.concatenate([[0], np.cumsum(words.count_in(~removed, found.offsets))])
    return pa.table({
        "doc_id": table["doc_id"].cast(pa.int64()), "n_bytes": np.diff(found.offsets), "n_removed": words.count_in(removed, found.offsets),
        "n_spans": words.count_in(begins, found.offsets), "kept": pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary()),
    })


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept, the bytes that are left."""
    checkpoint_dir(docs.sparkSession)
    packed = blocks.pack(docs).checkpoint()
    bits = blocks.bucket_bits(packed)
    known = _ask(packed, bits).groupBy("bucket").applyInArrow(_answer, "bucket int, block long, known binary").checkpoint()

    def show(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([row for r in left.to_pylist() for row in _show(blocks.unpack(r["packed"]), right.to_pylist(), bits, r["block"])], _SHOWN)

    shown = packed.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(show, "bucket int, block long, slots binary, keys binary, around binary, strings binary, several binary")
    extended = shown.groupBy("bucket").applyInArrow(_compare, "bucket int, block long, slots binary, left binary, right binary, repeated binary")
    answers = known.unionByName(extended, allowMissingColumns=True)
    return blocks.with_answers(packed, answers, _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats_job(spark, tables_dir: str) -> DataFrame:
    """Remove repeated passages from every document and return a digest of the rest."""
    return remove_repeats(documents.read_documents(spark, tables_dir)).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
