"""Spans of characters found in texts: their Arrow form, and digests of them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A kind, the first character, and the one after the last, in code points.
Span = tuple[str, int, int]
SPAN_LIST = "array<struct<kind: string, start: long, end: long>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def to_arrow(found: list[list[Span]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], _ARROW)


def in_order(found: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by the order of their kinds."""
    return sorted(found, key=lambda span: (span[1], kinds.index(span[0])))


def apart(span: Span, others: list[Span]) -> bool:
    return all(span[2] <= start or span[1] >= end for _, start, end in others)


def joined(found: str) -> Column:
    """All spans of a column as kind:start:end, with commas between them."""
    return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count_kind(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
