"""Find personal data in whole texts: email and IP addresses, card and phone numbers.

Exact patterns find the usual forms.  A character-level tagger, trained on a bounded sample of
such spans from all texts, adds spans that look alike but miss a pattern, for instance a phone number that
runs into other digits; a card number must pass its checksum in any case.  It reads overlapping windows around every digit and at sign, without which none
of these kinds can be written; each character takes its tag from the window that holds it nearest to
the middle, and the tags of a text are then joined to spans across windows.

A null or empty text has no spans.  Runs of any length are read in linear time.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents
from shardpack.llm.spans import SPAN_LIST, Span, apart, count_kind, in_order, joined, to_arrow
from shardpack.llm.tagger import CODES, Tagger

KINDS = ("email", "ip", "card", "phone")
#: Training reads about this many windows without a span, and with one of each kind.
TRAINING_WINDOWS = {0: 560} | dict.fromkeys(range(1, 1 + len(KINDS)), 80)
#: Characters that a window decides on, and those it reads before and after them.
CORE, MARGIN = 32, 16

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile("[0-9@]")
_DIGITS = re.compile("[0-9]")
#: What a span added by the tagger must hold at least: digits, and for an email address an at sign.
_LEAST_DIGITS = {"email": 0, "ip": 4, "card": 13, "phone": 8}


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append(("email", start, domain.end()))
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)
    return found


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """All spans that match the exact patterns."""
    found = _emails(text) if "@" in text else []
    if not _DIGITS.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 38 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_DIGITS.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return in_order(found, KINDS)


def cores(text: str) -> list[int]:
    """Numbers of the stretches of CORE characters that hold a digit or at sign or lie next to one."""
    marked = {m.start() // CORE for m in _SIGN.finditer(text)}
    return sorted({n for core in marked for n in (core - 1, core, core + 1) if 0 <= n <= (len(text) - 1) // CORE})


def read_windows(text: str, numbers: list[int]) -> np.ndarray:
    """Character codes of the window around each core; zero beyond the text."""
    windows = [text[max(0, n * CORE - MARGIN) : (n + 1) * CORE + MARGIN] for n in numbers]
    windows = [("\0" * MARGIN + w if n == 0 else w).ljust(CORE + 2 * MARGIN, "\0") for n, w in zip(numbers, windows, strict=True)]
    return np.minimum(np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), np.uint32), CODES - 1).reshape(len(numbers), -1).astype(np.int64)


def _kinds_at(text: str) -> list[int]:
    """For each core, 0 or the number of the kind of span in it."""
    held = {n: 1 + KINDS.index(kind) for kind, start, end in find_patterns(text) for n in range(start // CORE, (end - 1) // CORE + 1)}
    return [held.get(n, 0) for n in cores(text)]


def _show(text: str, chosen: list[int]) -> list[bytes]:
    """The character codes of the windows around the chosen cores, each followed by their tags."""
    every = cores(text)
    numbers = [every[i] for i in chosen]
    marks = np.zeros(len(text) + 2 * (CORE + MARGIN), np.int64)
    for kind, start, end in find_patterns(text):
        marks[MARGIN + start : MARGIN + end] = 1 + KINDS.index(kind)
    return [np.concatenate([codes, marks[n * CORE : (n + 1) * CORE + 2 * MARGIN]]).astype(np.uint8).tobytes() for n, codes in zip(numbers, read_windows(text, numbers), strict=True)]


def fit(docs: DataFrame) -> Tagger | None:
    """Train a tagger on bounded samples of the windows with each kind of pattern span, and of those without one."""
    found, counts = documents.sample_places(docs.where(F.col("text").rlike("[0-9@]")), _kinds_at, _show, TRAINING_WINDOWS)
    if not any(counts):
        return None
    codes, tags = np.split(np.frombuffer(b"".join(shown for _, shown in found), np.uint8).reshape(len(found), -1).astype(np.int64), 2, axis=1)
    return Tagger(1 + len(KINDS)).fit(codes, tags)


def _runs(numbers: list[int], tags: np.ndarray) -> list[Span]:
    """Spans of equal tags over neighbouring cores."""
    found: list[Span] = []
    at = (np.array(numbers)[:, None] * CORE + np.arange(CORE)).ravel()
    flat = tags.ravel()
    cut = np.flatnonzero(np.append(True, (flat[1:] != flat[:-1]) | (np.diff(at) != 1)))
    for first, last in zip(cut, np.append(cut[1:], len(flat)), strict=True):
        if flat[first]:
            found.append((KINDS[flat[first] - 1], int(at[first]), int(at[last - 1]) + 1))
    return found


def _plausible(text: str, span: Span) -> bool:
    kind, start, end = span
    part = text[start:end]
    digits = "".join(_DIGITS.findall(part))
    return len(digits) >= _LEAST_DIGITS[kind] and (kind != "email" or "@" in part.strip("@")) and (kind != "card" or _luhn(digits))


def finder(tagger: Tagger | None):
    """A transform from texts to the spans of the exact patterns, and to those with the tagger's too."""

    def transform(texts: pa.Array) -> list[pa.Array]:
        plain = texts.to_pylist()
        exact = [find_patterns(t) for t in plain]
        every, waiting = [list(spans) for spans in exact], []

        def decide() -> None:
            tags = tagger.tag(np.concatenate([read_windows(plain[i], n) for i, n in waiting]))[:, MARGIN:-MARGIN]
            for (i, numbers), own in zip(waiting, np.split(tags, np.cumsum([len(n) for _, n in waiting])[:-1]), strict=True):
                every[i] = in_order(exact[i] + [s for s in _runs(numbers, own) if _plausible(plain[i], s) and apart(s, exact[i])], KINDS)
            waiting.clear()

        if tagger:
            for i, text in enumerate(plain):
                if numbers := cores(text):
                    waiting.append((i, numbers))
                    if sum(len(n) for _, n in waiting) > 2000:
                        decide()
            if waiting:
                decide()
        return [to_arrow(exact), to_arrow(every)]

    return transform


def find(docs: DataFrame, tagger: Tagger | None, keep: list[str] | None = None) -> DataFrame:
    """Add pattern_spans, those of the exact patterns, and all_spans, with those of the tagger too."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    return documents.annotate(docs, lambda: finder(shared.value), f"pattern_spans {SPAN_LIST}, all_spans {SPAN_LIST}", keep)


def redact(text: str, found: list) -> str:
    """The text with the name of its kind in place of each span."""
    out, end = [], 0
    for span in sorted(found, key=lambda s: s["start"]):
        if span["start"] >= end:
            out += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join([*out, text[end:]])


def redact_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with the name of its kind in place of each span of personal data."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def make():
        find_spans = finder(shared.value)
        return lambda texts: [pa.array([redact(t, s) for t, s in zip(texts.to_pylist(), find_spans(texts)[1].to_pylist(), strict=True)], pa.string())]

    return documents.annotate(docs, make, "text string").select(docs.columns)


def find_personal_data_job(spark, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    docs = documents.read_documents(spark, tables_dir)
    found = find(docs, fit(docs), keep=["doc_id"])
    return found.select("doc_id", *(count_kind("pattern_spans", k).alias(f"n_{k}") for k in KINDS), F.sha2(joined("pattern_spans").cast("binary"), 256).alias("base_sha256"), joined("all_spans").alias("spans"))
