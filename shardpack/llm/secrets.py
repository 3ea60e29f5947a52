"""Find secrets in whole texts: assigned passwords and tokens, access keys, long hexadecimal keys.

Exact patterns find the usual forms.  Every other long run of key characters is a candidate, and a
character-level convolutional network judges it together with the text around it.  The network is
trained on a bounded sample of the patterns' findings in all texts and one of the other runs; part of
both is held back to calibrate its scores, to set the threshold at which it still finds nine tenths of
the known secrets, and to tell how many of its findings are right there.  Only where the patterns find no long run at all is there nothing to learn from.

A null or empty text has no spans.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents
from shardpack.llm.convolution import ByteNetwork
from shardpack.llm.spans import SPAN_LIST, Span, apart, count_kind, in_order, joined, to_arrow

KINDS = ("assign", "access", "hex", "candidate")
#: Training reads about this many other runs and known secrets, and of each run at most so many characters.
TRAINING_RUNS, TRAINING_CHARS = {0: 2000, 1: 1000}, 6000
#: Share of known secrets that the threshold must find.
RECALL = 0.9
CONTEXT = 24

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}+")


def find_patterns(text: str) -> list[Span]:
    """All spans that match the exact patterns."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        low = text.lower()
        if any(name in low for name in _NAMES):
            found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return in_order(found + [("hex", *m.span()) for m in _HEX.finditer(text)], KINDS)


def candidates(text: str) -> list[Span]:
    """Long runs of key characters that hold a digit and a letter."""
    return [("candidate", *m.span()) for m in _CANDIDATE.finditer(text) if not (run := m[0]).isalpha() and any(map(str.isdigit, run)) and any(map(str.isalpha, run))]


def in_context(text: str, span: Span) -> bytes:
    """A candidate between marks, with the text around it."""
    _, start, end = span
    return "\x01".join([text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT]]).encode("utf-8", "replace")


def _score(network: ByteNetwork, found: list[bytes]) -> np.ndarray:
    return network.score(np.frombuffer(b"".join(found), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in found])]))


class SecretModel:
    """A network with calibrated probabilities and the threshold from which a candidate is a secret.

    `recall` and `precision` are those of the threshold on the examples held back, weighted as in all texts.
    """

    def __init__(self, examples: list[bytes], labels: np.ndarray, counts: dict[int, int]):
        """Learn from examples with label 1 for secrets; `counts` has how many of each label all texts hold."""
        rank = np.where(labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0))
        held = rank % 4 == 0
        self.network = ByteNetwork().fit([x for x, h in zip(examples, held, strict=True) if not h], labels[~held])
        self.slope, self.offset = 1.0, 0.0
        if len({*labels[held]}) < 2:  # too few to hold any back
            held[:] = True
        logits, answers = self._logits([x for x, h in zip(examples, held, strict=True) if h]), labels[held]
        weights = np.where(answers == 1, counts[1] / answers.sum(), counts[0] / (1 - answers).sum())
        weights /= weights.sum()
        for _ in range(200):  # logistic calibration by gradient descent
            error = weights * (1 / (1 + np.exp(-(self.slope * logits + self.offset))) - answers)
            self.slope, self.offset = self.slope - 0.05 * (error * logits).sum(), self.offset - 0.05 * error.sum()
        chances = self.chances_of(logits)
        self.threshold = float(np.quantile(chances[answers == 1], 1 - RECALL, method="lower"))
        found = chances >= self.threshold
        self.recall, self.precision = float(found[answers == 1].mean()), float(weights[found & (answers == 1)].sum() / weights[found].sum())

    def _logits(self, found: list[bytes]) -> np.ndarray:
        scores = np.clip(_score(self.network, found), 1e-6, 1 - 1e-6)
        return np.log(scores / (1 - scores))

    def chances_of(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * logits + self.offset)))

    def judge(self, found: list[bytes]) -> np.ndarray:
        """Whether each candidate in its context is a secret."""
        return self.chances_of(self._logits(found)) >= self.threshold


def _runs(text: str) -> list[Span]:
    return [("candidate", *m.span()) for m in _CANDIDATE.finditer(text)]


def _confirmed(text: str) -> list[int]:
    """For each long run of key characters, 1 if a pattern confirms it as a secret."""
    runs = _runs(text)
    exact = find_patterns(text) if runs else []
    return [int(not apart(span, exact)) for span in runs]


def _show(text: str, chosen: list[int]) -> list[bytes]:
    runs = _runs(text)
    return [in_context(text, (kind, start, min(end, start + TRAINING_CHARS))) for kind, start, end in (runs[i] for i in chosen)]


def fit(docs: DataFrame) -> SecretModel | None:
    """Train on bounded samples of the runs that patterns confirm as secrets, and of the others."""
    found, counts = documents.sample_places(docs.where(F.col("text").rlike("[A-Za-z0-9+/_.=-]{16}")), _confirmed, _show, TRAINING_RUNS)
    return SecretModel([shown for _, shown in found], np.array([label for label, _ in found]), counts) if len(counts) == 2 else None


def find(docs: DataFrame, model: SecretModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add pattern_spans, those of the exact patterns, and all_spans, with judged candidates too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def transform(texts: pa.Array) -> list[pa.Array]:
            plain = texts.to_pylist()
            exact = [find_patterns(t) for t in plain]
            every = [list(spans) for spans in exact]
            open_ones = [(i, s) for i, t in enumerate(plain) for s in candidates(t) if apart(s, exact[i])] if shared.value else []
            if open_ones:
                for (i, span), secret in zip(open_ones, shared.value.judge([in_context(plain[i], s) for i, s in open_ones]), strict=True):
                    if secret:
                        every[i] = in_order([*every[i], span], KINDS)
            return [to_arrow(exact), to_arrow(every)]

        return transform

    return documents.annotate(docs, make, f"pattern_spans {SPAN_LIST}, all_spans {SPAN_LIST}", keep)


def find_secrets_job(spark, tables_dir: str) -> DataFrame:
    """Find secrets in every document."""
    docs = documents.read_documents(spark, tables_dir)
    found = find(docs, fit(docs), keep=["doc_id"])
    return found.select("doc_id", *(count_kind("pattern_spans", k).alias(f"n_{k}") for k in KINDS[:3]), F.sha2(joined("pattern_spans").cast("binary"), 256).alias("base_sha256"), joined("all_spans").alias("spans"))
