"""Filter documents by text statistics whose cutoffs carry a guaranteed limit on false rejections.

Each rule compares one statistic of a text with a cutoff.  The cutoffs come from labelled
documents: within each length class a cutoff is admitted only if an exact binomial test shows
that it rejects at most a stated share of good documents.  Cutoffs of a rule are tested from the
loosest to the strictest and testing stops at the first failure, so only the number of rules and
length classes enters the correction for multiple tests.  Of the admitted cutoffs the one that
separates bad from good documents best is taken; where none is admitted, the rule rejects nothing.

A null or empty text has no words and fails the fixed rule on length.  Repeated rows are judged
one by one.  Without labels only the fixed rules apply.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardpack.llm import documents, words
from shardpack.session import checkpoint_dir

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Number of words from which each length class begins.
LENGTH_CLASSES = (0, 100, 400)
#: Share of good documents that all rules together may reject in a length class, and the risk of exceeding it.
FALSE_REJECTIONS, RISK = 0.05, 0.05
#: Statistics per word or line, as whole thousandths, at most 5000; null for a text without words.
STATISTICS = {
    "symbols": lambda: F.try_divide("n_symbols", "n_words"),
    "repeated_words": lambda: F.try_divide("n_repeat_words", "n_words"),
    "repeated_lines": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "capitals": lambda: F.try_divide("n_capitals", "word_chars"),
    "word_length": lambda: F.try_divide("word_chars", "n_words") / 10,
}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NEW_LINE = np.arange(256) == 0x0A


def _repeats(values: np.ndarray, owners: np.ndarray, spare_first: bool = False) -> np.ndarray:
    """For each value, whether another one of the same owner is equal; or, to spare the first, an earlier one."""
    keys = words.mix(values ^ words.mix(owners.astype(np.uint64)))
    order = np.argsort(keys, kind="stable" if spare_first else None)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if not spare_first:
        found[order[:-1][same]] = True
    return found


def count_texts(texts: pa.Array) -> list[pa.Array]:
    """The statistics named in COUNTS, for each text."""
    data, offsets = words.text_bytes(texts)
    in_word = ~words.SPACES
    starts, ends = words.find_words(data, offsets, in_word)
    hashes, bounds = words.hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)

    windows = np.flatnonzero(words.windows_inside(bounds, WINDOW))
    owner = np.searchsorted(bounds, windows, "right")
    found = windows[_repeats(words.hash_windows(hashes, WINDOW)[windows], owner)]
    repeated = np.zeros(len(hashes), bool)
    for i in range(WINDOW):
        repeated[found + i] = True

    line_starts, line_ends = words.find_words(data, offsets, ~_NEW_LINE)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_bounds = np.searchsorted(line_starts, offsets)
    again = _repeats(words.hash_spans(data, line_starts, line_ends), np.searchsorted(line_bounds, np.arange(len(line_starts)), "right"), spare_first=True)

    counts = (
        n_words,
        words.count_in(in_word[data] & ((data & 0xC0) != 0x80), offsets),
        words.count_in(_SYMBOLS[data], offsets),
        words.count_in(again, line_bounds),
        words.count_in(repeated, bounds),
        np.diff(line_bounds),
        words.count_in((data >= 0x41) & (data <= 0x5A), offsets),
    )
    return [pa.array(x, pa.int64()) for x in counts]


def measure(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the statistics of each whole text."""
    return documents.annotate(docs, lambda: count_texts, COUNTS, keep)


def _thousandths(name: str) -> Column:
    return F.coalesce(F.least(F.floor(STATISTICS[name]() * 1000), F.lit(5000)), F.lit(0)).cast("int")


def _length_class() -> Column:
    return sum((F.col("n_words") >= least).cast("int") for least in LENGTH_CLASSES[1:])


def _at_most(successes: int, trials: int, chance: float) -> float:
    """Probability of at most `successes` in `trials` independent draws."""
    k = np.arange(successes + 1)
    falling = np.concatenate([[0.0], np.cumsum(np.log(trials - k[:-1]) - np.log(k[:-1] + 1))])
    return float(np.exp(falling + k * math.log(chance) + (trials - k) * math.log1p(-chance)).sum())


def choose_cutoff(good: dict[int, int], bad: dict[int, int], share: float, risk: float) -> int | None:
    """The cutoff above which to reject, given how many good and bad documents have each value."""
    n_good, n_bad = sum(good.values()), sum(bad.values())
    best, chosen, lost, caught = 0.0, None, 0, 0
    for value in sorted({*good, *bad}, reverse=True):  # rejecting `value` and all above it
        lost, caught = lost + good.get(value, 0), caught + bad.get(value, 0)
        if n_good == 0 or lost / n_good > share or _at_most(lost, n_good, share) > risk:
            break
        gain = caught / max(1, n_bad) - 4 * lost / n_good
        if gain > best:
            best, chosen = gain, value - 1
    return chosen


def fit_cutoffs(measured: DataFrame, labels: DataFrame, share: float = FALSE_REJECTIONS, risk: float = RISK) -> dict[tuple[int, str], int]:
    """Cutoffs by length class and statistic, from all documents that `labels` marks as good (1) or bad (0)."""
    marked = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = measured.where("n_words > 0").join(marked, "doc_id").select(_length_class().alias("size"), "quality", *(_thousandths(x).alias(x) for x in STATISTICS))
    by_value = rows.select("size", "quality", F.explode(F.create_map(*(x for name in STATISTICS for x in (F.lit(name), F.col(name)))))).groupBy("size", "quality", "key", "value").count().collect()
    tests = len(STATISTICS) * len(LENGTH_CLASSES)
    found = {}
    for size in range(len(LENGTH_CLASSES)):
        for name in STATISTICS:
            good, bad = ({r["value"]: r["count"] for r in by_value if (r["size"], r["key"], r["quality"]) == (size, name, q)} for q in (1, 0))
            cutoff = choose_cutoff(good, bad, share / len(STATISTICS), risk / tests)
            if cutoff is not None:
                found[size, name] = cutoff
    return found


def judge(measured: DataFrame, cutoffs: dict[tuple[int, str], int]) -> DataFrame:
    """Add base_failed, the verdict of the fixed rules, and kept, that of all rules."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rejected = F.lit(False)
    for (size, name), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((_length_class() == size) & (_thousandths(name) > cutoff))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def filter_quality_job(spark, tables_dir: str) -> DataFrame:
    """Judge every document by rules whose cutoffs come from the labelled ones."""
    checkpoint_dir(spark)
    measured = measure(documents.read_documents(spark, tables_dir), keep=["doc_id"]).checkpoint()
    cutoffs = fit_cutoffs(measured, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judge(measured, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
