"""Split text bytes into words and hash them with numpy, many documents at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTES = np.arange(256)
#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: ASCII digits and letters, and every byte of a character beyond ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_ODD = U64(0x9E3779B97F4A7C15)
#: Bytes hashed at once; small enough for the running sums to stay in a core's cache.
_PIECE = 1 << 17


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (the splitmix64 finisher)."""
    values = (values ^ (values >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U64(27))) * U64(0x94D049BB133111EB)
    return values ^ (values >> U64(31))


_CODES = mix((np.arange(256, dtype=U64) + U64(1)) * _ODD)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and the offset of each text with the end as last."""
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes marked in `inside`; no run crosses a text."""
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    return np.flatnonzero(word & (~before | edge[:-1])), np.flatnonzero(word & (~after | edge[1:])) + 1


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    odd, inverse = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
    up, down = np.full(size, U64(odd)), np.full(size, U64(inverse))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U64), np.cumprod(down, dtype=U64)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of bytes [s, e) is (sums[e] - sums[s]) * scale[s]."""
    up, down = _powers(_PIECE if len(data) <= _PIECE else 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are ordered and do not overlap."""
    out, i = np.empty(len(starts), U64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _PIECE, "right")))
        sums, scale = prefix_hashes(data[base : ends[j - 1]])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[e] - sums[s]) * scale[s]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, inside: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its first word, the total last."""
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets, inside)
    return hash_spans(LOWER[data] if lower else data, starts, ends), np.searchsorted(starts, offsets)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words, also across texts."""
    count = max(0, len(words) - size + 1)
    out = words[:count].copy()
    for i in range(1, size):
        out = out * _ODD + words[i : i + count]
    return mix(out)


def windows_inside(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every window of hash_windows, whether it lies in one text."""
    count = max(0, int(bounds[-1]) - size + 1)
    good = np.ones(count, bool)
    for back in range(1, size):
        cut = bounds[1:-1] - back
        good[cut[(cut >= 0) & (cut < count)]] = False
    return good


def count_in(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each pair of neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])
