"""Vectorised words, word hashes and shingles over Arrow text columns.

The functions work on the byte buffer of a whole run of texts at once, so a task
spends its time in numpy and not in a Python loop over words. Words are maximal
runs of bytes outside a set of gaps, white space by default; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes; a longer text forms a run alone. Every byte
# takes several words of 8 bytes while its run is hashed.
RUN_BYTES = 1 << 18
SHINGLE_WORDS = 5
# A character of a script that puts no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

# Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, RUN_BYTES)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            back[0] = 1
            made = np.cumprod(steps, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
            if n > RUN_BYTES:
                return made
            cls.up, cls.down = made
        return cls.up, cls.down


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for runs of about RUN_BYTES; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts))
        start = offsets[first]
        yield first, raw[start : offsets[last]], offsets[first : last + 1] - start
        first = last


def word_spans(
    raw: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one entry more than texts)."""
    filled = ~gaps[raw]
    before = np.empty(len(raw), bool)
    after = np.empty(len(raw), bool)
    if len(raw):
        before[0] = after[-1] = False
        before[1:] = filled[:-1]
        after[:-1] = filled[1:]
        edges = offsets[(offsets > 0) & (offsets < len(raw))]
        before[edges] = False
        after[edges - 1] = False
    starts = np.flatnonzero(filled & ~before)
    ends = np.flatnonzero(filled & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.get(len(raw))
    total = np.empty(len(raw) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_CODES[raw] * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of the hashes in every window as long as ``weights``; zero weights ignore a position."""
    n = len(words) - len(weights) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in np.flatnonzero(weights):
        total += words[k : k + n] * weights[k]
    return mix(total)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all five-word shingles of one text, repeats included.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    if len(words) >= SHINGLE_WORDS:
        return windows(words, _STEPS)
    if not len(words):
        return np.zeros(0, np.uint64)
    return mix(mix((words * _STEPS[: len(words)]).sum(keepdims=True)) + np.uint64(len(words)))


def text_words(texts: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for _, raw, offsets in text_runs(texts):
        starts, ends, first = word_spans(raw, offsets, gaps)
        hashes = word_hashes(raw, starts, ends)
        for i in range(len(offsets) - 1):
            yield hashes[first[i] : first[i + 1]]
