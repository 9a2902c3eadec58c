"""Hashed words and word shingles of whole Arrow text columns, without a loop over rows.

A word is a run of ASCII letters and digits and of non-ASCII characters, lower
case. Words are hashed straight from the column's UTF-8 buffer with prefix sums,
so a task handles about a hundred megabytes of text per second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_WORD = np.zeros(256, bool)
_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_WORD[128:] = True
_CODE = (np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MIX

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``max_bytes``, with the row each starts at.

    Bounds a task's working memory; a longer text gets a slice of its own. Nulls
    become empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, with_words: bool = False, word_bytes: np.ndarray = _WORD, lower=pc.utf8_lower) -> tuple:
    """Hashes of all words in order, and where each text's words begin (n + 1 bounds).

    ``with_words`` adds a function that gives the UTF-8 bytes of the i-th word. Which of
    the 256 byte values make up words, and how texts are lower-cased, can be given.
    """
    texts = lower(texts.cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        nothing = np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
        return (*nothing, lambda i: b"") if with_words else nothing
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    edges = offsets[offsets < size]

    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    stops[last] = inside[last]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops)

    up, down = _power_tables(size)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_CODE[data] * up[:size], out=sums[1:])
    hashes = mix((sums[stops + 1] - sums[begins]) * down[begins])
    bounds = np.searchsorted(begins, offsets)
    if not with_words:
        return hashes, bounds
    raw = data.tobytes()
    return hashes, bounds, lambda i: raw[begins[i]:stops[i] + 1]


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each comes from.

    A text with fewer words gives one shingle of all it has; one without words, none.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - size + 1)
    run = np.zeros(n, np.uint64)
    for i in range(size):
        run = run * _BASE + words[i:i + n]
    whole = owner[:n] == owner[size - 1:]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        at = np.minimum(bounds[short] + i, len(words) - 1)
        few = np.where(counts[short] > i, few * _BASE + words[at], few)
    return mix(np.concatenate([run[whole], few])), np.concatenate([owner[:n][whole], short])


def word_hash(word: str) -> int:
    """The hash of a single word, as ``hash_words`` gives it."""
    hashes, _ = hash_words(pa.array([word]))
    return int(hashes[0])
