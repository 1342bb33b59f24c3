"""Words and word-shingle fingerprints of whole texts, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; only A-Z are lower-cased, so every other
character keeps its bytes.
"""

from __future__ import annotations

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# One random odd 64-bit number per byte value and a multiplier per position:
# a word's fingerprint is the sum of both multiplied, spread by `mix`.
_RNG = np.random.default_rng(20240607)
_BYTE_CODES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in ``raw`` (uint8)."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8)))
    return edges[::2], edges[1::2]


def word_fingerprints(raw: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every lower-cased word of ``raw``, in order."""
    starts, ends = word_spans(raw)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64), dtype=np.uint64)
    inside = ~_SPACE[raw]
    letters = _BYTE_CODES[_LOWER[raw[inside]]]
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    letters *= powers[np.arange(len(letters)) - np.repeat(first, lengths)]
    return mix(np.add.reduceat(letters, first) + lengths.astype(np.uint64))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct fingerprints, sorted, of every run of ``width`` words; a
    shorter text is one shingle, and a text without words has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = mix(total * _STEP + words[i : i + len(total)])
    return np.unique(total)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column, end to end, and the
    offsets of its values (nulls are empty). No text is copied."""
    import pyarrow as pa

    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw, at
