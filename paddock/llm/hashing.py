"""Words of Arrow text columns as numpy arrays: boundaries and 64-bit hashes without a Python loop.

Texts are UTF-8 bytes end to end, so byte classes are enough to find white space, and a word's
hash is a difference of prefix sums. All functions work on slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer text forms a slice of its own.
SLICE_BYTES = 2_000_000
#: Bytes that end a word: space and the controls 9 to 13.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``first row, row count, bytes, offsets`` of slices near ``SLICE_BYTES``; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, stop - row, raw[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and where each text's words begin (one entry more than texts)."""
    inside = ~SPACES[raw]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text's first byte begins a word even after a letter
    begins[full] = inside[full]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finishes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[raw] * _powers(_BASE, len(raw)), out=total[1:])
    shifted = (total[ends] - total[starts]) * _powers(_INVERSE, int(starts[-1]) + 1)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64))


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lowered; other letters keep their case."""
    return raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)
