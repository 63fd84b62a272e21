"""Texts as numpy byte arrays, for operators that score or hash every byte of a corpus.

Arrow hands a batch of texts over as one buffer of UTF-8 bytes with offsets. The helpers here cut
that buffer into slices of whole texts with a bounded number of bytes, so that the temporary arrays
of an operator stay small however many or long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Each byte with A-Z lower-cased.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class Slice(NamedTuple):
    """Whole texts: rows ``first`` to ``first + len(ends)`` of a batch; ``starts`` and ``ends`` index ``data``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def fold(doc_id_remainder: int, id_col: str) -> Column:
    """The remainder of the CRC-32 of an id, written as text, by ``doc_id_remainder``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % doc_id_remainder


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a batch of texts into slices of about ``limit`` bytes; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        low = offsets[first]
        yield Slice(first, data[low : offsets[last]], offsets[first:last] - low, offsets[first + 1 : last + 1] - low)
        first = last


def word_spans(part: Slice, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without a byte marked in ``breaks``), and the number of words of each text."""
    inside = ~breaks[part.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    filled = part.ends > part.starts  # texts touch in the buffer: a new text also begins a new word
    head, tail = part.starts[filled], part.ends[filled] - 1
    begins[head] = inside[head]
    stops[tail] = inside[tail]
    at = np.flatnonzero(begins)
    return at, np.flatnonzero(stops) + 1, np.searchsorted(at, part.ends) - np.searchsorted(at, part.starts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data`` (with at least one byte), equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    # Divide by the power at the span's start, so that its place in the buffer doesn't matter.
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))
