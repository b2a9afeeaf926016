"""Word positions and word hashes of many texts at once, on their UTF-8 bytes.

Numpy works on the Arrow buffer of a whole batch, so no Python code runs per
word. A word is a run of ASCII letters, digits and any other non-ASCII
character; callers lower-case the text first if case must not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Words(NamedTuple):
    """The words of some texts: text index, first byte, end byte, all ascending."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, text offsets) of consecutive texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _WORD_BYTE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text's first and last bytes end a word even if its neighbour goes on with letters.
    filled = offsets[:-1] < offsets[1:]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[firsts] = inside[1:-1][firsts]
    ends[lasts] = inside[1:-1][lasts]
    start = np.flatnonzero(starts)
    return Words(np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(ends) + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """Hashes of any byte spans of ``data``; equal spans have equal hashes anywhere."""

    def __init__(self, data: np.ndarray):
        powers = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])
        self._inverse = _powers(len(data) + 1, _INVERSE)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


_known: dict[int, np.ndarray] = {}


def _powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64; kept for texts up to the slice size."""
    known = _known.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= SLICE_BYTES + 1:
            _known[int(base)] = known
    return known[:count]
