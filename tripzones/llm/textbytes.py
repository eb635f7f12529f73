"""Texts as NumPy byte arrays: word boundaries and hashes for many documents at once.

Tasks read text columns straight from Arrow's buffers, so no Python string is made per document
or word. All functions take the UTF-8 bytes of several documents laid end to end, with `offsets`
holding where each begins (and, last, where the last one ends).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only

#: Bytes of words that are anything but blanks: space, tab, line breaks, vertical tab, form feed.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words of letters and digits: 0-9, a-z and every byte of characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def text_chunks(
    batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole documents of about `size` bytes: first row, end row, bytes, offsets.

    A null text counts as empty. A longer document makes a run of its own.
    """
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a longest run of bytes in `kind`), and where each document's words begin."""
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[:-1] &= ~inside
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, 2 * len(known)), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which `span_hash` gets the hash of any stretch of `data`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte stretches from `starts` to `ends`; equal bytes have equal hashes."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def shingle_hash(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every `n` consecutive word hashes; empty if there are fewer."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i : len(words) - n + 1 + i]
    return mix(total)
