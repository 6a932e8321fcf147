"""Words and rolling hashes of Arrow string columns, as numpy arrays.

Texts are read as their UTF-8 bytes in one buffer, so a task handles many documents
with a few array operations. Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_bytes = np.arange(256)
IS_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: One random number for each byte, and the odd base of the polynomial hash.
BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C13
_powers = {BASE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    if len(_powers.setdefault(base, np.ones(1, np.uint64))) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", n_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that one slice holds about n_bytes of text (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(sizes.buffers()[1], np.int64, len(sizes) + 1, sizes.offset * 8)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + n_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (one more entry: the end). Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (one more entry: all)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), out=sums[1:])
    back = powers(pow(BASE, -1, 2**64), len(data) + 1)
    return scramble((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
