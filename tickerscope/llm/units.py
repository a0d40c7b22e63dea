"""Vectorized text units: words, their hashes and hashes of runs of units.

Several operators compare runs of bytes or words.  The functions here turn an
Arrow column of texts into flat numpy arrays, one entry per byte or per word,
without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that separates words: blank, and the control codes 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True

_RANDOM = np.random.default_rng(20240301)
#: A random 64-bit value for each byte.
BYTE_HASH = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BLOCK = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n - 1, base)]).cumprod(dtype=np.uint64)


_POWERS: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        _POWERS["up"] = _powers(_BASE, _BLOCK + 1)
        _POWERS["down"] = _powers(_BASE_INVERSE, _BLOCK + 1)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and where each text begins (one more for the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) \
        -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` together."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def words(data: np.ndarray, bounds: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the concatenated texts: start, end, 64-bit hash, and the first word of each text.

    The last array has one entry more than there are texts, so that text ``i``
    holds the words ``first[i]`` to ``first[i + 1]``.
    """
    inside = ~SPACE[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | starts_text[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts_text[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, _word_hashes(data, start, end), np.searchsorted(start, bounds)


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's bytes; words may be longer than a block."""
    up, down = _power_tables()
    out = np.zeros(len(start), dtype=np.uint64)
    for lo in range(0, len(data), _BLOCK):
        hi = min(lo + _BLOCK, len(data))
        a, b = np.searchsorted(end, lo, "right"), np.searchsorted(start, hi, "left")
        if a == b:
            continue
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(BYTE_HASH[data[lo:hi]] * up[:hi - lo], out=sums[1:])
        s, e = np.maximum(start[a:b], lo), np.minimum(end[a:b], hi)
        part = (sums[e - lo] - sums[s - lo]) * down[s - lo]
        # what an earlier block holds of the word shifts this part along
        split = np.flatnonzero(start[a:b] < lo)
        part[split] *= np.array([pow(int(_BASE), int(lo - start[a + i]), 2**64) for i in split],
                                dtype=np.uint64)
        out[a:b] += part
    return mix(out + (end - start).astype(np.uint64))


def runs(units: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` units from each position on (as many as fit)."""
    n = len(units) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done, power, shift = np.zeros(n, dtype=np.uint64), 0, units.astype(np.uint64), 1
    while shift <= length:  # power[i] covers `shift` units from i on
        if length & shift:
            out += power[done:done + n] * np.uint64(pow(int(_BASE), done, 2**64))
            done += shift
        if 2 * shift <= length:
            power = power[:-shift] + power[shift:] * np.uint64(pow(int(_BASE), shift, 2**64))
        shift *= 2
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values
