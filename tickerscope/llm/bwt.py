"""Repeated byte strings by a Burrows-Wheeler transform built column by column.

A symbol is a block of bytes, and each stretch of text is read once for every
position at which the blocks may begin, so that a window starting at any byte
is a whole number of symbols.  All these readings are extended to the left
together: each round inserts one more symbol of every reading into the joint
transform and updates the common prefix of each suffix with the one before it.
A round passes over its arrays once, in order.  The chunks of stretches come
from Spark's sorted shuffle files and hold a set number of bytes at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm import units
from tickerscope.llm.repeats import Windows, remove_repeats

BYTE_WINDOWS = Windows(by_word=False, length=100, anchor=32, within_text=True)


def _sorted_places(symbols: np.ndarray) -> np.ndarray:
    """Where the symbols stand, by symbol and then by place."""
    places = np.arange(len(symbols))
    return np.sort((symbols << 32) | places) & 0xFFFFFFFF


def transform(symbol: np.ndarray, ends: np.ndarray, size: np.ndarray, step: int, most: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transform of many strings, common prefixes (up to ``most`` symbols), and where each
    whole string stands among the sorted suffixes.

    String ``i`` has ``size[i]`` symbols; going left from its end they are
    ``symbol[ends[i] - step]``, ``symbol[ends[i] - 2 * step]`` and so on.
    """
    n, end_mark = len(ends), int(symbol.max(initial=0)) + 1
    bwt = np.full(n, end_mark)
    common = np.zeros(n, dtype=np.int8)
    spot = np.arange(n)
    active = np.arange(n)  # the strings that go on, in the order of their last suffixes
    for column in range(1, int(size.max(initial=0)) + 1):
        done = np.flatnonzero(size < column)  # whole already; they only move along
        active = active[size[active] >= column]
        old = spot[active]
        bwt[old] = symbol[ends[active] - column * step]
        # all symbols in order, and among them the ones of this column
        order = _sorted_places(bwt)[:len(bwt) - (n - len(active))]
        string = np.full(len(bwt), -1, dtype=np.int32)
        string[old] = active
        string = string[order]
        rank = np.flatnonzero(string >= 0)
        at = order[rank]
        before, after = order[rank - 1], order[np.minimum(rank + 1, len(order) - 1)]
        first = (rank == 0) | (bwt[before] != bwt[at])
        last = (rank + 1 == len(order)) | (bwt[after] != bwt[at])
        with_before = np.where(first, 0, _joint(common, before, at, most))
        with_after = _joint(common, at, after, most)
        new = n + rank
        kept = np.ones(len(bwt) + len(new), dtype=bool)
        kept[new] = False
        grown, prefixes = np.full(len(kept), end_mark), np.zeros(len(kept), np.int8)
        grown[kept] = bwt
        prefixes[kept] = common
        prefixes[new[~last] + 1] = with_after[~last]
        prefixes[new] = with_before
        bwt, common = grown, prefixes
        spot[done] += np.searchsorted(new - np.arange(len(new)), spot[done], "right")
        active = string[rank]
        spot[active] = new
    return bwt, common, spot


def _joint(common: np.ndarray, lo: np.ndarray, hi: np.ndarray, most: int) -> np.ndarray:
    """One more than the least common prefix after ``lo`` up to ``hi``, at most ``most``."""
    out = np.ones(len(lo), dtype=np.int8)
    for level in range(1, most):
        shorter = np.cumsum(common < level, dtype=np.int32)
        out += shorter[lo] == shorter[hi]
    return out


def equal_windows(data: np.ndarray, bounds: np.ndarray, length: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of the stretches with a number that only equal windows share."""
    step = max(k for k in range(1, length // 4 + 1) if length % k == 0)
    symbol = np.unique(units.runs(units.BYTE_HASH[data], step), return_inverse=True)[1]
    shift = np.tile(np.arange(step), len(bounds) - 1)
    stretch = np.repeat(np.arange(len(bounds) - 1), step)
    ends = bounds[stretch + 1] - shift
    size = np.maximum(ends - bounds[stretch], 0) // step
    bwt, common, spot = transform(symbol, ends, size, step, length // step)
    same = np.cumsum(common < length // step)
    following = _sorted_places(bwt)
    found = [(np.empty(0, np.int64),) * 3]
    for column in range(int(size.max(initial=0)), length // step - 1, -1):
        rows = np.flatnonzero(size >= column)
        found.append((stretch[rows], ends[rows] - column * step - bounds[stretch[rows]],
                      same[spot[rows]]))
        spot[rows] = following[spot[rows] - len(ends)]
    return tuple(np.concatenate(x) for x in zip(*found))


def remove_repeated_strings(docs: DataFrame, windows: Windows = BYTE_WINDOWS, **options) \
        -> DataFrame:
    """Cut every string of ``windows.length`` bytes that also starts earlier out of the texts.

    See :func:`tickerscope.llm.repeats.remove_repeats` for the columns and for
    NULLs, repeated rows and ties.
    """
    return remove_repeats(docs, windows, equal_windows, **options)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the bytes left when strings of 100 bytes seen before are cut."""
    rest = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"),
                                   summary=lambda kept: F.sha2(kept, 256))
    return rest.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                       F.col("kept").alias("kept_sha256"))
