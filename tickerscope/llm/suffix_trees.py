"""Repeated word sequences by suffix trees over partitions of equal prefixes.

The suffixes of a chunk are divided by their first word; a part that is still
too large for one tree is divided by one word more, and so on, so prefixes get
as long as they must.  The tree of each part is then grown level by level: an
inner node is a set of two or more suffixes with a common prefix, and a set of
one is a leaf and needs no further look.  Inner nodes as deep as the window are
the repeated sequences.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm.repeats import Windows, remove_repeats

WORD_WINDOWS = Windows(by_word=True, length=13, anchor=5, within_text=False)
#: Suffixes that one tree may hold.
TREE_SIZE = 1 << 18


def _nodes(word: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (node, next word) and the number of each child node in that order."""
    order = np.lexsort((word, node))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (node[order][1:] != node[order][:-1])
    return order, np.cumsum(new) - 1


def partitions(words: np.ndarray, suffixes: np.ndarray, depth: int, most: int = TREE_SIZE):
    """Yield (suffixes, length of their common prefix), each of at most ``most`` suffixes
    unless ``depth`` words are all equal.  Small neighbouring partitions stay together."""
    waiting = [(suffixes, 0)]
    while waiting:
        part, prefix = waiting.pop()
        if len(part) <= most or prefix == depth:
            yield part, prefix
            continue
        order, child = _nodes(words[part + prefix], np.zeros(len(part), np.int64))
        sizes = np.bincount(child)
        ends = np.cumsum(sizes)
        small, begin = [], 0
        for size, end in zip(sizes[sizes > most // 8], ends[sizes > most // 8]):
            waiting.append((part[order[end - size:end]], prefix + 1))
            small.append(order[begin:end - size])
            begin = end
        small.append(order[begin:])
        rest = np.concatenate(small)
        for lo, hi in _bins(child[np.sort(np.argsort(order)[rest])], most):
            yield part[rest[lo:hi]], prefix


def _bins(child: np.ndarray, most: int):
    """Ranges of about ``most`` rows that keep equal children together."""
    lo = 0
    while lo < len(child):
        hi = len(child) if lo + most >= len(child) else int(np.searchsorted(child, child[lo + most]))
        yield lo, hi
        lo = hi


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, prefix: int, depth: int) \
        -> tuple[np.ndarray, np.ndarray]:
    """Suffixes below inner nodes of ``depth`` words, with the number of their node."""
    node = np.zeros(len(suffixes), dtype=np.int64)
    for level in range(prefix, depth):
        order, child = _nodes(words[suffixes + level], node)
        inner = (np.bincount(child) > 1)[child]
        suffixes, node = suffixes[order[inner]], child[inner]
        if not len(suffixes):
            break
    return suffixes, node


def equal_windows(words: np.ndarray, bounds: np.ndarray, length: int) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that occur more than once, with a number that only equal ones share."""
    windows = np.maximum(np.diff(bounds) - length + 1, 0)
    stretch = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    found, numbers, seen = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for part, prefix in partitions(words, bounds[stretch] + offset, length):
        suffixes, node = deep_nodes(words, part, prefix, length)
        found.append(suffixes)
        numbers.append(node + seen)
        seen += int(node.max(initial=-1)) + 1
    suffixes = np.concatenate(found)
    row = np.searchsorted(bounds, suffixes, "right") - 1
    return row, suffixes - bounds[row], np.concatenate(numbers)


def remove_repeated_words(docs: DataFrame, windows: Windows = WORD_WINDOWS, **options) \
        -> DataFrame:
    """Cut every run of ``windows.length`` words that a text with a smaller doc_id also has.

    See :func:`tickerscope.llm.repeats.remove_repeats` for the columns and for
    NULLs, repeated rows and ties.
    """
    return remove_repeats(docs, windows, equal_windows, **options)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the words left when runs of 13 words seen before are cut."""
    rest = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"),
                                 summary=lambda kept: F.sha2(kept, 256))
    return rest.select("doc_id", F.col("n_units").alias("n_words"), "n_removed",
                       F.col("kept").alias("kept_sha256"))
