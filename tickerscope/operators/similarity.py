"""Trigram-set similarity join (exact).

A name is normalized, padded with one space on each side and cut into its
set of distinct 3-character substrings.  The score of two names is the
Jaccard coefficient of their sets, ``shared / (|A| + |B| - shared)``.

Names that share a legal form ("Pharma AG") match each other, so the matches
grow with the product of both tables.  They are therefore never shuffled: both
sides are dealt into blocks, each pair of blocks meets in one task, and that
task writes finished rows.  Only the blocks' own rows are repeated, once per
block of the other side.

:func:`candidate_pairs` serves high thresholds, where matches are few.  It joins
on the rare trigrams of each set only (prefix filtering): two sets with Jaccard
>= t must share a trigram among the first ``|A| - ceil(t|A|) + 1`` of each set in
a global order by rarity.  The places at which that trigram stands in the two
sets bound how much they can share, which drops most candidates where they meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerscope.functions.text import normalize_name, pad_spaces
from tickerscope.operators.sizing import broadcast_if_small

_EPS = 1e-9

#: The trigram rarity table has one row per distinct trigram (bounded by the
#: alphabet, not the data); it is broadcast under this checked bound so a
#: trigram shared by a third of all names is never a skewed shuffle key.
RARITY_BROADCAST_ROWS = 2_000_000

#: Rows of each side that meet in one task, and rows it hands on at a time.
LEFT_BLOCK, RIGHT_BLOCK = 10_000, 50_000
#: Left blocks are made smaller, down to this, while there are fewer than two tasks per core.
LEAST_LEFT_BLOCK = 500
OUTPUT_ROWS = 50_000


def trigram_set(name: Column) -> Column:
    """Distinct character trigrams of the padded normalized name ([] if empty)."""
    def grams(padded: Column) -> Column:
        cut = F.transform(F.sequence(F.lit(1), F.char_length(padded) - 2), lambda i: F.substring(padded, i, 3))
        return F.when(F.char_length(padded) == 2, F.array().cast("array<string>")).otherwise(cut)
    # inside transform() the name is normalized once, not once per trigram
    return F.array_distinct(F.flatten(F.transform(F.array(pad_spaces(normalize_name(name))), grams)))


def jaccard(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def _prefix_len(size: Column, threshold: float) -> Column:
    need = F.greatest(F.lit(1), F.ceil(size * F.lit(threshold) - F.lit(_EPS)))
    return size - need + 1


def name_sets(df: DataFrame, name_col: str, key: str) -> DataFrame:
    """Distinct (key=normalized name, grams) for the non-empty names of ``df``."""
    sets = df.select(normalize_name(F.col(name_col)).alias(key),
                     trigram_set(F.col(name_col)).alias("grams"))
    return sets.where(F.col(key) != "").dropDuplicates([key])


def _prefixes(sets: DataFrame, key: str, rarity: DataFrame, threshold: float) -> DataFrame:
    """(key, gram, size, room) for the prefix trigrams of each set under the rarity order.

    ``room`` counts the set's trigrams from this one on.
    """
    tokens = sets.select(key, F.explode("grams").alias("gram"))
    ranked = tokens.join(broadcast_if_small(rarity, RARITY_BROADCAST_ROWS), "gram")
    packed = ranked.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("_ordered"))
    size = F.size("_ordered").alias("size")
    prefix = F.slice("_ordered", 1, _prefix_len(F.size("_ordered"), threshold))
    return packed.select(key, size, F.posexplode(prefix).alias("_place", "_p")) \
        .select(key, F.col("_p.gram").alias("gram"), "size", (F.col("size") - F.col("_place")).alias("room"))


def candidate_pairs(left: DataFrame, right: DataFrame, threshold: float, rarity: DataFrame) -> DataFrame:
    """Distinct (l_key, r_key) that may score ``threshold`` or more.

    If the first trigram that two sets have in common leaves room for p and q
    trigrams, they share at most the lesser of both.  Pairs that pass at a later common
    trigram have passed at the first one too, so testing each match loses none.
    """
    lp = _prefixes(left, "l_key", rarity, threshold).withColumnsRenamed({"size": "l_size", "room": "l_room"})
    rp = _prefixes(right, "r_key", rarity, threshold).withColumnsRenamed({"size": "r_size", "room": "r_room"})
    most = F.least("l_room", "r_room")
    enough = most * (1 + threshold) >= (F.col("l_size") + F.col("r_size")) * threshold - _EPS
    return lp.join(rp, "gram").where(enough).select("l_key", "r_key").distinct()


def gram_rarity(left: DataFrame, right: DataFrame) -> DataFrame:
    """(gram, df): in how many name sets of both sides each trigram occurs."""
    grams = left.select(F.explode("grams").alias("gram")) \
        .unionByName(right.select(F.explode("grams").alias("gram")))
    return grams.groupBy("gram").agg(F.count("*").alias("df"))


def _shared_counter(left: pa.ListArray, right: pa.ListArray) -> Callable[[int], np.ndarray]:
    """A function that counts the entries which one left set shares with each right set."""
    codes = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode().indices.to_numpy()
    bounds = np.append(0, np.cumsum(pc.list_value_length(left).to_numpy()))
    ours, theirs = codes[:bounds[-1]], codes[bounds[-1]:]
    order = np.argsort(theirs, kind="stable")
    holders = np.repeat(np.arange(len(right)), pc.list_value_length(right).to_numpy())[order]
    first = np.searchsorted(theirs[order], np.arange(codes.max() + 2))

    def count(row: int) -> np.ndarray:
        entries = ours[bounds[row]:bounds[row + 1]]
        return np.bincount(np.concatenate([holders[first[e]:first[e + 1]] for e in entries]),
                           minlength=len(right))
    return count


def _block_matches(left: pa.StructArray, right: pa.StructArray, threshold: float, strict: bool,
                   best: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(left row, right rows, scores) of the matches in one pair of blocks."""
    sets, others = left.field("grams"), right.field("grams")
    shared_grams = _shared_counter(sets, others)
    proposed = _shared_counter(left.field("bands"), right.field("bands")) \
        if "bands" in [f.name for f in left.type] else None
    sizes, other_sizes = (pc.list_value_length(x).to_numpy() for x in (sets, others))
    for row, size in enumerate(sizes):
        shared = shared_grams(row)
        # the union is at least as large as the left set
        hit = np.flatnonzero(shared >= max(1, threshold * size - _EPS))
        if proposed:
            hit = hit[proposed(row)[hit] > 0]
        score = shared[hit] / (size + other_sizes[hit] - shared[hit])
        keep = score > threshold if strict else score >= threshold
        hit, score = hit[keep], score[keep]
        if best and len(hit) > best:
            near = np.flatnonzero(score >= np.partition(score, -best)[-best])
            near = near[np.argsort(-score[near], kind="stable")[:best]]
            hit, score = hit[near], score[near]
        yield row, hit, score


def _match_blocks(left: DataFrame, right: DataFrame, threshold: float, strict: bool,
                  best: int | None = None, ties: str | None = None) -> DataFrame:
    """Join the rows of both sides whose ``grams`` match: their other columns, and ``score``.

    Where both sides have ``bands``, only rows that share a band are matched.
    """
    left, right = (x.where(F.size("grams") > 0) for x in (left, right))
    n_rows, n_right = left.count(), -(-right.count() // RIGHT_BLOCK) or 1
    busy = -(-2 * left.sparkSession.sparkContext.defaultParallelism // n_right)
    n_left = max(1, -(-n_rows // LEFT_BLOCK), min(busy, n_rows // LEAST_LEFT_BLOCK))

    def block(df: DataFrame, n: int) -> Column:
        return F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")

    lefts = left.select(F.struct(*left.columns).alias("left"), block(left, n_left).alias("own"),
                        F.explode(F.sequence(F.lit(0), F.lit(n_right - 1))).alias("other")) \
        .select((F.col("own") * n_right + F.col("other")).alias("task"), "left")
    rights = right.select(F.struct(*right.columns).alias("right"), block(right, n_right).alias("own"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_left - 1))).alias("other")) \
        .select((F.col("other") * n_right + F.col("own")).alias("task"), "right")
    dealt = lefts.unionByName(rights, allowMissingColumns=True) \
        .repartitionById(n_left * n_right, F.col("task")).select("left", "right")
    helpers = ("grams", "bands")
    l_names, r_names = ([c for c in x.columns if c not in helpers] for x in (left, right))
    schema = StructType([*(left.schema[c] for c in l_names), *(right.schema[c] for c in r_names),
                         StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        lefts, rights = (pa.concat_arrays([b.column(side).drop_null() for b in received])
                         for side in ("left", "right"))
        if not len(lefts) or not len(rights):
            return
        if ties:
            rights = rights.take(pc.sort_indices(rights.field(ties), null_placement="at_start"))
        l_columns, r_columns = [lefts.field(c) for c in l_names], [rights.field(c) for c in r_names]

        def rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            ours = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
            theirs = pa.array(np.concatenate([f[1] for f in found]))
            score = pa.array(np.concatenate([f[2] for f in found]))
            return pa.RecordBatch.from_arrays([*(c.take(ours) for c in l_columns),
                                               *(c.take(theirs) for c in r_columns), score], schema.names)

        found, n = [], 0
        for match in _block_matches(lefts, rights, threshold, strict, best):
            found.append(match)
            n += len(match[1])
            if n >= OUTPUT_ROWS:
                yield rows(found)
                found, n = [], 0
        if n:
            yield rows(found)
    return dealt.mapInArrow(run, schema)


def similar_name_pairs(left: DataFrame, right: DataFrame, threshold: float, strict: bool = True,
                       best: int | None = None, ties: str | None = None) -> DataFrame:
    """Rows of both sides whose name sets score > threshold (>= if not strict), with ``score``.

    Both sides have ``grams`` (see :func:`trigram_set`) and columns of their own, which
    are returned; with threshold 0 every pair sharing a trigram matches.  With ``best``,
    a left row keeps at least its so many best matches, equal scores by the right
    column ``ties``: that many per block of the right side, to be ranked by the caller.
    """
    return _match_blocks(left, right, threshold, strict, best, ties)


def _salted_hash(salt: int):
    return lambda g: F.xxhash64(F.lit(salt), g)


def minhash_bands(grams: Column, bands: int, rows: int, seed: int = 17) -> Column:
    """Array of one signature per band: banded MinHash of a trigram set.

    Each of ``bands * rows`` hash functions is xxhash64 salted with its own
    number; a band's signature hashes its number and its ``rows`` minima together.  Two sets
    of Jaccard s share a band with probability 1 - (1 - s^rows)^bands.
    Several rows per band keep buckets small: sets that merely share a
    common trigram rarely agree on all of a band's minima.
    """
    minima = [F.array_min(F.transform(grams, _salted_hash(seed + i))) for i in range(bands * rows)]
    out = []
    for b in range(bands):
        out.append(F.xxhash64(F.lit(b), *minima[b * rows:(b + 1) * rows]))
    return F.array(*out)


def lsh_name_pairs(left: DataFrame, right: DataFrame, threshold: float, bands: int = 30,
                   rows: int = 2, seed: int = 17) -> DataFrame:
    """Rows of both sides proposed by banded MinHash and kept if score > threshold.

    Every returned score is exact (computed from the sets); only recall is
    approximate.  Columns as in :func:`similar_name_pairs`.
    """
    signatures = minhash_bands(F.col("grams"), bands, rows, seed)
    return _match_blocks(left.withColumn("bands", signatures), right.withColumn("bands", signatures),
                         threshold, strict=True)
