"""Near-duplicate texts by MinHash bands and odd sketches.

Texts are compared as sets of word shingles.  Bands of MinHash values bring
likely pairs together.  An odd sketch folds a text's MinHash samples into a
bitmap of parities: the bits in which two sketches differ tell how many samples
differ, which estimates a high similarity closely and costs a few bytes.  Pairs
that pass this are confirmed on the full sets.

A group of copies never turns into all its pairs.  Equal sets are one node.
Within a band, each text is compared with one pivot, which links most of what
belongs together, and those left out with a few texts of the band's largest
component.  Texts of a large band that are then still in different
components are paired only if they share one of their rarest shingles, early
enough for the rest of both sets to reach the threshold; all near duplicates do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm import units
from tickerscope.operators.components import connected_components
from tickerscope.session import scratch_path

LAST_ID = 2**63 - 1
SKETCH_WORDS = 8  # 512 bits
#: In bands of so few texts all pairs are compared, which is at most half as many for each text.
FEW = 16
#: The partners of one text are compared in so many shares, so that a pivot of many texts is no burden.
SHARES = 64


@dataclass(frozen=True)
class Likeness:
    """When two texts count as near duplicates, and how candidates are found.

    With 32 bands of 4 values, a pair at the threshold of 0.8 shares no band
    with a chance of 5e-8.  ``slack`` is five standard errors of the sketch's
    estimate, so it drops pairs that are clearly below the threshold only.
    """

    shingle: int = 4
    percent: int = 80
    bands: int = 32
    rows: int = 4
    slack: float = 0.2
    pivots: int = 8

    @property
    def most_bits(self) -> int:
        """Differing bits of two sketches whose likeness is ``percent`` less the slack."""
        bits, samples = 64 * SKETCH_WORDS, self.bands * self.rows
        least = self.percent / 100 - self.slack
        return int(bits / 2 * (1 - np.exp(-4 * samples * (1 - least) / bits)))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text by text, and where each text's begin.

    Letters A-Z count as a-z.  A text with fewer words than ``size`` has its
    whole sequence as one shingle; without words it has none.
    """
    data, bounds = units.utf8(texts)
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    _, _, value, first = units.words(lower, bounds)
    count = np.diff(first)
    text = np.repeat(np.arange(len(texts)), count)
    runs = units.runs(value, size)
    inside = np.arange(len(runs)) + size <= first[text[:len(runs)] + 1]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [units.runs(value[first[i]:first[i + 1]], int(count[i]))[0] + np.uint64(count[i])
             for i in short]
    owner = np.concatenate([text[:len(runs)][inside], short])
    hashes = np.concatenate([runs[inside], np.array(whole, dtype=np.uint64)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(rule: Likeness):
    """(place, text_key, text) -> size and hash of the text's set, its bands and its odd sketch."""
    samples = rule.bands * rule.rows
    factor = units.mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    salt = units.mix(factor)
    bits = 64 * SKETCH_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 19):
                hashes, first = shingle_sets(part.column("text"), rule.shingle)
                size = np.diff(first)
                some = np.flatnonzero(size)
                least = np.empty((len(some), samples), dtype=np.uint64)
                sums = np.zeros((len(size), 2), dtype=np.uint64)
                if len(some):
                    for k in range(samples):
                        mixed = hashes * factor[k]
                        mixed ^= mixed >> np.uint64(32)
                        mixed *= salt[k] | np.uint64(1)
                        least[:, k] = np.minimum.reduceat(mixed, first[some])
                    for k in range(2):
                        sums[some, k] = np.add.reduceat(units.mix(hashes + salt[k]), first[some])
                band = least.reshape(len(some), rule.bands, rule.rows).copy()
                key = units.mix(np.arange(rule.bands, dtype=np.uint64))
                for k in range(rule.rows):
                    key = units.mix(key * np.uint64(31) + band[:, :, k])
                place = (units.mix(least + salt) % np.uint64(bits)).astype(np.int64)
                odd = np.bincount((place + bits * np.arange(len(some))[:, None]).ravel(),
                                  minlength=bits * len(some)).astype(np.uint8) & 1
                sketch = np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)
                lists = lambda table: pa.ListArray.from_arrays(
                    np.searchsorted(some, np.arange(len(size) + 1)).astype(np.int32)
                    * table.shape[1], pa.array(table.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("place"), part.column("text_key"), pa.array(size), pa.array(sums[:, 0].view(np.int64)),
                     pa.array(sums[:, 1].view(np.int64)),
                     lists(key.reshape(len(some), rule.bands).view(np.int64)), lists(sketch)],
                    ["place", "text_key", "size", "set_a", "set_b", "bands", "sketch"])
    return run


def _shingles(rule: Likeness):
    """(node, text) -> (node, size, shingle), one row per distinct shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 20):
                hashes, first = shingle_sets(part.column("text"), rule.shingle)
                size = np.diff(first)
                row = np.repeat(np.arange(part.num_rows), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node").take(pa.array(row)), pa.array(size[row]),
                     pa.array(hashes.view(np.int64))], ["node", "size", "shingle"])
    return run


def _confirmed(rule: Likeness):
    """(b, a, text), where a row without an ``a`` brings the text of ``b`` and those of its partners
    follow -> the pairs whose full shingle sets are alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.empty(0, dtype=np.uint64)
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 20):
                hashes, first = shingle_sets(part.column("text"), rule.shingle)
                is_head = part.column("a").is_null().to_numpy(False)
                keep = np.zeros(part.num_rows, dtype=bool)
                bounds = [0, *np.flatnonzero(is_head), part.num_rows]
                for lo, hi in zip(bounds, bounds[1:]):
                    if lo < hi and is_head[lo]:
                        head = hashes[first[lo]:first[lo + 1]]
                        lo += 1
                    if lo >= hi or not len(head):
                        continue
                    own = hashes[first[lo]:first[hi]]
                    at = np.minimum(np.searchsorted(head, own), len(head) - 1)
                    sums = np.concatenate([[0], np.cumsum(head[at] == own)])
                    ends = first[lo:hi + 1] - first[lo]
                    shared = sums[ends[1:]] - sums[ends[:-1]]
                    union = np.diff(ends) + len(head) - shared
                    keep[lo:hi] = 100 * shared >= rule.percent * union
                yield part.select(["a", "b"]).filter(pa.array(keep))
    return run


def _differing_bits(a: str, b: str) -> Column:
    return reduce(lambda x, y: x + y, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
                                       for i in range(SKETCH_WORDS)))


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows as ``row``, and what tells them apart: ``place``, the doc_id or else the last
    one, and ``text_key``."""
    return docs.select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("place"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))


def _near_sizes(a: str, b: str, rule: Likeness) -> Column:
    """Whether sets of these sizes can be near duplicates at all."""
    return 100 * F.least(a, b) >= rule.percent * F.greatest(a, b)


def _strays(banded: DataFrame, pivots: list[Column], rule: Likeness) -> DataFrame:
    """(a, b) of each band (band, node, size, component): texts outside its largest component with pivots inside."""
    largest = banded.groupBy("band", "component") \
        .agg(F.count("*").alias("n"), F.array_distinct(F.array(*pivots)).alias("pivots")) \
        .groupBy("band").agg(F.max_by(F.struct("component", "pivots"), F.struct("n", "component")).alias("largest"))
    return banded.join(largest, "band").where("component != largest.component") \
        .withColumn("pivot", F.explode("largest.pivots")).where(_near_sizes("size", "pivot.size", rule)) \
        .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))


def _rest(banded: DataFrame, texts: DataFrame, rule: Likeness, stored) -> DataFrame:
    """(a, b) of different components of a band (band, node, component) that may be near duplicates.

    In a band of a few texts that is any two of them.  In a larger one, shingles
    are put in the order of how many texts have them.  If the first common
    shingle of two sets stands at p and q, they share at most what is left after
    these places, which rules out most pairs before they are formed: a shingle is
    looked up only among texts of a size that it can still make near duplicates.
    """
    least = rule.percent / 100
    mixed = banded.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                       F.count("*").alias("n")).where("least < most").select("band", "n")
    left = stored(banded.join(mixed, "band"), "rest")

    def both(rows: DataFrame, *keys: str) -> DataFrame:
        other = rows.select(*keys, F.col("node").alias("b"), F.col("component").alias("with"))
        return rows.withColumnRenamed("node", "a").join(other, list(keys)).where("component < with")

    small = both(left.where(F.col("n") <= FEW), "band").select("a", "b")

    nodes = left.where(F.col("n") > FEW).select("node", "component").distinct()
    shingles = stored(texts.join(nodes, "node").select("node", "text")
                      .mapInArrow(_shingles(rule), "node long, size long, shingle long"), "shingles")
    rarity = shingles.groupBy("shingle").agg(F.count("*").alias("texts"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("texts", "shingle")) - 1
    early = shingles.join(rarity, "shingle").withColumn("place", place).where(
        (F.col("texts") > 1) & (100 * (F.col("size") - F.col("place")) >= rule.percent * F.col("size"))
    ).join(nodes, "node").withColumn("room", F.col("size") - F.col("place"))
    # sizes of a class differ by a tenth at most; the largest partner follows from the room left
    size_class = lambda size: F.floor(F.log(size) / np.log(1.1))
    largest = F.col("room") * (1 + least) / least - F.col("size")
    looked = early.select(
        F.col("node").alias("a"), "component", "shingle", F.col("size").alias("size_a"), F.col("room").alias("room_a"),
        F.explode(F.sequence(size_class(least * F.col("size") - 0.5),
                             size_class(F.greatest(largest, least * F.col("size")) + 0.5))).alias("sizes"))
    home = early.select(F.col("node").alias("b"), F.col("component").alias("with"), "shingle",
                        F.col("size").alias("size_b"), F.col("room").alias("room_b"),
                        size_class(F.col("size")).alias("sizes"))
    enough = (100 + rule.percent) * F.least("room_a", "room_b") >= rule.percent * (F.col("size_a") + F.col("size_b"))
    large = looked.join(home, ["shingle", "sizes"]).where((F.col("component") != F.col("with")) & enough) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return small.union(large)


def _grouped(docs: DataFrame, rule: Likeness) -> DataFrame:
    """(place, text_key, size, component, kept) for each row of ``docs``.

    Each row has a number of its own, and the first row of each set is the node
    that stands for it, so rows with equal or missing ids stay apart.
    """
    spark = docs.sparkSession
    rows = _keyed(docs).select("place", "text_key", F.coalesce("row.text", F.lit("")).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    # a text without words equals only repeated rows of its own
    empty = F.col("size") == 0
    signed = stored(rows.mapInArrow(
        _signatures(rule), "place long, text_key long, size long, set_a long, set_b long, "
                           "bands array<long>, sketch array<long>")
        .withColumns({"set_a": F.when(empty, F.col("text_key")).otherwise(F.col("set_a")),
                      "set_b": F.when(empty, F.col("place")).otherwise(F.col("set_b")),
                      "node": F.monotonically_increasing_id()}), "signatures")
    firsts = signed.groupBy("set_a", "set_b").agg(F.min(F.struct("place", "node")).alias("first")) \
        .select("set_a", "set_b", "first.*")
    nodes = signed.join(firsts.select("node"), "node")
    banded = nodes.select("node", "size", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")) \
        .where("least < most").select("band")
    banded = stored(banded.join(shared, "band"), "bands")
    members = banded.select("node").distinct()
    sketches = stored(nodes.select("node", "place", "text_key", "size", "sketch").join(members, "node"),
                      "sketches")
    texts = stored(rows.join(sketches.select("node", "place", "text_key"), ["place", "text_key"])
                   .dropDuplicates(["place", "text_key"]).select("node", "text"), "texts")

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are near duplicates."""
        a, b = (sketches.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"),
                                F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
        likely = pairs.distinct().join(a, "a").join(b, "b") \
            .where((_differing_bits("sketch_a", "sketch_b") <= rule.most_bits)
                   & _near_sizes("size_a", "size_b", rule)) \
            .select("a", "b", F.pmod(F.xxhash64("a"), F.lit(SHARES)).alias("share"))
        likely = stored(likely, "pairs")
        # the text of b is sent once for all its partners in a share, not with each of them
        partners = likely.join(texts.withColumnRenamed("node", "a"), "a").select("b", "share", "a", "text")
        heads = likely.select("b", "share").distinct().join(texts.withColumnRenamed("node", "b"), "b") \
            .select("b", "share", F.lit(None).cast("long").alias("a"), "text")
        return stored(heads.union(partners).repartition("b", "share")
                      .sortWithinPartitions("b", "share", F.col("a").asc_nulls_first())
                      .select("b", "a", "text").mapInArrow(_confirmed(rule), "a long, b long"), "links")

    def joined(groups: DataFrame, new: DataFrame) -> DataFrame:
        """The groups after the new links, which are few beside the nodes."""
        if new.isEmpty():
            return groups
        ends = [groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"]
        roots = connected_components(new.join(ends[0], "a").join(ends[1], "b").select("of_a", "of_b")) \
            .select(F.col("node").alias("component"), F.col("component").alias("root"))
        return stored(groups.join(roots, "component", "left")
                      .select("node", F.coalesce("root", "component").alias("component")), "groups")

    pivot = lambda k: F.min_by(F.struct("node", "size"), F.xxhash64("node", F.lit(k)))
    first = banded.groupBy("band").agg(pivot(0).alias("pivot"))
    groups = joined(members.withColumn("component", F.col("node")), links(
        banded.join(first, "band").where((F.col("node") != F.col("pivot.node")) & _near_sizes("size", "pivot.size", rule))
        .select(F.col("node").alias("a"), F.col("pivot.node").alias("b"))))
    groups = joined(groups, links(_strays(banded.join(groups, "node"),
                                          [pivot(k) for k in range(1, rule.pivots)], rule)))
    groups = joined(groups, links(_rest(banded.drop("size").join(groups, "node"), texts, rule, stored)))

    # a component goes by the node with the smallest doc_id
    of_set = firsts.join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    tops = of_set.groupBy("component").agg(F.min(F.struct("place", "node")).alias("top"))
    by_set = of_set.join(tops, "component").select("set_a", "set_b", "top")
    return signed.select("node", "place", "text_key", "size", "set_a", "set_b") \
        .join(by_set, ["set_a", "set_b"]).select(
            "place", "text_key", "size", F.col("top.place").alias("component"),
            (F.col("node") == F.col("top.node")).alias("kept"))


def near_duplicate_groups(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Texts are linked when they share ``percent`` of the union of their shingles;
    a component is named by its smallest doc_id, and one row with that id is
    kept.  A NULL or empty text is linked with repeated rows of its own only.  A
    NULL doc_id is never the smallest if the component has another.
    """
    known = lambda name: F.when(F.col(name) != LAST_ID, F.col(name))
    return _grouped(docs, rule).select(
        known("place").alias("doc_id"), F.col("size").alias("n_shingles"),
        known("component").alias("component_id"), "kept")


def without_near_duplicates(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and others) that are kept: one of each group."""
    kept = _grouped(docs, rule).where("kept").select("place", "text_key")
    return _keyed(docs).join(kept, ["place", "text_key"], "left_semi") \
        .dropDuplicates(["place", "text_key"]).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
