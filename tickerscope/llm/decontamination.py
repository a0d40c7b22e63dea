"""Training texts that contain items of a benchmark.

The items form a small inverted index with BM25 weights, cut into blocks that
store the highest weight of each term.  Every passage of every text is a query.
As in block-max WAND, the sum of these maxima bounds what a passage can score,
and only blocks whose bound reaches the threshold are scored.  All items above
the threshold are then compared word by word: both the question and the answer
must be in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.llm import units
from tickerscope.llm.toxicity import _plain

#: Items in one index; more items give more indexes, each of a bounded size.
MOST_ITEMS = 20_000
ITEM_BLOCK = 8
#: The share of an item's own score that a passage must reach.
THRESHOLD = 0.6
#: The share of the word triples of the question, and of the answer, that must be in the passage.
OVERLAP = 0.6
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
LEAST_PASSAGE = 64


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The sorted distinct numbers; 32 bits sort much faster where they do."""
    if len(numbers) and numbers.max() < 2**31:
        numbers = numbers.astype(np.int32)
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[:len(numbers)]].astype(np.int64)


@dataclass
class Statistics:
    """What BM25 needs to know of all items: how many there are, their mean and greatest number of
    words, and how many of them have each of some terms (sorted)."""

    items: int
    mean: float
    most: int
    terms: np.ndarray
    having: np.ndarray


@dataclass
class Index:
    """BM25 weights of items, as shares of each item's own score.

    Where they are only a part of all items, ``of_all`` makes their weights the
    same as in one index of all.
    """

    texts: list[str]
    items: list[int]
    of_all: Statistics | None = None
    terms: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        data, bounds = units.utf8(pa.array(self.texts, pa.string()))
        _, _, value, first = units.words(_plain(data), bounds)
        size = np.diff(first)
        item = np.repeat(np.arange(len(size)), size)
        self.terms, term = np.unique(value, return_inverse=True)
        pair, count = np.unique(term * len(size) + item, return_counts=True)
        term, item = np.divmod(pair, max(len(size), 1))
        known = self.of_all or Statistics(len(size), size.mean(), size.max(initial=0), self.terms,
                                          np.bincount(term, minlength=len(self.terms)))
        having = known.having[np.searchsorted(known.terms, self.terms)]
        rare = np.maximum(np.log((known.items - having + 0.5) / (having + 0.5)), 0.05)
        usual = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / max(known.mean, 1))
        weight = rare[term] * count * (SATURATION + 1) / (count + usual[item])
        weight /= np.bincount(item, weight, minlength=len(size))[item]
        # postings by term: the item and its weight
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.item, self.weight = item, weight.astype(np.float32)
        block = item // ITEM_BLOCK
        head = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])))
        self.block, self.block_most = block[head], np.maximum.reduceat(self.weight, head)
        self.first_block = np.searchsorted(term[head], np.arange(len(self.terms) + 1))
        self.most = np.maximum.reduceat(self.weight, self.first[:-1])
        self.passage = max(LEAST_PASSAGE, int(known.most))
        self.parts = [self._triples(t) for t in self.texts]

    @staticmethod
    def _triples(text: str) -> list[np.ndarray]:
        """Word triples of the question and of the answer: what follows the last question mark
        or line break, or else the last third."""
        cut = max(text.rstrip().rfind("?"), text.rstrip().rfind("\n")) + 1
        words = text.split()
        halves = [text[:cut], text[cut:]] if cut else \
            [" ".join(words[:-len(words) // 3]), " ".join(words[-len(words) // 3:])]
        data, bounds = units.utf8(pa.array(halves))
        _, _, value, first = units.words(_plain(data), bounds)
        return [units.runs(v, min(3, len(v))) if len(v) else v
                for v in (value[first[0]:first[1]], value[first[1]:])]

    def _spread(self, term: np.ndarray, owner: np.ndarray, first: np.ndarray):
        """The postings of each term, with the term's owner."""
        size = first[term + 1] - first[term]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(first[term], size) + at, np.repeat(owner, size)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """(text, item, score, question overlap, answer overlap) of all confirmed passages."""
        data, bounds = units.utf8(texts)
        _, _, value, first = units.words(_plain(data), bounds)
        count = np.diff(first)
        text = np.repeat(np.arange(len(texts)), count)
        # parts of `passage` words; each passage is a part and the one after it
        parts = np.concatenate([[0], np.cumsum(np.maximum(-(-count // self.passage), 1))])
        part = parts[text] + (np.arange(len(value)) - first[text]) // self.passage
        at = np.minimum(np.searchsorted(self.terms, value), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[at] == value)
        pair = _distinct(part[known] * len(self.terms) + at[known])
        part, term = np.divmod(pair, len(self.terms))
        bound = np.bincount(part, self.most[term], minlength=parts[-1] + 1)
        follows = np.ones(parts[-1] + 1, dtype=bool)  # a part that continues its text
        follows[parts] = False
        hopeful = bound[:-1] + bound[1:] * follows[1:] >= THRESHOLD
        own, before = hopeful[part], follows[part] & hopeful[part - 1]
        # a term counts once in a passage
        pair = _distinct(np.concatenate([pair[own], pair[before] - len(self.terms)]))
        owner, term = np.divmod(pair, len(self.terms))
        # blocks of items that can reach the threshold
        blocks = int(self.block.max(initial=0)) + 1
        place, passage = self._spread(term, owner, self.first_block)
        key, which = np.unique(passage * blocks + self.block[place], return_inverse=True)
        good = key[np.bincount(which, self.block_most[place], minlength=len(key)) >= THRESHOLD - 1e-4]
        # the items of these blocks
        live = np.isin(owner, good // blocks)
        place, passage = self._spread(term[live], owner[live], self.first)
        inside = np.isin(passage * blocks + self.item[place] // ITEM_BLOCK, good)
        place, passage = place[inside], passage[inside]
        key, which = np.unique(passage * len(self.items) + self.item[place], return_inverse=True)
        score = np.bincount(which, self.weight[place], minlength=len(key))
        key, score = key[score >= THRESHOLD - 1e-4], score[score >= THRESHOLD - 1e-4]
        rows = []
        for k, s in zip(key, score):
            passage, item = divmod(int(k), len(self.items))
            row = int(np.searchsorted(parts, passage, "right")) - 1
            lo = first[row] + (passage - parts[row]) * self.passage
            words = value[lo:min(lo + 2 * self.passage, first[row + 1])]
            shares = [1.0 if not len(t) else float(np.isin(t, self._runs(words, t, item)).mean())
                      for t in self.parts[item]]
            if min(shares) >= OVERLAP:
                rows.append((row, self.items[item], float(s), *shares))
        return tuple(map(np.array, zip(*rows))) if rows else ()

    def _runs(self, words: np.ndarray, triples: np.ndarray, item: int) -> np.ndarray:
        short = len(triples) == 1  # a part of one to three words
        return np.concatenate([units.runs(words, k) for k in ((1, 2, 3) if short else (3,))])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(part, text) -> (part, size, terms): an item's number of words and its distinct terms."""
    for batch in batches:
        data, bounds = units.utf8(batch.column("text"))
        _, _, value, first = units.words(_plain(data), bounds)
        terms = [np.unique(value[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(np.diff(first)),
                                          pa.array(terms, pa.list_(pa.int64()))], ["part", "size", "terms"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each benchmark item
    found in a text.

    ``score`` is the BM25 score of the best passage as a share of the item's
    own.  NULL or empty texts and items match nothing; equal items are all found.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.trim("text") != "")
    indexes = -(-items.count() // (MOST_ITEMS // 2)) or 1
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)).alias("part")
    counted = items.select(part, "text").mapInArrow(_item_terms, "part long, size long, terms array<long>")
    sizes = counted.agg(F.count("*"), F.avg("size"), F.max("size")).first()
    terms = counted.select("part", F.explode("terms").alias("term"))
    having = terms.groupBy("term").agg(F.count("*").alias("having"))

    def found(k: int, rows: list) -> DataFrame:
        own = having.join(terms.where(F.col("part") == k), "term", "left_semi").toArrow()
        term, count = (own.column(c).to_numpy() for c in ("term", "having"))
        order = np.argsort(term.view(np.uint64))
        index = spark.sparkContext.broadcast(Index(
            [r["text"] for r in rows], [r["item_id"] for r in rows],
            Statistics(*sizes, term.view(np.uint64)[order], count[order])))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in units.slices(batch, "text", 1 << 20):
                    if hits := index.value.search(part.column("text")):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(hits[0])),
                             pa.array(hits[1].tolist(), pa.int64()), *map(pa.array, hits[2:])],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        return docs.mapInArrow(run, schema)

    parts = []
    for k in range(indexes):  # a part holds MOST_ITEMS / 2 items on average
        rows = items.where(part == k).collect()
        if rows:
            parts.append(found(k, rows))
    if not parts:
        return spark.createDataFrame([], schema)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return reduce(DataFrame.union, parts).groupBy("doc_id", "item_id").agg(best) \
        .select("doc_id", "item_id", "best.*")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains benchmark items, with the items."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
