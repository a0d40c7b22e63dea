"""Toxic texts by a chain of linear classifiers.

The chain predicts one category after another.  A later model sees, beside the
words of a text, how likely the earlier categories are.  It learns from
probabilities that models give for texts they were not trained on, since those
for their own training texts would look surer than they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.llm import units

#: Labelled texts that the models are fitted on, the ones with the least hash of doc_id.
SAMPLE = 10_000
#: A word is used if this many standard errors tell its texts' share of the label from chance.
LEAST_SURE = 3.0
FOLDS = 4
PENALTY = 1e-3
STEPS = 60
#: Clean texts score just below one half, toxic ones mostly near one.
LEAST_PROBABILITY = 0.57
CATEGORIES = ("low_quality", "toxic")


def _plain(data: np.ndarray) -> np.ndarray:
    """Lower case, with white space for punctuation, so that ``Word!`` is ``word``."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(33, 128) if not chr(b).isalnum()]] = 32
    return table[data]


def word_lists(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word hashes of all texts, and the text that each belongs to."""
    data, bounds = units.utf8(texts)
    _, _, value, first = units.words(_plain(data), bounds)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], text[new]


@dataclass
class Linear:
    """Logistic regression on the presence of words and on some numbers."""

    words: np.ndarray
    weights: np.ndarray
    more: np.ndarray
    intercept: float

    def predict(self, value: np.ndarray, text: np.ndarray, more: np.ndarray) -> np.ndarray:
        """The probability for each row of ``more``."""
        at = np.minimum(np.searchsorted(self.words, value), len(self.words) - 1)
        weight = np.where(self.words[at] == value, self.weights[at], 0.0)
        score = np.bincount(text, weight, minlength=len(more)) + more @ self.more + self.intercept
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_linear(words: np.ndarray, at: np.ndarray, text: np.ndarray, more: np.ndarray,
               label: np.ndarray) -> Linear:
    """Fit by accelerated gradient steps; every word is weighed by how rare it is.

    Text ``text[i]`` has the word ``words[at[i]]``; ``words`` is sorted.
    """
    counts = np.bincount(at, minlength=len(words))
    positive = label.mean() if len(label) else 0.0
    excess = np.bincount(at, label[text], minlength=len(words)) - counts * positive
    sure = excess ** 2 > LEAST_SURE ** 2 * (counts * positive * (1 - positive) + 1)
    if not sure.any():
        words = np.zeros(1, np.uint64)
        at, text = at[:0], text[:0]
    else:
        used = sure[at]
        at, text, words = (np.cumsum(sure) - 1)[at[used]], text[used], words[sure]
    n, k = len(label), len(words)
    scale = 1 / np.sqrt(np.maximum(np.bincount(at, minlength=k), 1) / max(n, 1))
    scale = np.minimum(scale, 30)
    if positive in (0.0, 1.0):  # one kind of label only: a constant
        return Linear(words, np.zeros(k), np.zeros(more.shape[1]), 30.0 if positive else -30.0)
    balance = np.where(label > 0, 0.5 / positive, 0.5 / (1 - positive))

    def forth(x: np.ndarray) -> np.ndarray:
        return np.bincount(text, (x[:k] * scale)[at], minlength=n) + more @ x[k:-1] + x[-1]

    def back(error: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(at, error[text], minlength=k) * scale,
                               error @ more, [error.sum()]])

    steep = np.ones(k + more.shape[1] + 1)
    for _ in range(8):  # the steepest direction sets the length of a step
        steep = back(balance * forth(steep / np.linalg.norm(steep))) / n
    rate = 1 / (0.3 * np.linalg.norm(steep) + PENALTY)
    weights, ahead, previous = (np.zeros(len(steep)) for _ in range(3))
    for step in range(1, STEPS + 1):
        error = balance * (1 / (1 + np.exp(-np.clip(forth(ahead), -30, 30))) - label) / n
        slope = back(error)
        slope[:-1] += PENALTY * ahead[:-1]
        weights = ahead - rate * slope
        ahead = weights + (step - 1) / (step + 2) * (weights - previous)
        previous = weights
    return Linear(words, weights[:k] * scale, weights[k:-1], float(weights[-1]))


@dataclass
class Chain:
    """One model for each category, in order."""

    models: list[Linear]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """A probability for each text and category."""
        value, text = word_lists(texts)
        known = np.empty((len(texts), 0))
        for model in self.models:
            known = np.column_stack([known, model.predict(value, text, known)])
        return known


def fit_chain(words: np.ndarray, at: np.ndarray, text: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit the models on texts with one column of 0/1 labels for each category.

    Text ``text[i]`` has the word ``words[at[i]]``; ``words`` is sorted.
    """
    fold = np.arange(len(labels)) % FOLDS
    known, models = np.empty((len(labels), 0)), []
    for label in labels.T.astype(float):
        models.append(fit_linear(words, at, text, known, label))
        unseen = np.empty(len(labels))
        for k in range(FOLDS):
            mine, rest = fold == k, np.flatnonzero(fold != k)
            others = ~mine[text]
            model = fit_linear(words, at[others], (np.cumsum(~mine) - 1)[text[others]],
                               known[rest], label[rest])
            unseen[mine] = model.predict(words[at], text, known)[mine]
        known = np.column_stack([known, unseen])
    return Chain(models)


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(example, text) -> (example, word), one row for each distinct word of a text."""
    for batch in batches:
        for part in units.slices(batch, "text", 1 << 20):
            value, text = word_lists(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("example").take(pa.array(text)), pa.array(value.view(np.int64))], ["example", "word"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Chain:
    """Fit the chain on at most ``sample`` labelled texts: low quality first, then toxicity.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows with a NULL are left out.
    Texts of one doc_id are one example, and one without a text has no words.  Texts are cut into words
    where they are stored; the driver gets the examples of each word that has more than three,
    since rarer ones can't tell anything from chance.
    """
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic")  # over the sample only
    chosen = labels.select("doc_id", "quality", "toxic").dropna() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(sample) \
        .withColumn("example", F.row_number().over(order) - 1)
    examples = chosen.orderBy("example").toArrow()
    postings = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "example")), "doc_id") \
        .select("example", "text").mapInArrow(_words_of, "example int, word long") \
        .groupBy("word").agg(F.collect_set("example").alias("examples")).where(F.size("examples") > 3).toArrow()
    words = postings.column("word").to_numpy().view(np.uint64)
    lists = postings.column("examples").combine_chunks()
    rank = np.empty(len(words), dtype=np.int32)
    rank[np.argsort(words)] = np.arange(len(words), dtype=np.int32)
    at = np.repeat(rank, lists.value_lengths().to_numpy(False)) if len(words) else rank
    text = lists.flatten().to_numpy(False).astype(np.int32)
    low = 1 - examples.column("quality").to_numpy()
    return fit_chain(np.sort(words), at, text, np.column_stack([low, examples.column("toxic").to_numpy()]))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add the probabilities ``low_quality`` and ``toxic`` to rows with a ``text``,
    in place of columns that have these names already.  A NULL text counts as empty."""
    docs = docs.drop(*CATEGORIES)
    shared = docs.sparkSession.sparkContext.broadcast(chain)  # as large as the sample's words
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 20):
                found = shared.value.predict(part.column(names.index("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found.T)],
                                                 [*names, *CATEGORIES])
    fields = ", ".join(f"{c} double" for c in CATEGORIES)
    added = docs.sparkSession.createDataFrame([], fields).schema
    return docs.mapInArrow(run, type(docs.schema)([*docs.schema, *added]))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each category for every document, and whether it is toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    chain = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, chain).select("doc_id", *(F.col(c).alias(f"p_{c}") for c in CATEGORIES),
                                     (F.col("toxic") > LEAST_PROBABILITY).alias("toxic"))
