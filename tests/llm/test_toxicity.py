"""The classifier chain on texts made up for the test, with invented insults."""

import random

import numpy as np
import pyarrow as pa

from tickerscope.llm import toxicity


def made_up(n, seed):
    """Texts with labels: bad ones contain made-up insults, and are of low quality more often."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts, labels = [], []
    for _ in range(n):
        text, low = pick.choices(words, k=pick.randint(5, 80)), pick.random() < 0.3
        toxic = pick.random() < (0.5 if low else 0.1)
        text += pick.choices(["blorp", "Snerk!", "gruff"], k=2) * toxic + ["click", "here"] * low
        pick.shuffle(text)
        texts.append(" ".join(text))
        labels.append((int(low), int(toxic)))
    return texts, np.array(labels)


def test_held_out_accuracy():
    texts, labels = made_up(1500, 1)
    value, text = toxicity.word_lists(pa.array(texts))
    words, at = np.unique(value, return_inverse=True)
    chain = toxicity.fit_chain(words, at, text, labels)
    fresh, truth = made_up(500, 2)
    found = chain.predict(pa.array(fresh)) > 0.5
    assert (found == truth).mean(0).min() > 0.97
    assert len(chain.models[1].more) == 1  # the later model sees the earlier category


def test_whole_job_and_odd_rows(spark):
    texts, labels = made_up(600, 3)
    docs = spark.createDataFrame([*enumerate(texts), (700, None), (701, ""), (None, texts[0]),
                                  (702, "blorp " * 50_000)], "doc_id long, text string")
    marks = spark.createDataFrame(
        [(i, 1 - int(a), int(b)) for i, (a, b) in enumerate(labels)] + [(700, None, 1), (5, 1, None)],
        "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, marks)
    got = toxicity.score(docs.withColumnRenamed("doc_id", "toxic"), chain).collect()
    assert len(got) == 604
    got = {r["doc_id"]: r["toxic"] > 0.5 for r in toxicity.score(docs, chain).collect()}
    assert got[702] and not got[700] and not got[701]
    assert np.mean([got[i] == bool(t) for i, (_, t) in enumerate(labels)][1:]) > 0.97


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chain = toxicity.train(docs, marks)
    assert toxicity.score(docs, chain).first()["toxic"] < 0.5
    assert toxicity.score(docs.limit(0), chain).count() == 0
