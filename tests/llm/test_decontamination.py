"""Benchmark items, made up for the test, hidden in texts of the same words."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickerscope.llm import decontamination as dc


def made_up(seed=1):
    pick = random.Random(seed)
    words = [f"w{int(pick.paretovariate(0.25)) % 4000}" for _ in range(20_000)]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(12, 40))) + "?\n"
              + " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(60)]
    texts, truth = [], set()
    for d in range(300):
        text = pick.choices(words, k=pick.randint(0, 500))
        if d % 5 == 0:
            i, item = pick.choice(items)
            at = pick.randint(0, len(text))
            text[at:at] = [item.upper() if d % 10 else item.replace(" ", ", ")]
            truth.add((d, i))
        texts.append((d, " ".join(text)))
    return items, texts, truth


def test_all_planted_items_are_found(spark, monkeypatch):
    items, texts, truth = made_up()
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, items[0][1])],
                                      "item_id long, text string")
    docs = spark.createDataFrame([*texts, (500, None), (501, items[1][1].split("?")[0])],
                                 "doc_id long, text string").withColumn("score", F.lit("x"))
    truth |= {(d, 92) for d, i in truth if i == 0}
    for most in (20_000, 40):
        monkeypatch.setattr(dc, "MOST_ITEMS", most)
        got = dc.contaminated(docs, benchmark).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == truth and len(got) == len(truth)
    assert dc.contaminated(docs.limit(0), benchmark).count() == 0
    assert dc.contaminated(docs, benchmark.limit(0)).count() == 0


def test_partly_quoted_items_score_the_same_in_one_index_and_in_four(spark, monkeypatch):
    items, texts, _ = made_up(3)
    pick = random.Random(4)
    quoted = []
    for d, text in texts:
        words = pick.choice(items)[1].split(" ")
        quoted.append((d, text + " " + " ".join(w for w in words if pick.random() < 0.93)))
    tables = (spark.createDataFrame(quoted, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    found = []
    for most in (20_000, 30):
        monkeypatch.setattr(dc, "MOST_ITEMS", most)
        found.append({(r["doc_id"], r["item_id"]): round(r["score"], 5) for r in dc.contaminated(*tables).collect()})
    assert found[0] == found[1] and 50 < len(found[0]) < 300


def test_no_passage_above_the_threshold_is_skipped(monkeypatch):
    """Scores of the pruned search are those of scoring every passage with every item."""
    items, texts, _ = made_up(2)
    monkeypatch.setattr(dc, "OVERLAP", 0.0)
    monkeypatch.setattr(dc, "THRESHOLD", 0.25)
    index = dc.Index([t for _, t in items], [i for i, _ in items])
    hits = index.search(pa.array([t for _, t in texts]))
    got = {}
    for row, item, score, *_ in zip(*hits):
        got[row, item] = max(score, got.get((row, item), 0))
    want = {}
    for row, (_, text) in enumerate(texts):
        data, bounds = dc.units.utf8(pa.array([text]))
        value = dc.units.words(dc._plain(data), bounds)[2]
        for lo in range(0, len(value), index.passage):
            term = np.flatnonzero(np.isin(index.terms, value[lo:lo + 2 * index.passage]))
            score = np.zeros(len(items))
            for t in term:
                a, b = index.first[t], index.first[t + 1]
                score[index.item[a:b]] += index.weight[a:b]
            for item in np.flatnonzero(score >= 0.2501):
                want[row, item] = max(score[item], want.get((row, item), 0))
    assert set(want) <= set(got)
    assert all(abs(got[k] - s) < 1e-5 for k, s in want.items())
