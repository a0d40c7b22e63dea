"""Importance draws of made-up texts against a plain calculation."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from tickerscope.llm.resampling import Draw, importance_draw


def words(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text, rule):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in range(rule.shortest, rule.longest + 1)
            for i in range(len(w) - n + 1)]


def plain(docs, target, rule):
    bucket = lambda f: crc32(f.encode()) % rule.buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t, rule))
    t = Counter(bucket(f) for x in target for f in features(x, rule))
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + rule.buckets) / ((s[b] + 1) * (t.total() + rule.buckets))))
    rows = []
    for i, text in docs:
        own = features(text, rule)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(sha256(f"{rule.seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= rule.least_words]
    best = sorted(able, key=lambda r: (-r[3], r[0] is None, r[0]))[:rule.percent * len(able) // 100]
    rank = {r: k for k, r in enumerate(best, 1)}
    return sorted(((*r, rank.get(r)) for r in rows), key=str)


def made_up():
    pick = random.Random(5)
    vocabulary = [f"Word{i}" for i in range(80)] + ["Äther", "naïve", "42", "x_y", "don't", "東京"]
    some = lambda k: "".join(w + pick.choice([" ", ", ", "\n\n", "--"]) for w in pick.choices(vocabulary, k=k))
    docs = [(i, some(pick.choice([0, 3, 19, 20, 21, 60]))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " .,\t"), (None, some(30)), (1003, "long " * 50_000)]
    return docs, [some(25) for _ in range(10)] + [None, ""]


@pytest.mark.parametrize("rule", [Draw(), Draw(shortest=1, longest=3, buckets=97, percent=37, least_words=4)])
def test_same_as_plain_calculation(spark, rule):
    docs, target = made_up()
    # extra columns, some named like those that are computed
    rows = spark.createDataFrame([(i, t, 1, 2.0) for i, t in docs],
                                 "doc_id long, text string, score int, able double")
    got = importance_draw(rows, spark.createDataFrame([(t, 7) for t in target], "text string, doc_id int"), rule)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, rule)


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten " * 2
    docs = spark.createDataFrame([(1, text)] * 20, "doc_id long, text string")
    none = docs.limit(0)
    ranks = [r["rank"] for r in importance_draw(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 20
    assert importance_draw(none, docs).count() == 0
    assert importance_draw(docs, none).count() == 20
