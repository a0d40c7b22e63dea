"""Fingerprints of texts made up here: equal, slightly changed and unrelated."""

import random

from pyspark.sql import functions as F

from tickerscope.llm import fingerprints as fp


def made_up(n=300, seed=4):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=4)) for _ in range(400)]
    return [" ".join(pick.choices(words, k=pick.randint(30, 60))) for _ in range(n)]


def test_likeness(spark):
    texts = made_up()
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [*enumerate(texts), (900, texts[0].upper() + "!"), (901, near), (902, None), (903, ""),
            (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("x"))
    marked = fp.fingerprint(docs).select("doc_id", "fingerprint")
    prints = {r[0]: r[1] for r in marked.collect()}
    assert prints[0] == prints[900] == prints[None] and prints[902] == prints[903]
    like = lambda i: spark.createDataFrame([(prints[0], prints[i])], "a array<long>, b array<long>") \
        .select(fp.likeness(F.col("a"), F.col("b"))).first()[0]
    assert like(901) > 0.5 > 0.2 > max(like(i) for i in range(1, 6))


def test_texts_without_lexicon_terms_differ(spark):
    rows = [*enumerate(made_up()), (900, "rare"), (901, "seldom seldom"), (902, "Seldom!"), (903, ""),
            (904, "one other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # every word of these texts is in one document or two, which is rarer than the band
    marked = fp.fingerprint(docs, (0.5, 4.0)).where("doc_id >= 900").select("doc_id", "fingerprint")
    prints = {r[0]: r[1] for r in marked.collect()}
    assert prints[901] == prints[902]
    assert len({tuple(prints[i]) for i in (900, 901, 903, 904)}) == 4
    pair = spark.createDataFrame([(prints[900], prints[901])], "a array<long>, b array<long>")
    assert pair.select(fp.likeness(F.col("a"), F.col("b"))).first()[0] == 0


def test_next_document(spark, monkeypatch):
    rows = [(i * i, f"text {i}") for i in range(50)] + [(None, "none"), (9, "text 3"), (9, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    for edges in (1, 7, 1000):
        monkeypatch.setattr(fp, "EDGES", edges)
        monkeypatch.setattr(fp, "max", lambda a, b: edges, raising=False)
        got = {(r["doc_id"], r["text"]): r["next"] for r in fp.with_next(docs, "text").collect()}
        assert fp.with_next(docs, "text").count() == len(rows)
        for a, b in zip(order, [*order[1:], order[0]]):
            if 9 not in (a[0], b[0]):
                assert got[a] == b[1], (edges, a)


def test_edited_text(spark):
    docs = spark.createDataFrame([(3, "abcdé"), (2, "x"), (1, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in fp.edited_fingerprints(docs).collect()}
    assert [got[i]["edited"] for i in (3, 2, 1)] == ["abcx", "x", ""]
    assert got[3]["n_chars"] == 5
    assert fp.edited_fingerprints(docs.limit(0)).count() == 0
