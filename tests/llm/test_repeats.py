"""Repeated strings and word sequences against brute force, on texts made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerscope.llm import bwt, suffix_trees
from tickerscope.llm.repeats import Windows


def made_up_texts(seed=5, alphabet="abé \n"):
    pick = random.Random(seed)
    passages = ["".join(pick.choices(alphabet, k=pick.randint(5, 60))) for _ in range(8)]
    rows = [(i, "".join(pick.choices([*passages, "x", "y z"], k=pick.randint(0, 8))))
            for i in range(1, 60)]
    return [*rows, (60, None), (61, ""), (62, rows[3][1]), (63, "a " * 400), (64, "a " * 400),
            (None, rows[5][1]), (70, rows[7][1]), (70, rows[7][1])]


def brute(rows, length, by_word, within):
    split = (lambda t: [w for w in t.encode().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
                        .split(b" ") if w]) if by_word else (lambda t: list(t.encode()))
    texts = sorted({(2**63 if i is None else i, t or "") for i, t in rows})
    seen, out = {}, {}
    for i, t in texts:
        units = split(t)
        for s in range(len(units) - length + 1):
            seen.setdefault(tuple(units[s:s + length]), (i, s))
    for i, t in texts:
        units = split(t)
        gone = [False] * len(units)
        for s in range(len(units) - length + 1):
            first = seen[tuple(units[s:s + length])]
            if first < (i, s) if within else first[0] < i:
                gone[s:s + length] = [True] * length
        kept = [u for u, g in zip(units, gone) if not g]
        kept = b" ".join(kept) if by_word else bytes(kept)
        spans = sum(g and not h for g, h in zip(gone, [False, *gone]))
        out[None if i == 2**63 else i] = (len(units), sum(gone), spans, kept.decode("latin1"))
    return out


@pytest.mark.parametrize("module, windows", [
    (bwt, Windows(False, 12, 4, True)), (bwt, Windows(False, 9, 8, True)), (bwt, Windows(False, 5, 3, True)),
    (suffix_trees, Windows(True, 4, 2, False))])
def test_same_as_brute_force(spark, module, windows):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string") \
        .withColumn("place", F.lit("clash")).withColumn("anchor", F.lit(1)).repartition(3)
    run = bwt.remove_repeated_strings if module is bwt else suffix_trees.remove_repeated_words
    got = run(docs, windows, summary=lambda k: F.decode(k, "ISO-8859-1"))
    want = brute(rows, windows.length, windows.by_word, windows.within_text)
    got = got.collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == want


@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_row_keeps_the_first_place(spark, parts):
    passage = "one two three four five six seven"
    rows = [(1, passage), (1, passage), (2, f"before {passage} after"), (3, f"{passage} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    for run, windows in ((bwt.remove_repeated_strings, Windows(False, 12, 4, True)),
                         (suffix_trees.remove_repeated_words, Windows(True, 4, 2, False))):
        got = run(docs, windows, summary=lambda k: F.decode(k, "ISO-8859-1")).collect()
        assert len(got) == len(rows)
        assert {r[0]: tuple(r[1:]) for r in got} == \
            brute(rows, windows.length, windows.by_word, windows.within_text)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bwt.remove_repeated_strings(docs).count() == 0
    assert suffix_trees.remove_repeated_words(docs).count() == 0


def test_large_partitions_are_divided_by_longer_prefixes():
    pick = np.random.default_rng(1)
    words = pick.integers(0, 2, 5000).astype(np.uint64)
    suffixes = np.arange(4990)
    parts = list(suffix_trees.partitions(words, suffixes, 8, most=100))
    assert sorted(np.concatenate([p for p, _ in parts])) == list(suffixes)
    assert all(len(p) <= 200 or depth == 8 for p, depth in parts)
    assert max(depth for _, depth in parts) > 3
    where = {}
    for i, (part, _) in enumerate(parts):
        for s in part:
            assert where.setdefault(tuple(words[s:s + 8]), i) == i


def test_transform_sorts_all_suffixes():
    pick = random.Random(2)
    texts = [bytes(pick.choices(b"ab", k=pick.randint(0, 30))) for _ in range(50)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    _, common, spot = bwt.transform(data.astype(int), bounds[1:], np.diff(bounds), 1, 10)
    suffixes = sorted((t[i:], n) for n, t in enumerate(texts) for i in range(len(t) + 1))
    order = sorted(range(len(texts)), key=lambda i: (texts[i], spot[i]))
    assert [spot[i] for i in order] == sorted(spot)
    for i, t in enumerate(texts):
        assert suffixes[spot[i]][0] == t
    for a, b, c in zip(suffixes, suffixes[1:], common[1:]):
        same = next((k for k, (x, y) in enumerate(zip(a[0], b[0])) if x != y),
                    min(len(a[0]), len(b[0])))
        assert min(same, 10) == c


