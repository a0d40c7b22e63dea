"""Near-duplicate groups of made-up texts against all pairs."""

import random

import pytest

from tickerscope.llm import near_duplicates
from tickerscope.llm.near_duplicates import Likeness, _rest, near_duplicate_groups, without_near_duplicates


def shingles(text):
    table = {i: i + 32 for i in range(65, 91)} | {i: 32 for i in range(9, 14)}
    words = [w for w in (text or "").translate(table).split(" ") if w]
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def made_up():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        base = pick.choices(words, k=pick.randint(20, 150))
        for _ in range(pick.choice([1, 2, 12])):
            copy = [w if pick.random() > 0.03 else pick.choice(words) for w in base]
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "a b", "A  b", "b a", None, "", " \n", "x" * 70_000]
    return list(enumerate(texts, 10))


def families():
    """Copies that are edited one after another, and texts from one template with words of their own."""
    pick = random.Random(6)
    texts, last = [], [f"w{i}" for i in range(120)]
    for i in range(60):
        last = [w if pick.random() > 0.012 else f"new{i}{pick.random()}" for w in last]
        texts.append(" ".join(last))
    for i in range(60):
        texts.append(" ".join([f"t{k}" for k in range(100)] + [f"own{i}-{k}" for k in range(pick.choice([9, 14]))]))
    return list(enumerate(texts))


@pytest.mark.parametrize("rows", [made_up(), families()])
def test_same_as_all_pairs(spark, rows):
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int")
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == \
        {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (None, "q r s t u v")],
                                 "doc_id long, text string")
    got = near_duplicate_groups(docs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 2, 4, False), (4, 2, 4, True), (None, 3, None, True)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three + " end"), (None, one + " end"),
            (None, two + " end"), (None, "q r s t u"), (None, "v w x y z"), (5, ""), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([
        (1, 37, 1, True), (1, 37, 1, False), (2, 37, 2, True), (2, 37, 2, True), (3, 38, 2, False),
        (None, 38, 1, False), (None, 38, 2, False), (None, 2, None, True), (None, 2, None, True),
        (5, 0, 5, True), (5, 0, 5, False), (6, 0, 6, True)], key=str)
    left = [(r["doc_id"], r["text"] or "") for r in without_near_duplicates(docs).collect()]
    assert sorted(left, key=str) == sorted(
        [(1, one), (2, two), (2, three), (None, "q r s t u"), (None, "v w x y z"), (5, ""), (6, "")], key=str)


def test_template_texts_are_not_paired_with_each_other(spark, tmp_path):
    def stored(frame, name):
        frame.write.parquet(str(tmp_path / f"{name}{len(list(tmp_path.iterdir()))}"))
        return frame
    for n in (100, 400):
        texts = spark.createDataFrame(
            [(i, " ".join([f"t{k}" for k in range(100)] + [f"own{i}-{k}" for k in range(20)])) for i in range(n)],
            "node long, text string")
        band = texts.selectExpr("node", "1L AS band", "node AS component")
        assert _rest(band, texts, Likeness(), stored).count() <= n


def test_copies_are_compared_with_few_others(spark, tmp_path, monkeypatch):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(300):  # made-up copies, each with three words of its own
        copy = list(words)
        for k in pick.sample(range(200), 3):
            copy[k] = f"own{i}-{k}"
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr(near_duplicates, "scratch_path",
                        lambda _, name: f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}")
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}
    compared = sum(spark.read.parquet(str(p)).count() for p in tmp_path.glob("pairs-*"))
    assert 0 < compared <= 12 * len(rows)
