"""Common lines of made-up texts against a plain count."""

import random
from collections import defaultdict

import pytest

from tickerscope.llm.lines import Rule, without_common_lines


def key(line):
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


def plain(docs, rule):
    place = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(place(i))
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < rule.least_chars
                or len(holders[key(x)]) < rule.copies or place(i) == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_up():
    pick = random.Random(8)
    common = [f"Subscribe to our newsletter no. {i}" for i in range(30)] + \
        ["short", "", "  ", "äöüäöüäöüäöüäöüäöüä", "äöüäöüäöüäöüäöüäöüäö"]  # 19 and 20 characters
    docs = []
    for i in range(200):
        lines = [pick.choice(["", " ", "\t\r"]) + pick.choice([str, str.upper])(x) for x in
                 pick.choices(common, k=pick.randint(0, 6))]
        lines += [f"a line of its own, number {i} {k}" for k in range(3)]
        pick.shuffle(lines)
        docs.append((i, "\n".join(lines)))
    everywhere = "All rights reserved, all of them."
    docs += [(i, f"{everywhere}\nx{i}\n{everywhere}") for i in range(500, 700)]
    docs += [(900, None), (901, ""), (902, "\n\n"), (903, common[0]), (None, common[0] + "\n" + common[1]),
             (None, common[2]), (3, common[3]), (904, "\n".join(common * 2_000))]
    return docs + docs[:5]


@pytest.mark.parametrize("rule", [Rule(), Rule(batches=5, runs_per_level=3), Rule(copies=2, batches=1)])
def test_same_as_plain_count(spark, rule):
    docs = made_up()
    rows = spark.createDataFrame([(t, i, 1, "x") for i, t in docs],
                                 "text string, doc_id long, place int, key string").repartition(7)
    got = sorted(map(tuple, without_common_lines(rows, rule).collect()), key=str)
    assert got == plain(docs, rule)


def test_no_documents(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
