"""Connected components on long chains, hubs and odd edges."""

import random

from tickerscope.operators.components import bipartite_components, connected_components


def test_long_chain_is_one_group(spark):
    rows = [(f"c{i:04}", f"t{j}") for i in range(3000) for j in (i, i + 1)]
    random.Random(1).shuffle(rows)
    got = bipartite_components(spark.createDataFrame(rows, "c string, t string"), "c", "t")
    assert got.groupBy("group_id").count().collect() == [("c0000", 3000)]


def test_random_graph_hub_and_loops(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(400), pick.randrange(400)) for _ in range(250)]
    edges += [(1000, i) for i in range(1001, 1500)] + [(2000, 2000), (None, 5), (7, None)]
    got = {r[0]: r[1] for r in connected_components(
        spark.createDataFrame(edges, "x long, y long")).collect()}
    least = {n: n for e in edges if None not in e for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if None not in (a, b) and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert got == least


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
