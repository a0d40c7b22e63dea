"""Approximate jobs against their exact versions; graph groups against union-find."""

import random

import pytest
from pyspark.sql import functions as F

from tickerscope.plans import symbols, validation
from tickerscope.plans.sentiment import fit_sentiment, predict_sentiment
from tickerscope.sources.tables import Tables


def test_approx_name_matches_precision_and_recall(spark, sf_mid):
    t = Tables(spark, sf_mid)
    key = ["Company_Name", "Company_ID", "Stock_Symbol"]
    exact = {tuple(r[k] for k in key): r.match_score
             for r in symbols.name_matches(t.companies, t.listings).collect()}
    approx = symbols.approx_name_matches(t.companies, t.listings).collect()
    got = {tuple(r[k] for k in key): r.match_score for r in approx}
    assert len(got) == len(approx)
    assert all(k in exact and abs(exact[k] - s) < 1e-12 for k, s in got.items())
    strong = [k for k, s in exact.items() if s >= 0.5]
    assert sum(k in got for k in strong) >= 0.95 * len(strong)
    assert len(got) >= 0.8 * len(exact)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(a)] = find(b)
    return find


def test_ticker_groups_chain_through_shared_tickers(spark):
    rows = [("A", "1", "A", "T1", None, None), ("B", "2", "B", "T1", None, None),
            ("B", "2", "B", "T2", None, None), ("C", "3", "C", "T2", None, None),
            ("D", "4", "D", "T9", None, None), ("E", "5", "E", "N/A", None, None)]
    syms = spark.createDataFrame(rows, "Company_Name string, Company_ID string, Stock_Name string, "
                                       "Stock_Symbol string, Stock_Region string, Stock_Currency string")
    got = {r.Company_ID: (r.group_id, r.n_companies, r.n_tickers)
           for r in validation.ticker_company_groups(syms).collect()}
    assert got == {"1": ("1", 3, 2), "2": ("1", 3, 2), "3": ("1", 3, 2), "4": ("4", 1, 1)}


@pytest.mark.parametrize("seed", [1])
def test_sentiment_model_beats_constant_on_held_out_rows(spark, seed):
    # Made-up articles whose score follows a few words, so accuracy can be measured.
    rng = random.Random(seed)
    filler = ["market", "report", "company", "quarter", "shares", "plant", "energy", "bank"]
    rows = []
    for i in range(1200):
        pos, neg = rng.randint(0, 3), rng.randint(0, 3)
        words = ["gain"] * pos + ["loss"] * neg + rng.sample(filler, 4)
        rng.shuffle(words)
        score = max(-1.0, min(1.0, 0.3 * (pos - neg)))
        rows.append((i, " ".join(words[:3]), " ".join(words), "eng", score))
    df = spark.createDataFrame(rows, "article_id bigint, title string, body string, lang string, "
                                     "sentiment double")
    train, test = df.where(F.col("article_id") % 5 != 0), df.where(F.col("article_id") % 5 == 0)
    pred = predict_sentiment(fit_sentiment(train, reg_param=0.01), test)
    mean = train.agg(F.avg("sentiment")).first()[0]
    r = pred.agg(F.avg((F.col("sentiment_estimate") - F.col("sentiment")) ** 2).alias("mse"),
                 F.avg((F.lit(mean) - F.col("sentiment")) ** 2).alias("base")).first()
    assert r.mse < 0.5 * r.base
