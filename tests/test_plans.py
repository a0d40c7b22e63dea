"""Physical plans stay in the JVM and never pair rows by a cartesian product."""

import inspect

import pytest

from tickerscope import jobs
from tickerscope.plans import news
from tickerscope.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "MapInPandas")

JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]]


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian_operators(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_flagship_filters_reach_the_scan(spark, sf_small):
    plan = jobs.watchlist_news_top100(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-31)" in plan
    assert "WindowGroupLimit" in plan and "BroadcastHashJoin" in plan
    assert "source_rank_percentile" not in plan and "collected_at" not in plan


def test_every_article_scan_is_cut_to_the_window(spark, sf_small):
    t = Tables(spark, sf_small)
    for job in (news.article_previews, news.refresh_news_from_articles):
        plan = job(t.watchlist, t.blacklist, t.articles)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet [article_id" in line]
        assert len(scans) >= 2 and all("GreaterThanOrEqual(date," in line for line in scans)
