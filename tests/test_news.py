from tickerscope.plans import news
from tickerscope.sources.tables import Tables

from helpers import assert_same_bag


def test_mention_join_shuffle_path_equals_broadcast_path(spark, sf_mid):
    from tickerscope.operators.mentions import company_aliases, match_mentions
    t = Tables(spark, sf_mid)
    arts = t.articles.select("article_id", "title", "body")
    aliases = company_aliases(t.watchlist)
    small = match_mentions(arts, aliases).collect()
    shuffled = match_mentions(arts, aliases, broadcast_max_rows=0, key_word_max_rows=0).collect()
    assert len(small) > 0
    assert_same_bag(small, shuffled)


def test_mention_rules_on_built_rows(spark):
    # Made-up watchlist and articles covering the whole-word rules.
    from tickerscope.operators.mentions import company_aliases, match_mentions
    watch = spark.createDataFrame(
        [("Acme Motors", "Acme", "ACM Group"), ("Globex", "", None), ("Müller & Söhne", None, "Mueller"),
         ("Acme Motors", "N/A", "acme-motors")],
        "Company_Name string, Alternative_Company_Name_1 string, Alternative_Company_Name_2 string")
    arts = spark.createDataFrame([
        (1, "ACME rises", None),
        (2, None, "News about (acme)'s plant"),
        (3, "Acmeology", "acmeology wins"),
        (4, "Shares of ACM", "Group results"),
        (5, "Acme and Globex", "globex"),
        (6, "Müller & Söhne", ""),
        (6, "Müller & Söhne", ""),
    ], "article_id bigint, title string, body string")
    got = {(r.Company_Name, r.article_id): (r.in_title, r.in_body)
           for r in match_mentions(arts, company_aliases(watch)).collect()}
    assert got == {("Acme Motors", 1): (True, False), ("Acme Motors", 2): (False, True),
                   ("Acme Motors", 5): (True, False), ("Globex", 5): (True, True),
                   ("Müller & Söhne", 6): (True, False)}


def _articles(spark, rows):
    import datetime as dt
    full = []
    for (aid, title, body, lang, dtype, src, day, ts) in rows:
        full.append((aid, title, body, lang, dtype, src, dt.date.fromisoformat(day),
                     dt.datetime.fromisoformat(ts) if ts else None, False, False, False, 50))
    return spark.createDataFrame(full, "article_id bigint, title string, body string, lang string, "
                                       "data_type string, source_uri string, date date, "
                                       "date_time timestamp, is_duplicate boolean, "
                                       "has_duplicate boolean, has_event boolean, "
                                       "source_rank_percentile int")


def test_search_window_language_type_and_blacklist(spark):
    # Made-up watchlist, blacklist and articles for the search rules.
    from tickerscope.plans import news
    watch = spark.createDataFrame([("Acme Motors", "Acme", None)],
                                  "Company_Name string, Alternative_Company_Name_1 string, "
                                  "Alternative_Company_Name_2 string")
    black = spark.createDataFrame([(" spam.example.com\t",), (None,), ("",)], "Source_URI string")
    arts = _articles(spark, [
        (1, "Acme", "", "eng", "news", "a.example.com", "2024-01-31", "2024-01-31 10:00:00"),
        (2, "Acme", "", "deu", "pr", "a.example.com", "2024-03-01", "2024-03-01 10:00:00"),
        (3, "Acme", "", "eng", "news", "a.example.com", "2024-01-30", "2024-01-30 10:00:00"),
        (4, "Acme", "", "eng", "news", "a.example.com", "2024-03-02", "2024-03-02 10:00:00"),
        (5, "Acme", "", "fra", "news", "a.example.com", "2024-02-10", "2024-02-10 10:00:00"),
        (6, "Acme", "", "eng", "blog", "a.example.com", "2024-02-10", "2024-02-10 10:00:00"),
        (7, "Acme", "", "eng", "news", "spam.example.com", "2024-02-10", "2024-02-10 10:00:00"),
        (8, "Acme", "", "eng", "news", "Spam.example.com", "2024-02-10", None),
        (9, "Acme", "", None, "news", "a.example.com", "2024-02-10", "2024-02-10 10:00:00"),
    ])
    got = {r.article_id: r.news_rank
           for r in news.watchlist_news_top100(watch, black, arts, "2024-03-01").collect()}
    assert got == {2: 1, 1: 2, 8: 3}


def test_top_100_ties_break_by_article_id(spark):
    # Made-up articles: 101 matches with one shared timestamp.
    from tickerscope.plans import news
    watch = spark.createDataFrame([("Acme", None, None)],
                                  "Company_Name string, Alternative_Company_Name_1 string, "
                                  "Alternative_Company_Name_2 string")
    black = spark.createDataFrame([("x.example.com",)], "Source_URI string")
    arts = _articles(spark, [(i, "acme news", "", "eng", "news", "a.example.com", "2024-02-20",
                              "2024-02-20 12:00:00") for i in range(1, 102)])
    got = news.watchlist_news_top100(watch, black, arts, "2024-03-01").collect()
    assert sorted(r.article_id for r in got) == list(range(1, 101))
    assert {r.article_id: r.news_rank for r in got}[1] == 1
