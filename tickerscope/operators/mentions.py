"""Whole-word alias matching between watched companies and article texts.

An article mentions a company when ``' ' + normalized title + ' '`` or
``' ' + normalized body + ' '`` contains ``' ' + alias + ' '`` for one of the
company's normalized aliases.  A phrase never spans title and body.

``contains`` is a theta join that Catalyst cannot turn into an equi-join, so
the join is written as one: every alias is keyed by one of its words (the
longest, usually the rarest), every article is exploded into its distinct
words, the two meet on that word, and the candidate is confirmed with the
padded ``contains`` test.  Any true mention holds the key word as a whole
word, so nothing is lost; a common word costs candidates, not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.text import normalize_name, pad_spaces
from tickerscope.operators.sizing import fits_broadcast

ALIAS_COLUMNS = ("Company_Name", "Alternative_Company_Name_1", "Alternative_Company_Name_2")


def company_aliases(watchlist: DataFrame) -> DataFrame:
    """Distinct (Company_Name, alias) over all watchlist rows.

    The name and both alternatives are candidates; NULL and 'N/A' are
    dropped, the rest normalized, and values that normalize to '' dropped.
    """
    raw = watchlist.select(
        "Company_Name",
        F.explode(F.array(*[F.col(c) for c in ALIAS_COLUMNS])).alias("raw"))
    usable = raw.where(F.col("raw").isNotNull() & (F.col("raw") != "N/A"))
    norm = usable.select("Company_Name", normalize_name("raw").alias("alias"))
    return norm.where(F.col("alias") != "").distinct()


def keyed_aliases(aliases: DataFrame) -> DataFrame:
    """Adds ``key_word``: the alias's longest word (ties: first in order)."""
    words = F.split(F.col("alias"), " ")
    ranked = F.sort_array(F.transform(words, lambda w: F.struct((-F.length(w)).alias("l"),
                                                                 w.alias("w"))))
    return aliases.withColumn("key_word", F.element_at(ranked, 1)["w"])


def normalized_texts(articles: DataFrame) -> DataFrame:
    """Adds space-padded normalized title and body; NULL text counts as ''."""
    return (articles
            .withColumn("_title", pad_spaces(normalize_name(F.coalesce(F.col("title"), F.lit("")))))
            .withColumn("_body", pad_spaces(normalize_name(F.coalesce(F.col("body"), F.lit(""))))))


def _article_words(texts: DataFrame) -> DataFrame:
    words = F.array_distinct(F.concat(F.split(F.trim(F.col("_title")), " "),
                                      F.split(F.trim(F.col("_body")), " ")))
    return texts.withColumn("_word", F.explode(words))


def match_mentions(articles: DataFrame, aliases: DataFrame,
                   carry: Sequence[str] = (), broadcast_max_rows: int = 500_000,
                   combine: bool = True, key_word_max_rows: int = 5_000_000) -> DataFrame:
    """(Company_Name, article_id, in_title, in_body, *carry), one row per pair.

    ``articles`` needs article_id, title and body (plus the ``carry``
    columns, which must be equal for equal article_id); identical repeated
    articles give one row.  When the alias table is proven small it is
    broadcast and the texts never leave their scan task; otherwise the
    article words are first cut to the aliases' key words, the word join
    shuffles only (article_id, word), and the texts are joined back by
    article_id for confirmation (AQE splits a hot word's partition).  ``combine=False`` returns the
    confirmed (alias-level) rows before the per-pair aggregation.
    """
    keyed = keyed_aliases(aliases).select("Company_Name", "alias", "key_word")
    padded_alias = pad_spaces(F.col("alias"))
    texts = normalized_texts(articles.select("article_id", "title", "body", *carry))

    if fits_broadcast(keyed, broadcast_max_rows):
        words = _article_words(texts)
        cand = words.join(F.broadcast(keyed), words["_word"] == keyed["key_word"])
    else:
        # Only words that key some alias leave the scan task: the distinct key
        # words (bounded by the vocabulary) filter the exploded words map-side.
        key_words = keyed.select(F.col("key_word").alias("_word")).distinct()
        key_words = F.broadcast(key_words) if fits_broadcast(key_words, key_word_max_rows) \
            else key_words
        words = _article_words(texts.select("article_id", "_title", "_body")) \
            .select("article_id", "_word").join(key_words, "_word", "left_semi").distinct()
        hits = words.join(keyed, words["_word"] == keyed["key_word"]) \
            .select("article_id", "Company_Name", "alias")
        cand = hits.join(texts.dropDuplicates(["article_id"]), "article_id")

    flagged = cand.select(
        "Company_Name", "article_id", *carry,
        F.col("_title").contains(padded_alias).alias("in_title"),
        F.col("_body").contains(padded_alias).alias("in_body"),
    ).where(F.col("in_title") | F.col("in_body"))
    if not combine:
        return flagged
    agg = [F.bool_or("in_title").alias("in_title"), F.bool_or("in_body").alias("in_body")]
    agg += [F.any_value(c).alias(c) for c in carry]
    return flagged.groupBy("Company_Name", "article_id").agg(*agg)
