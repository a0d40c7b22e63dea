"""Landed provider replies: reply choice, shape status and flattening.

Each reply row carries the request key and the raw JSON ``payload``.  The
shape of a payload decides its status, first rule that applies:

* ``no_response``  – NULL payload (or no reply row at all),
* ``malformed``    – not JSON (text after the object, single quotes and a bare
  NaN included), the JSON null, not an object, or the root (or an enclosing
  object) present with the wrong type,
* ``missing_root`` – a JSON object without the root (a quota notice),
* ``empty``        – the root holds no elements,
* ``ok``           – at least one element.

Payloads are decoded once with ``from_json`` into arrays/maps of element
text, so one bad element never hides its neighbours; elements are then
decoded on their own with all leaves read as text and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerscope.functions.numeric import decimal_text_value, digits_value, is_decimal_text
from tickerscope.operators.ranking import top_n_per_group

SYMBOL_SEARCH = "symbol_search"
DAILY_SERIES = "daily_series"
ARTICLE_SEARCH = "article_search"

SERIES_ROOT = "Time Series (Daily)"
ADJ_CLOSE = "5. adjusted close"
VOLUME = "6. volume"
MATCH_SCORE = "9. matchScore"

#: Symbol-search candidate fields, as the provider names them.
CANDIDATE_FIELDS = {
    "Stock_Symbol": "1. symbol",
    "Stock_Name": "2. name",
    "Stock_Type": "3. type",
    "Stock_Region": "4. region",
    "Stock_Currency": "8. currency",
}

#: Article fields read from an article-search element (all as text).
ARTICLE_FIELDS = ("uri", "title", "body", "lang", "url", "image", "date", "time", "dateTime",
                  "sentiment", "shares", "wgt", "source")


def _ddl_struct(fields) -> str:
    return "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">"


def chosen_replies(responses: DataFrame, kind: str | None = None, run_date=None) -> DataFrame:
    """The reply that counts per (kind, run_date, request_key).

    The latest ``received_at`` wins, ties going to the higher response_id;
    identical landed copies collapse to one row.  ``row_number() <= 1`` gets
    a partial limit before the shuffle, so a key with many retries is cut
    down map-side.
    """
    df = responses
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date).cast("date"))
    order = [F.col("received_at").desc(), F.col("response_id").desc()]
    return top_n_per_group(df, ["kind", "run_date", "request_key"], order, 1, "_pick").drop("_pick")


# --------------------------------------------------------------------------- shapes

def _status(payload: Column, elements: Column, fallback: list[tuple[Column, str]]) -> Column:
    """Status of one payload.

    ``elements`` is the root decoded with its expected type, so it is
    non-NULL exactly when the payload is an object holding a root of the
    right type; only payloads without it are inspected further (key lists),
    which keeps the common case to a single parse.
    """
    expr = F.when(F.size(elements) > 0, "ok").when(elements.isNotNull(), "empty") \
        .when(payload.isNull(), "no_response")
    for cond, status in fallback:
        expr = expr.when(cond, status)
    return expr.otherwise("malformed")


#: JSON as the standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(payload: Column) -> Column:
    """Whether the payload is one JSON object and nothing else.

    It is read as the first of two items of a list and as the first of two fields
    of an object.  Text after the payload's own object can't fit both.
    """
    item = F.from_json(F.concat(F.lit("["), payload, F.lit(",{}]")), "array<struct<_: string>>", STRICT)
    field = F.from_json(F.concat(F.lit('{"p":'), payload, F.lit(',"end":"!"}')),
                        "struct<p: struct<_: string>, end: string>", STRICT)
    return F.coalesce((F.size(item) == 2) & (field["end"] == "!"), F.lit(False))


def _root(payload: Column, schema: str) -> Column:
    return F.when(is_json_object(payload), F.from_json(payload, schema))


def symbol_search_shape(payload: Column) -> tuple[Column, Column]:
    """(status, array of candidate element texts)."""
    arr = _root(payload, "struct<bestMatches: array<string>>")["bestMatches"]
    keys = F.json_object_keys(payload)
    status = _status(payload, arr, [
        (~is_json_object(payload) | keys.isNull(), "malformed"),
        (~F.array_contains(keys, "bestMatches"), "missing_root"),
    ])
    return status, arr


def daily_series_shape(payload: Column) -> tuple[Column, Column]:
    """(status, map date-text -> bar element text)."""
    series = _root(payload, f"struct<`{SERIES_ROOT}`: map<string, string>>")[SERIES_ROOT]
    keys = F.json_object_keys(payload)
    status = _status(payload, series, [
        (~is_json_object(payload) | keys.isNull(), "malformed"),
        (~F.array_contains(keys, SERIES_ROOT), "missing_root"),
    ])
    return status, series


def article_search_shape(payload: Column) -> tuple[Column, Column]:
    """(status, array of article element texts; NULL for elements that aren't objects)."""
    texts = _root(payload, "struct<articles: struct<results: array<string>>>")[
        "articles"]["results"]
    # a string that holds the text of an object looks like one in ``texts``; both arrays are
    # zipped, since what a lambda refers to would be parsed again for each element
    values = F.try_variant_get(F.try_parse_json(payload), "$.articles.results", "array<variant>")
    is_object = lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(True))
    results = F.coalesce(F.zip_with(texts, values, lambda x, v: F.when(is_object(v), x)), texts)
    keys = F.json_object_keys(payload)
    articles_text = F.from_json(payload, "struct<articles: string>")["articles"]
    inner_keys = F.json_object_keys(articles_text)
    status = _status(payload, results, [
        (~is_json_object(payload) | keys.isNull(), "malformed"),
        (~F.array_contains(keys, "articles"), "missing_root"),
        (inner_keys.isNull(), "malformed"),
        (~F.array_contains(inner_keys, "results"), "missing_root"),
    ])
    return status, results


SHAPES = {SYMBOL_SEARCH: symbol_search_shape, DAILY_SERIES: daily_series_shape,
          ARTICLE_SEARCH: article_search_shape}


def with_shape(replies: DataFrame, kind: str) -> DataFrame:
    """Adds ``status`` and ``elements`` (the root's elements; NULL unless usable).

    Exploding ``elements`` yields rows only for usable replies, so no
    filter on the status is needed before flattening.
    """
    status, elements = SHAPES[kind](F.col("payload"))
    return replies.withColumn("status", status).withColumn(
        "elements", F.when(F.size(elements) > 0, elements))


def reply_status(responses: DataFrame) -> DataFrame:
    """Status, element count, chosen flag and lateness of every distinct reply.

    Shapes are read where the replies are scanned; only the small per-reply
    results are shuffled to drop landed copies and pick the reply that
    counts per key, never the payloads.
    """
    payload = F.col("payload")
    kind = F.col("kind")
    shapes = {k: f(payload) for k, f in SHAPES.items()}
    status = F.when(kind == SYMBOL_SEARCH, shapes[SYMBOL_SEARCH][0]) \
        .when(kind == DAILY_SERIES, shapes[DAILY_SERIES][0]) \
        .when(kind == ARTICLE_SEARCH, shapes[ARTICLE_SEARCH][0])
    size = F.when(kind == SYMBOL_SEARCH, F.size(shapes[SYMBOL_SEARCH][1])) \
        .when(kind == DAILY_SERIES, F.size(shapes[DAILY_SERIES][1])) \
        .when(kind == ARTICLE_SEARCH, F.size(shapes[ARTICLE_SEARCH][1]))
    late = F.col("received_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    shaped = responses.select(
        "response_id", "kind", "request_key", "run_date", "received_at",
        status.alias("status"),
        F.when(status == "ok", size).otherwise(0).cast("bigint").alias("n_elements"),
        late.alias("late"))
    distinct = shaped.dropDuplicates(["response_id"])
    picked = chosen_replies(distinct).select("response_id", F.lit(True).alias("chosen"))
    out = distinct.join(picked, "response_id", "left")
    return out.select("response_id", "kind", "request_key", "run_date", "status", "n_elements",
                      F.coalesce("chosen", F.lit(False)).alias("chosen"), "late")


# --------------------------------------------------------------------------- elements

def _explode(shaped: DataFrame, generator: Column, marker: str) -> DataFrame:
    """Flatten ``elements``; replies without elements leave no row.

    The outer form keeps Spark from inferring a size filter on the payload
    parse below the generator, so each payload is decoded once.
    """
    out = shaped.select("response_id", "run_date", "request_key", generator)
    return out.where(F.col(marker).isNotNull())


def symbol_candidates(replies: DataFrame) -> DataFrame:
    """One row per bestMatches element of ``ok`` replies, with its parsed score."""
    shaped = with_shape(replies, SYMBOL_SEARCH)
    exploded = _explode(shaped, F.posexplode_outer("elements").alias("pos", "elem"), "pos")
    parsed = F.from_json("elem", _ddl_struct([*CANDIDATE_FIELDS.values(), MATCH_SCORE]))
    out = exploded.withColumn("_e", parsed)
    cols = [F.col("_e")[src].alias(dst) for dst, src in CANDIDATE_FIELDS.items()]
    score = F.col("_e")[MATCH_SCORE]
    return out.select("response_id", "run_date", "request_key",
                      (F.col("pos") + 1).cast("int").alias("position"), *cols,
                      score.alias("score_text"),
                      decimal_text_value(score).alias("match_score"))


def series_bars(replies: DataFrame) -> DataFrame:
    """One row per 'Time Series (Daily)' entry of ``ok`` replies.

    ``accepted`` is true when the adjusted close is decimal text and the
    volume is digits only; ``reject_field``/``raw_value`` name the first
    failing field otherwise.
    """
    shaped = with_shape(replies, DAILY_SERIES)
    exploded = _explode(shaped, F.explode_outer("elements").alias("date_key", "bar"), "date_key")
    bar = F.from_json("bar", _ddl_struct([ADJ_CLOSE, VOLUME]))
    out = exploded.withColumn("_b", bar)
    close_text = F.col("_b")[ADJ_CLOSE]
    volume_text = F.col("_b")[VOLUME]
    close_ok = is_decimal_text(close_text)
    volume_ok = digits_value(volume_text).isNotNull()  # digits that fit
    return out.select(
        "response_id", "run_date", "request_key", "date_key",
        F.try_to_date(F.col("date_key"), "yyyy-MM-dd").alias("Date"),
        close_text.alias("adjusted_close_text"),
        volume_text.alias("volume_text"),
        decimal_text_value(close_text).alias("adjusted_close"),
        digits_value(volume_text).alias("volume"),
        (close_ok & volume_ok).alias("accepted"),
        F.when(~close_ok, F.lit(ADJ_CLOSE)).when(~volume_ok, F.lit(VOLUME)).alias("reject_field"),
        F.when(~close_ok, close_text).when(~volume_ok, volume_text).alias("raw_value"),
    )


def article_elements(replies: DataFrame) -> DataFrame:
    """One row per object element of ``articles.results`` of ``ok`` replies.

    Leaves are read as text; absent steps, JSON null and unparsable values
    give NULL without losing the row.
    """
    shaped = with_shape(replies, ARTICLE_SEARCH)
    exploded = _explode(shaped, F.posexplode_outer("elements").alias("pos", "elem"), "pos")
    objects = exploded.where(F.json_object_keys("elem").isNotNull())
    e = F.from_json("elem", _ddl_struct(ARTICLE_FIELDS))
    parsed = objects.withColumn("_a", e)
    a = F.col("_a")
    source = a["source"]
    return parsed.select(
        "response_id", "run_date", "request_key",
        (F.col("pos") + 1).cast("int").alias("position"),
        a["uri"].alias("uri"), a["title"].alias("title"), a["body"].alias("body"),
        a["lang"].alias("lang"), a["url"].alias("url"), a["image"].alias("image"),
        F.try_to_date(a["date"], "yyyy-MM-dd").alias("date"),
        a["time"].alias("time"),
        a["dateTime"].try_cast("timestamp").alias("published_at"),
        a["sentiment"].try_cast("double").alias("sentiment"),
        a["shares"].alias("shares"),
        a["wgt"].try_cast("bigint").alias("wgt"),
        F.get_json_object(source, "$.title").alias("source_title"),
        F.get_json_object(source, "$.ranking.importanceRank").try_cast("bigint")
        .alias("source_rank"),
        F.get_json_object(source, "$.location.country.label.eng").alias("source_country"),
    )


def _bar_accepted(bar_text: Column) -> Column:
    b = F.from_json(bar_text, _ddl_struct([ADJ_CLOSE, VOLUME]))
    return is_decimal_text(b[ADJ_CLOSE]) & digits_value(b[VOLUME]).isNotNull()


def element_counts(replies: DataFrame, kind: str) -> DataFrame:
    """Per reply: status and (n_rows, n_rejected) by the kind's element rules.

    Counted with array functions on the decoded root, where the reply is
    read, so the result is one small row per reply (payload dropped).
    """
    shaped = with_shape(replies, kind)
    elements = F.col("elements")
    if kind == ARTICLE_SEARCH:
        good = F.size(F.filter(elements, lambda x: F.json_object_keys(x).isNotNull()))
        n_rows, n_rej = good, F.size(elements) - good
    elif kind == SYMBOL_SEARCH:
        scores = F.transform(elements, lambda x: F.from_json(x, _ddl_struct([MATCH_SCORE]))[
            MATCH_SCORE])
        n_rows = F.size(F.filter(scores, lambda s: decimal_text_value(s) > 0.299))
        n_rej = F.size(F.filter(scores, lambda s: ~is_decimal_text(s)))
    elif kind == DAILY_SERIES:
        bars = F.map_values(elements)
        good = F.size(F.filter(bars, _bar_accepted))
        n_rows, n_rej = good, F.size(bars) - good
    else:
        raise ValueError(kind)
    ok = F.col("status") == "ok"
    return shaped.select("response_id", "kind", "run_date", "request_key", "received_at", "status",
                         F.when(ok, n_rows).otherwise(0).cast("bigint").alias("n_rows"),
                         F.when(ok, n_rej).otherwise(0).cast("bigint").alias("n_rejected"))


def chosen_counts(responses: DataFrame, kind: str, run_date=None) -> DataFrame:
    """element_counts of the reply that counts per key, chosen after counting."""
    df = responses.where(F.col("kind") == kind)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return chosen_replies(element_counts(df, kind))
