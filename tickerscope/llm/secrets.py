"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern.  Other long strings without blanks are taken
as encoded bytes: from their characters the encoding is inferred, and three
tests ask whether the symbols are spread evenly, change sides as often as
chance would, and don't depend on the symbol before.  A string that fails is
ordinary text.  How bad a result must be to count as a failure is set for each
range of lengths by false-discovery control over the whole corpus, so that few
real secrets are taken for text although very many strings are tested.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, and its least length; in order of rank.
BASE = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
KINDS = [kind for kind, *_ in BASE] + ["random"]
#: Strings that the tests judge.  Shorter ones can't fail any test clearly.
CODED = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings by their characters, with the symbols in order of value.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
CELLS = 8
#: Lower ends of the ranges of lengths, and the share of false failures among all failures.
LENGTHS = (20, 28, 40, 64, 128)
FALSE_SHARE = 0.05
#: Steps of the p-value's logarithm in which results are counted.
STEP, MOST_STEPS = 0.1, 700

SPAN = "array<struct<start:int,rank:int,end:int>>"
BLOCK = 128


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The items in lists of ``BLOCK``.  What grows item by item is copied at each step, so it is
    made up block by block, and a text with very many matches takes little more than linear time."""
    return _bound(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / BLOCK).cast("int"), F.lit(1)),
        lambda k: F.slice(x, k * BLOCK + 1, BLOCK)))


def _before(blocks: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The running value before each block, from 0; ``step`` takes it and a block to the next one."""
    walked = F.aggregate(blocks, F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("all")),
                         lambda done, block: F.struct(
                             step(done["now"], block).alias("now"),
                             F.concat(done["all"], F.array(done["now"])).alias("all")))
    return walked["all"]


def spans(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Where a pattern matches, leftmost first and without overlap, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                              lambda g: F.length(g) >= least)
    sizes = F.filter(F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("size"), long_enough.alias("counts")),
        lambda x: x["size"].isNotNull())
    start = lambda done, x: done["end"] + x["gap"]

    def walked(block: Column, begin: Column) -> Column:
        return F.aggregate(
            block, F.struct(begin.alias("end"), F.array().cast(SPAN).alias("spans")),
            lambda done, x: F.struct(
                (start(done, x) + x["size"]).alias("end"),
                F.when(x["counts"], F.concat(done["spans"], F.array(F.struct(
                    start(done, x).alias("start"), F.lit(rank).alias("rank"),
                    (start(done, x) + x["size"]).alias("end"))))).otherwise(done["spans"])
                .alias("spans")),
            lambda done: done["spans"])
    length = lambda now, block: F.aggregate(block, now, lambda total, x: total + x["gap"] + x["size"])
    all_spans = _bound(_blocks(sizes), lambda blocks: F.flatten(F.zip_with(blocks, _before(blocks, length), walked)))
    return F.when(text.rlike(pattern), all_spans).otherwise(F.array().cast(SPAN))


def _tail(z: Column) -> Column:
    """The chance of a normal value above z (logistic fit, error below 0.0002)."""
    return _bound(z, lambda z: 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z)))


def random_chance(token: Column) -> Column:
    """How likely random symbols would look at least as uneven as those of ``token``."""
    alphabet = reduce(lambda rest, e: F.when(token.rlike(e[0]), e[1]).otherwise(rest),
                      reversed(ENCODINGS[:-1]), F.lit(ENCODINGS[-1][1]))
    plain = F.translate(token, "-_", "+/")
    coded = F.struct(alphabet.alias("alphabet"), F.split(plain, "").alias("letters"))
    values = lambda c: F.transform(
        F.filter(c["letters"], lambda x: x != ""),
        lambda x: (F.instr(c["alphabet"], x) - 1) / F.length(c["alphabet"]))

    def judged(v: Column) -> Column:
        n = F.size(v)
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
        cells = F.transform(F.array(*map(F.lit, range(CELLS))), lambda k: F.pow(
            F.size(F.filter(v, lambda x: F.floor(x * CELLS) == k)), 2))
        uneven = CELLS / n * total(cells) - n
        free = CELLS - 1
        spread = (F.pow(F.greatest(uneven, F.lit(0.0)) / free, 1 / 3) - (1 - 2 / (9 * free))) \
            / math.sqrt(2 / (9 * free))
        high = F.size(F.filter(v, lambda x: x >= 0.5))
        pairs = F.arrays_zip(F.slice(v, F.lit(1), n - 1).alias("a"), F.slice(v, F.lit(2), n - 1).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] >= 0.5) != (p["b"] >= 0.5)))
        runs = _bound(_bound(high, lambda h: 2.0 * h * (n - h) / n), lambda usual: F.abs(
            changes - usual) / F.sqrt(F.greatest(usual * (usual - 1) / (n - 1), F.lit(0.01))))
        # random symbols lie around one half
        around = total(F.transform(v, lambda x: (x - 0.5) * (x - 0.5)))
        serial = total(F.transform(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5))) \
            / F.greatest(around, F.lit(1e-9)) * F.sqrt(n)
        chances = [_tail(spread), 2 * _tail(runs), 2 * _tail(F.abs(serial))]
        x = -reduce(lambda a, b: a + b, (F.log(F.greatest(p, F.lit(1e-12))) for p in chances))
        # the three combined by Fisher's method
        return _bound(x, lambda x: F.exp(-x) * (1 + x + x * x / 2))
    return _bound(_bound(coded, values), judged)


def _candidates(text: Column) -> Column:
    """Long strings without blanks: where they are, their range of lengths and their result."""
    tokens = F.regexp_extract_all(text, F.lit(CODED), F.lit(0))
    found = F.arrays_zip(spans(text, CODED, len(BASE)).alias("span"), tokens.alias("token"))
    size = lambda t: sum((F.length(t) >= n).cast("int") for n in LENGTHS[1:])
    step = lambda t: F.least(F.floor(-F.log(F.greatest(random_chance(t), F.lit(1e-300))) / STEP),
                             F.lit(MOST_STEPS)).cast("int")
    return F.when(text.rlike(CODED), F.transform(found, lambda x: F.struct(
        x["span"].alias("span"), size(x["token"]).alias("lengths"), step(x["token"]).alias("step"))))


def failing_steps(counts: list[tuple[int, int, int]], share: float = FALSE_SHARE) -> list[int]:
    """For each range of lengths the least step that is a failure (Benjamini-Hochberg).

    ``counts`` has (range, step, strings); a larger step is a smaller chance.
    """
    limits = []
    for k in range(len(LENGTHS)):
        own = sorted(((step, n) for r, step, n in counts if r == k), reverse=True)
        total, seen, limit = sum(n for _, n in own), 0, MOST_STEPS + 1
        for step, n in own:
            seen += n
            if total * math.exp(-step * STEP) <= share * seen:
                limit = step
        limits.append(limit)
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` (start, rank of the kind in ``KINDS``, end) to rows with a ``text``,
    in place of a column of that name.

    Spans come in order; those of a known form may overlap, and random strings
    are added where no known form lies.  A NULL or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = docs.select(F.explode(_candidates(text)).alias("x")) \
        .groupBy("x.lengths", "x.step").count().collect()  # a few thousand rows at most
    limits = F.array(*map(F.lit, failing_steps([tuple(r) for r in counts])))
    known = F.concat(*(spans(text, pattern, rank, group, least)
                       for rank, (_, pattern, group, least) in enumerate(BASE)))
    # each explode of one item keeps the optimizer from repeating the scans at every later use
    found = docs.withColumn("secrets", F.explode(F.array(
        F.struct(known.alias("known"), _candidates(text).alias("coded")))))
    passed = F.filter(F.col("secrets.coded"), lambda x: x["step"] < F.get(limits, x["lengths"]))
    meets = lambda s: lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])
    # whole blocks of known spans are passed over
    ranges = F.transform(_blocks(F.col("secrets.known")), lambda block: F.struct(
        F.array_min(F.transform(block, lambda k: k["start"])).alias("start"),
        F.array_max(F.transform(block, lambda k: k["end"])).alias("end"), block.alias("spans")))
    fresh = F.when(F.size("secrets.known") == 0, F.transform(passed, lambda x: x["span"])).otherwise(
        _bound(ranges, lambda r: F.filter(F.transform(passed, lambda x: x["span"]), lambda s: ~F.exists(
            r, lambda block: meets(s)(block) & F.exists(block["spans"], meets(s))))))
    return found.withColumn("secrets", F.explode(F.array(F.sort_array(F.concat(
        "secrets.known", F.coalesce(fresh, F.array().cast(SPAN)))))))


def masked(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with a mark in place of each secret; overlapping ones share a mark."""
    def cut(block: Column, begin: Column) -> Column:
        return _bound(F.substring(text, begin + 1, furthest(begin, block) - begin), lambda part: F.aggregate(
            block, F.struct(F.lit("").alias("text"), begin.alias("end")),
            lambda done, s: F.when(s["start"] < done["end"], F.struct(
                done["text"].alias("text"), F.greatest(done["end"], s["end"]).alias("end")))
            .otherwise(F.struct(F.concat(
                done["text"], F.substring(part, done["end"] - begin + 1, s["start"] - done["end"]), F.lit(mark))
                .alias("text"), s["end"].alias("end"))),
            lambda done: done["text"]))
    furthest = lambda now, block: F.greatest(now, F.array_max(F.transform(block, lambda s: s["end"])))
    all_parts = _bound(_blocks(secrets), lambda blocks: F.array_join(
        F.zip_with(blocks, _before(blocks, furthest), cut), ""))
    rest = F.substring(text, furthest(F.lit(0), secrets) + 1, F.length(text))
    return F.when(F.size(secrets) > 0, F.concat(all_parts, rest)).otherwise(text)


def written(secrets: Column) -> Column:
    """The spans as text, kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    of = lambda test: F.filter("secrets", lambda s: test(s["rank"]))
    return found.select(
        "doc_id",
        *(F.size(of(lambda r, k=k: r == k)).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(written(of(lambda r: r < len(BASE))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
