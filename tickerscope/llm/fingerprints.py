"""Document fingerprints from the terms that carry a text's subject.

A term counts if its inverse document frequency lies in a band: not so common
that every text has it, not so rare that one typing error makes one.  The
sorted distinct terms are hashed as a whole and for several random subsets of
the lexicon, so that a small change alters some of the hashes and not others.
A text without any such term is known by all its terms instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Inverse document frequency, ln(documents / documents with the term), of the terms used.
BAND = (2.0, 6.0)
#: Bits of the lexicon's hash table; a stray term passes it with a chance of terms / bits.
BITS = 1 << 20
#: Random subsets: (k, n) stands for n subsets that each keep 1 / 2**k of the lexicon.  Large
#: ones notice a changed word, small ones still agree when half of a text has changed.
SUBSETS = ((2, 2), (4, 3), (6, 8), (8, 8))
EDGES = 8192


def terms(text: Column) -> Column:
    """The sorted hashes of a text's distinct terms."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.sort_array(F.array_distinct(
        F.transform(F.filter(found, lambda t: t != ""), lambda t: F.xxhash64(t))))


def lexicon(term_lists: DataFrame, band: tuple[float, float] = BAND) -> Column:
    """The terms in the band as a constant: a bit table of fixed size (array of long).

    ``term_lists`` has one column ``terms``, a list for each document.
    """
    total = term_lists.agg(F.count("*")).scalar()
    frequency = F.log(total / F.col("count"))
    bit = F.pmod("term", F.lit(BITS))
    words = term_lists.select(F.explode("terms").alias("term")).groupBy("term").count() \
        .where(frequency.between(*band)) \
        .groupBy(F.shiftright(bit, 6).alias("word")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"),
                                      (bit % 64).cast("int"))).alias("bits"))
    table = dict(words.collect())  # BITS / 64 rows at most
    return F.split(F.lit(",".join(str(table.get(i, 0)) for i in range(BITS // 64))), ",") \
        .cast("array<long>")


def hashes(term_list: Column, bits: Column) -> Column:
    """The hash of a text's lexicon terms, then one for each random subset; NULL where a
    subset has none of the terms.  Without lexicon terms, all terms of the text count, so
    that such texts agree only if their terms do."""
    def listed(t: Column) -> Column:
        bit = F.pmod(t, F.lit(BITS))
        word = F.get(bits, F.shiftright(bit, 6).cast("int"))
        return F.call_function("shiftright", word, (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

    masks = [0, *(((1 << k) - 1) << 8 * version for k, n in SUBSETS for version in range(n))]
    subsets = [F.lit(m - (m >> 63 << 64)).cast("long") for m in masks]
    own = F.filter(term_list, listed)

    def one(mask: Column, kept: Column) -> Column:
        some = F.filter(kept, lambda t: t.bitwiseAND(mask) == 0)
        return F.when(F.size(some) > 0, F.xxhash64(some))
    # the lexicon terms are bound once, as the only item of an array
    chosen = F.transform(F.array(own), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(term_list))
    return F.flatten(F.transform(chosen, lambda kept: F.transform(
        F.array(*subsets), lambda mask: one(mask, kept))))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among those that either text has; 1 if neither has any."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(either == 0, 1.0).otherwise(equal / either)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: the hashes in hexadecimal, ``-`` for a subset without terms."""
    return F.array_join(F.transform(fingerprint, lambda h: F.coalesce(F.hex(h), F.lit("-"))), ":")


def fingerprint(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Add ``fingerprint`` (array of long) to rows with a ``text``; equal texts have equal ones.

    A NULL text counts as empty; a text without any terms has NULL hashes only.
    """
    bits = lexicon(docs.select(terms(F.col("text")).alias("terms")), band)
    return docs.withColumn("fingerprint", hashes(terms(F.col("text")), bits))


def with_next(docs: DataFrame, column: str) -> DataFrame:
    """Add ``next``: the named column of the row with the next smaller doc_id, and for the
    last row that of the first.  A NULL doc_id comes last, rows of one doc_id by text.

    Rows are sorted within ranges of ids; the first row of each range is also
    sent to the range before it.
    """
    low, high, count = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = low or 0, high or 0
    ranges = max(1, min(EDGES, count // 2000))
    width = (high - low) // ranges + 1
    rows = docs.withColumn("place", F.coalesce("doc_id", F.lit(low - 1))) \
        .withColumn("range", F.floor((F.col("place") - low) / width))
    tops = rows.groupBy("range").agg(F.max("place").alias("top"))
    order = Window.orderBy("range")
    tops = tops.withColumn("before", F.coalesce(
        F.lead("range").over(order),
        F.first("range").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    own = F.struct(F.col("range").alias("into"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("before").alias("into"), F.lit(1).alias("guest"))
    sent = rows.join(F.broadcast(tops), "range").withColumn("sent", F.explode(
        F.when(F.col("place") == F.col("top"), F.array(own, guest)).otherwise(F.array(own))))
    following = Window.partitionBy("sent.into").orderBy(
        "sent.guest", F.desc("place"), F.xxhash64("text"))
    return sent.withColumn("next", F.lead(column).over(following)) \
        .where("sent.guest = 0").drop("place", "range", "top", "before", "sent")


def edited_fingerprints(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprints of documents and of edited copies, whose second half comes from the
    beginning of the next document, and how alike they are."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = lexicon(docs.select(terms(F.col("text")).alias("terms")), band)
    marked = docs.withColumn("fingerprint", hashes(terms(F.col("text")), bits)) \
        .withColumn("both", F.struct("text", "fingerprint"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    return with_next(marked, "both") \
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half),
                                       F.substring("next.text", F.lit(1), half))) \
        .withColumn("edited_fingerprint", hashes(terms(F.col("edited")), bits)) \
        .select("doc_id", size.cast("long").alias("n_chars"), "edited", "fingerprint",
                "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, as text."""
    found = edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("fingerprint")).alias("fingerprint"),
        written(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next")
