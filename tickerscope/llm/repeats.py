"""Distributed search for long passages that occur more than once.

A *window* is a run of ``length`` units (bytes or words) of one text.  Equal
windows are brought together without moving every window:

1. In each window one short run of units, the one with the least hash, is its
   *anchor*.  Equal windows have equal anchors, and neighbouring windows mostly
   share theirs, so a text has few anchors.
2. Anchors that occur in one place only are dropped; what remains are the
   stretches of text that may repeat.
3. Each remaining stretch (the windows of one anchor) goes to the task of its
   anchor, where a text index finds the windows that are equal.

Equal texts and equal stretches are reduced to their first place before the
shuffles, so a passage that a third of all texts share costs one row for each
batch of texts, not one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerscope.llm import units

#: Finds equal windows: (units, bounds of the stretches, window length) ->
#: (stretch of each window, its offset in the stretch, a number that equal windows share).
WindowIndex = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: The place of texts without a doc_id: after all others.
LAST_ID = 2**63 - 1
#: Bytes of stretches that a task indexes at once.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat."""

    by_word: bool
    length: int
    anchor: int
    #: whether a window also repeats when its first place is in the same text
    within_text: bool

    def later(self, same: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which of the equal ones (by the number in ``same``) repeat an earlier place."""
        order = np.lexsort((at, doc, same))
        head = np.ones(len(order), dtype=bool)
        head[1:] = same[order][1:] != same[order][:-1]
        out = np.empty(len(order), dtype=bool)
        out[order] = ~head if self.within_text \
            else doc[order] > doc[order][head][np.cumsum(head) - 1]
        return out

    def split(self, data: np.ndarray, bounds: np.ndarray):
        """Unit values, where each unit starts and ends in ``data``, and each text's first unit."""
        if self.by_word:
            start, end, value, first = units.words(data, bounds)
            return value, start, end, first
        at = np.arange(len(data))
        return units.BYTE_HASH[data], at, at + 1, bounds

    def anchors(self, value: np.ndarray, first: np.ndarray):
        """Runs of windows with one anchor: text, first and last window, anchor hash."""
        hashes = units.runs(value, self.anchor)
        n = len(value) - self.length + 1
        if n <= 0:
            none = np.empty(0, np.int64)
            return none, none, none, none
        # the upper half orders the runs by hash, the lower half takes the leftmost of equals
        packed = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        at = (units.sliding_minimum(packed, self.length - self.anchor + 1)
              & np.uint64(0xFFFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
        fits = np.arange(n) + self.length <= first[text + 1]
        change = np.ones(n, dtype=bool)
        change[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(change & fits)
        stop = np.append(np.flatnonzero(change), n)
        last = stop[np.searchsorted(stop, begin, "right")] - 1
        last = np.minimum(last, first[text[begin] + 1] - self.length)
        return text[begin], begin, last, hashes[at[begin]].view(np.int64)


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the rows by these columns, and where a new row value begins."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    return order, new


def _anchor_rows(windows: Windows):
    """(text_key, text) -> (anchor, salt, text_key): the anchors of each text.

    Salt 0 marks a row that still has to meet the same anchor of other batches.
    Anchors that already repeat within the batch send one such row; the others
    carry a salt that spreads them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, anchors, often = [], [], []
            for part in units.slices(batch, "text", 1 << 19):
                value, _, _, first = windows.split(*units.utf8(part.column("text")))
                text, _, _, anchor = windows.anchors(value, first)
                key = part.column("text_key").to_numpy()[text]
                order, new = _distinct(text, anchor)
                at = np.flatnonzero(new)
                counts = np.diff(np.append(at, len(order)))
                keys.append(key[order[at]])
                anchors.append(anchor[order[at]])
                often.append(counts > 1)
            if not keys:
                continue
            key, anchor, twice = map(np.concatenate, (keys, anchors, often))
            order, new = _distinct(anchor, key)
            key, anchor, twice = key[order[new]], anchor[order[new]], twice[order[new]]
            head = np.ones(len(anchor), dtype=bool)
            head[1:] = anchor[1:] != anchor[:-1]
            size = np.diff(np.append(np.flatnonzero(head), len(anchor)))
            sure = np.repeat(size > 1, size) | (twice & windows.within_text)
            # salt 1: the anchor repeats for certain, and others should learn of it
            salt = np.where(head, 0, 2 + (key & 0xFFFF))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(salt.astype(np.int32)), pa.array(key), pa.array(sure)],
                ["anchor", "salt", "text_key", "sure"])
    return run


def _stretch_rows(windows: Windows):
    """Texts with their repeated anchors -> the stretches of text around those anchors.

    Of equal stretches in a batch only the first goes on with its text; the
    others are repeats already, and travel without text and spread out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in units.slices(batch, "text", 1 << 19):
                data, bounds = units.utf8(part.column("text"))
                value, start, end, first = windows.split(data, bounds)
                text, begin, last, anchor = windows.anchors(value, first)
                wanted = part.column("anchors")
                owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(False))
                flat = wanted.flatten().to_numpy()
                mixed = lambda t, a: units.mix(a.view(np.uint64) + units.mix(t.astype(np.uint64)))
                keep = np.isin(mixed(text, anchor), mixed(owner, flat))
                text, begin, last, anchor = (x[keep] for x in (text, begin, last, anchor))
                if not len(text):
                    continue
                doc = part.column("place").to_numpy()[text]
                key = part.column("text_key").to_numpy()[text]
                at = begin - first[text]
                lo, hi = start[begin], end[last + windows.length - 1]
                content = _content(value, begin, last + windows.length)
                later = windows.later(content, doc, at)
                deal = np.where(later, key ^ at, anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(deal), pa.array(doc), pa.array(key), pa.array(at),
                     pa.array(last - begin), _pieces(data, lo, hi, later)],
                    ["anchor", "place", "text_key", "at", "more", "stretch"])
    return run


def _content(value: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the units from ``begin`` to ``stop``: two runs of equal, power-of-two length
    cover them, so equal hashes mean equal units."""
    size = stop - begin
    out = np.empty(len(begin), dtype=np.uint64)
    power = 1 << (np.log2(size).astype(np.int64))
    for p in np.unique(power):
        hashes, mine = units.runs(value, int(p)), power == p
        out[mine] = units.mix(hashes[begin[mine]] * np.uint64(3) + hashes[stop[mine] - p]
                              + size[mine].astype(np.uint64))
    return out


def _pieces(data: np.ndarray, lo: np.ndarray, hi: np.ndarray, empty: np.ndarray) -> pa.Array:
    """The bytes lo..hi of ``data`` for each row; NULL where ``empty``."""
    size = np.where(empty, 0, hi - lo)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    take = np.arange(offsets[-1]) + np.repeat(lo - offsets[:-1], size)
    valid = np.packbits(~empty, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(lo), [
        pa.py_buffer(valid), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[take]))])


def _repeat_rows(windows: Windows, index: WindowIndex):
    """Stretches sorted by anchor -> runs of windows that also occur at an earlier place."""
    def flush(rows: pa.Table) -> pa.RecordBatch:
        doc, key, at, more = (rows.column(c).to_numpy()
                              for c in ("place", "text_key", "at", "more"))
        data, bounds = units.utf8(rows.column("stretch").combine_chunks())
        value, _, _, first = windows.split(data, bounds)
        copy = rows.column("stretch").is_null().to_numpy().copy()
        full = np.flatnonzero(~copy)
        copy[full] = windows.later(_content(value, first[full], first[full + 1]),
                                   doc[full], at[full])
        # a stretch that is alone with its anchor has no window in common with any other
        anchor = np.unique(rows.column("anchor").to_numpy(), return_inverse=True)[1]
        one = np.flatnonzero(~copy & (np.bincount(anchor, ~copy) > 1)[anchor])
        size = first[one + 1] - first[one]
        bound = np.concatenate([[0], np.cumsum(size)])
        take = np.arange(bound[-1]) + np.repeat(first[one] - bound[:-1], size)
        stretch, offset, same = index(value[take] if windows.by_word else data[take],
                                      bound, windows.length)
        again = windows.later(same, doc[one[stretch]], at[one[stretch]] + offset)
        stretch, offset = stretch[again], offset[again]
        order = np.lexsort((offset, stretch))
        stretch, offset = stretch[order], offset[order]
        cut = np.ones(len(order), dtype=bool)
        cut[1:] = (stretch[1:] != stretch[:-1]) | (offset[1:] != offset[:-1] + 1)
        begin = np.flatnonzero(cut)
        stop = offset[np.append(begin[1:], len(order))[:len(begin)] - 1] + 1
        row = np.concatenate([np.flatnonzero(copy), one[stretch[begin]]])
        lo = np.concatenate([np.zeros(copy.sum(), np.int64), offset[begin]]) + at[row]
        hi = np.concatenate([more[copy] + 1, stop]) + at[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(key[row]), pa.array(lo), pa.array(hi)],
            ["place", "text_key", "lo", "hi"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("stretch").nbytes
            if size >= CHUNK_BYTES:
                rows = pa.Table.from_batches(held)
                anchor = rows.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield flush(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                    size = sum(b.column("stretch").nbytes for b in held) // 2
        if held:
            yield flush(pa.Table.from_batches(held))
    return run


def _finish(windows: Windows):
    """Texts with the repeated runs of windows -> what is left of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], []]
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
                _, start, end, _ = windows.split(data, np.array([0, len(data)]))
                lo, hi = (runs.values.field(i).to_numpy() for i in (0, 1))
                gone = np.zeros(len(start) + 1, dtype=np.int64)
                np.add.at(gone, lo, 1)
                np.add.at(gone, hi - 1 + windows.length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                if windows.by_word:
                    raw = data.tobytes()
                    kept = b" ".join([raw[a:b] for a, b in zip(start[~gone], end[~gone])])
                else:
                    kept = data[~gone].tobytes()
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                for column, x in zip(columns, (int(gone.sum()), spans, kept)):
                    column.append(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("text_key"),
                 *(pa.array(c, pa.int64()) for c in columns[:2]), pa.array(columns[2], pa.binary())],
                ["place", "text_key", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, windows: Windows, index: WindowIndex,
                   summary: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) what is left without repeated windows.

    Returns doc_id, n_units, n_removed, n_spans (runs of removed units) and kept:
    the rest of the text as UTF-8 bytes, or what ``summary`` makes of it, which spares moving
    whole texts when a digest is enough.  A window is removed when an equal one
    starts at an earlier place: in a text with a smaller doc_id, or, with
    ``within_text``, earlier in the same text.  Windows are judged on the input.

    A NULL text is empty, a NULL doc_id comes after all others, and repeated
    rows get equal results.
    """
    seen = docs.select(
        "doc_id", F.coalesce(F.col("doc_id"), F.lit(LAST_ID)).cast("long").alias("place"),
        F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    whole = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " ")) if windows.by_word \
        else F.col("text")
    n_units = F.when(F.col("whole") == "", 0).otherwise(
        F.length("whole") - F.length(F.replace("whole", F.lit(" "), F.lit(""))) + 1) \
        if windows.by_word else F.octet_length("whole")
    listed = seen.withColumn("whole", whole).select(
        "doc_id", "place", "text_key", F.unhex(F.md5("text")).alias("digest"),
        n_units.cast("long").alias("n_units"), summary(F.col("whole").cast("binary")).alias("untouched"))
    firsts = listed.groupBy("digest", F.col("text_key").alias("first_key")) \
        .agg(F.min("place").alias("first_place"))

    anchors = seen.select("text_key", "text").mapInArrow(
        _anchor_rows(windows), "anchor long, salt int, text_key long, sure boolean")
    deal = Window.partitionBy("anchor", "salt")
    repeated = anchors \
        .withColumn("least", F.min("text_key").over(deal)) \
        .withColumn("most", F.max("text_key").over(deal)) \
        .where(F.col("sure") | (F.col("least") != F.col("most"))) \
        .groupBy("text_key").agg(F.collect_list("anchor").alias("anchors")) \
        .join(firsts.select(F.col("first_key").alias("text_key"), F.col("first_place").alias("place")),
              "text_key")

    texts = seen.select("place", "text_key", "text")
    # a repeated row is the same place, so it must not count as a later one
    stretches = texts.join(repeated, ["place", "text_key"]) \
        .dropDuplicates(["place", "text_key"]).mapInArrow(
            _stretch_rows(windows),
            "anchor long, place long, text_key long, at long, more long, stretch binary")
    runs = stretches.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_repeat_rows(windows, index), "place long, text_key long, lo long, hi long") \
        .groupBy("place", "text_key").agg(F.collect_list(F.struct("lo", "hi")).alias("runs"))
    cut = texts.join(runs, ["place", "text_key"]) \
        .mapInArrow(_finish(windows), "place long, text_key long, n_removed long, n_spans long, "
                                      "kept binary") \
        .withColumn("kept", summary(F.col("kept"))).dropDuplicates(["place", "text_key"])

    copy = (F.col("place") > F.col("first_place")) & (F.col("n_units") >= windows.length)
    untouched = F.coalesce("n_removed", F.lit(0))
    return listed.join(firsts, "digest").join(cut, ["place", "text_key"], "left").select(
        "doc_id", "n_units",
        F.when(copy, F.col("n_units")).otherwise(untouched).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, summary(F.lit(b""))).when(F.col("n_spans") > 0, F.col("kept"))
        .otherwise(F.col("untouched")).alias("kept"))
