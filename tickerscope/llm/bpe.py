"""Byte-pair encoding of whole columns of texts, and decoding.

A text is cut at white space into chunks, and a chunk's tokens do not depend on
its neighbours.  So each task encodes every distinct chunk once, many at a time:
the symbols of all new words lie in one flat array, and each round merges in
every word its pair of lowest rank, found by binary search over the sorted keys
of all pairs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tickerscope.llm import units

VOCABULARY = "word_bpe_49k.json"
#: Unicode white space beyond what separates bytes of ASCII text.
WHITE_SPACE = r"[\t-\r\x20\x85\xa0  -     　]+"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Encoded chunks that a task remembers before it starts over, and bytes of text it encodes at a time.
MOST_CHUNKS = 100_000
PART_BYTES = 1 << 20


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and special tokens of a tokenizer file's text."""

    def __init__(self, text: str):
        stored = json.loads(text)
        ids = stored["model"]["vocab"]
        suffix = stored["model"]["end_of_word_suffix"]
        letters = _byte_letters()
        self.inside = np.array([ids[x] for x in letters])
        self.final = np.array([ids[x + suffix] for x in letters])
        merges = [pair if isinstance(pair, list) else pair.split(" ")
                  for pair in stored["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])
        self.special = {x["content"]: x["id"] for x in stored["added_tokens"]}
        tokens = {i: t for t, i in (ids | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") + " " for i in range(max(tokens) + 1)],
                               pa.large_string())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; pairs that don't merge get the highest number."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words one after another, and where each word's begin and end."""
        size = np.array([len(w) for w in words])
        end = np.cumsum(size)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbol = self.inside[data]
        symbol[end - 1] = self.final[data[end - 1]]
        word = np.repeat(np.arange(len(words)), size)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        rank = np.append(self._rank(symbol[:-1], symbol[1:]), none)  # with the next symbol
        rank[end - 1] = none
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            best = np.repeat(lowest, np.diff(np.append(first, len(word))))
            whole = best == none
            done.append((word[whole], symbol[whole]))
            hit = np.flatnonzero((rank == best) & ~whole)
            # of overlapping equal pairs (aaa) take every other one, from the left
            run = np.flatnonzero(np.append(True, np.diff(hit) != 1)[:len(hit)])
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
            hit = hit[place % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            changed = np.zeros(len(symbol), dtype=bool)
            changed[hit] = True
            keep = ~whole
            keep[hit + 1] = False
            symbol, word, rank, changed = symbol[keep], word[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed[:-1])
            rank[at] = np.where(word[at] == word[at + 1],
                                self._rank(symbol[at], symbol[at + 1]), none)
            rank[-1:] = none
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        return symbol[order], np.append(0, ends)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The tokens of each text (``ids[bounds[i]:bounds[i + 1]]``), joined by blanks."""
        joined = self.tokens.take(pa.array(ids)) if len(ids) else self.tokens.slice(0, 0)
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64)[:len(ids) + 1][bounds] if len(ids) else bounds
        raw = data.to_pybytes() if len(ids) else b""
        return pa.array([raw[a:b - 1] if b > a else b"" for a, b in zip(ends, ends[1:])],
                        pa.binary()).cast(pa.string())


class Encoder:
    """Encodes texts and remembers the chunks seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        self.space = regex.compile(WHITE_SPACE)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.known: dict[str | tuple[str], bytes] = {}

    def _words(self, chunk: str) -> list[str]:
        if not chunk.isascii():
            # letters are lowered one by one, so a final sigma is like any other
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        chunk = chunk.lower()
        if chunk.isalpha():
            return [chunk]
        if chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
            return [chunk[:-1], chunk[-1]]
        return self.words.findall(chunk)

    def _learn(self, chunks: list[str]) -> None:
        found = [self._words(c) for c in chunks]
        distinct = list(set(chain.from_iterable(found)))
        if distinct:
            ids, bounds = self.vocabulary.merge([w.encode() for w in distinct])
            raw, cuts = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
            coded = {w: raw[a:b] for w, a, b in zip(distinct, cuts, cuts[1:])}
        for chunk, words in zip(chunks, found):
            self.known[chunk] = coded[words[0]] if len(words) == 1 \
                else b"".join([coded[w] for w in words])

    def _chunks(self, text: str) -> list[str]:
        if not any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return text.split()  # these four are no white space to the vocabulary
        return [c for c in self.space.split(text) if c]

    def _parts(self, text: str) -> list[str | tuple[str]]:
        if "<|" not in text:
            return self._chunks(text)
        special = self.vocabulary.special
        return [c for piece in self.marks.split(text)
                for c in ([(piece,)] if piece in special else self._chunks(piece))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian, 32 bits each."""
        parts = [self._parts(text) for text in texts]
        chunks = set().union(*parts)
        missing = chunks.difference(self.known)
        if len(self.known) + len(missing) > MOST_CHUNKS:
            self.known.clear()
            missing = chunks
        self.known |= {(mark,): number.to_bytes(4, "little")
                       for mark, number in self.vocabulary.special.items()}
        self._learn([c for c in missing if isinstance(c, str)])
        known = self.known
        return [b"".join([known[c] for c in part]) for part in parts]


@lru_cache(maxsize=2)
def _encoder(text: str) -> Encoder:
    """Kept by the worker process from task to task."""
    return Encoder(Vocabulary(text))


def encode_texts(docs: DataFrame, vocabulary: str, column: str = "text") -> DataFrame:
    """Add ``ids`` (binary: little-endian 32-bit ids) and ``decoded`` to each row,
    in place of columns that have these names already.

    ``vocabulary`` is the text of a tokenizer file.  Special tokens written in a
    text get their own ids; decoding joins the tokens by blanks, as the file
    names no decoder.  A NULL or empty text has no ids and decodes to ''.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size
    docs = docs.drop("ids", "decoded")
    names = docs.columns
    schema = StructType([*docs.schema, StructField("ids", BinaryType()),
                         StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in units.slices(batch, column, PART_BYTES):
                ids = encoder.encode(part.column(names.index(column)).fill_null("").to_pylist())
                bounds = np.cumsum([0, *map(len, ids)]) // 4
                decoded = encoder.vocabulary.decode(np.frombuffer(b"".join(ids), "<u4"), bounds)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), decoded],
                    [*names, "ids", "decoded"])
    return docs.mapInArrow(run, schema)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word vocabulary in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the number of its tokens, and digests of the ids and decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, read_vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
