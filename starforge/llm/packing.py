"""Pack tokenized documents into full-length training sequences.

Only the histogram of piece lengths decides a packing, and it has at most one
entry per possible length.  So Spark tokenizes, cuts and numbers the pieces;
the driver plans on the histogram; and each piece then finds its place from
its length and its number among the pieces of that length.

The plan fills gaps exactly where it can.  Going down from the longest length,
it looks for one, two or three lengths that sum to the gap left beside it and
that are still available, and takes as many such combinations at once as the
counts allow.  What finds no exact complement is placed best-fit decreasing.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, tokenizer_file
from starforge.llm.words import WordMemo, byte_symbols, chunks
from starforge.operators.keys import positions_within

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1

_PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class ChunkIds(WordMemo):
    """Token ids of texts as packed little-endian integers."""

    limit = 700_000
    joined = staticmethod(b"".join)

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(path)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        self._symbols = str.maketrans(dict(enumerate(byte_symbols())))

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; no token spans white space."""
        return b"".join(map(self.__getitem__, chunks(text)))

    def of_word(self, word: str) -> bytes:
        symbols = word.encode("utf-8", "replace").decode("latin-1").translate(self._symbols)
        return array("I", [t.id for t in self._tokenize(symbols)]).tobytes()

    def of_special(self, token: str) -> bytes:
        return struct.pack("<I", self._tokenizer.token_to_id(token))


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """One encoder per vocabulary file and Python worker."""
    return ChunkIds(path)


def cut(ids: bytes, most: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of each run of at most ``most`` four-byte ids."""
    step = 4 * most
    return [(k, at // 4, len(part) // 4, zlib.crc32(part))
            for k, at in enumerate(range(0, len(ids), step)) if (part := ids[at:at + step])]


def document_pieces(docs: DataFrame, path: str, most: int) -> DataFrame:
    """Tokenize whole texts and cut those over ``most`` ids: one row per piece."""
    @F.pandas_udf(_PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        encode, end = chunk_ids(path).encode, struct.pack("<I", SEPARATOR_ID)
        return pd.Series([cut(encode(t) + end, most) for t in texts])

    # A deterministic function would be copied into a filter on empty lists, and every text tokenized twice.
    pieces = pieces.asNondeterministic()
    return (docs.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("_pieces"))
            .select("doc_id", F.inline("_pieces")))


class PackingPlan:
    """Where the pieces of each length go, for a histogram of lengths.

    ``runs[length]`` holds (first piece number, first sequence, offset) for
    consecutive pieces of that length that go to consecutive sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self._left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self._left[length] = n
        self._taken = np.zeros(capacity + 1, dtype=np.int64)
        self.runs: dict[int, list[tuple[int, int, int]]] = {}
        self._fill_exactly()
        self._fit_rest()

    def _emit(self, lengths: tuple[int, ...], times: int) -> None:
        """Close ``times`` sequences that each hold ``lengths`` in this order."""
        offset = 0
        for length in lengths:
            self.runs.setdefault(length, []).append((int(self._taken[length]), self.sequences, offset))
            self._taken[length] += times
            offset += length
        self.sequences += times

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap``, longest first."""
        left = self._left
        if gap == 0:
            return ()
        if left[gap]:
            return (gap,)
        if pair := self._pair(gap, gap - 1):
            return pair
        for a in np.flatnonzero(left[1:gap - 1])[::-1] + 1:
            if 3 * a < gap:
                break
            left[a] -= 1
            pair = self._pair(gap - a, a)
            left[a] += 1
            if pair:
                return (int(a), *pair)
        return None

    def _pair(self, total: int, most: int) -> tuple[int, int] | None:
        """The available lengths a >= b with a + b = ``total``, a at most ``most`` and as large as possible."""
        low, high = (total + 1) // 2, min(most, total - 1)
        if low > high:
            return None
        a = np.arange(low, high + 1)
        fits = (self._left[a] > 0) & (self._left[total - a] > (a == total - a))
        found = np.flatnonzero(fits)
        return (int(a[found[-1]]), int(total - a[found[-1]])) if len(found) else None

    def _fill_exactly(self) -> None:
        for longest in range(self.capacity, 0, -1):
            while self._left[longest]:
                self._left[longest] -= 1
                rest = self._complement(self.capacity - longest)
                self._left[longest] += 1
                if rest is None:
                    break
                group = (longest, *rest)
                times = min(int(self._left[x]) // group.count(x) for x in group)
                for x in group:
                    self._left[x] -= times
                self._emit(group, times)

    def _fit_rest(self) -> None:
        """Best-fit decreasing over counts: equal open sequences are kept as one group."""
        gaps: list[int] = []
        open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}

        def put(lengths: tuple[int, ...], times: int) -> None:
            gap = self.capacity - sum(lengths)
            if gap not in open_groups:
                insort(gaps, gap)
                open_groups[gap] = []
            open_groups[gap].append((lengths, times))

        for length in np.flatnonzero(self._left)[::-1].tolist():
            n = int(self._left[length])
            while n:
                at = bisect_left(gaps, length)
                if at == len(gaps):
                    each = self.capacity // length
                    if n >= each:
                        put((length,) * each, n // each)
                    if n % each:
                        put((length,) * (n % each), 1)
                    break
                gap = gaps[at]
                lengths, times = open_groups[gap].pop()
                if not open_groups[gap]:
                    del open_groups[gap], gaps[at]
                used = min(n, times)
                put((*lengths, length), used)
                if times > used:
                    put(lengths, times - used)
                n -= used
            self._left[length] = 0
        for groups in open_groups.values():
            for lengths, times in groups:
                self._emit(lengths, times)

    def rows(self) -> list[tuple[int, list[int], list[int], list[int]]]:
        """(length, first piece numbers, first sequences, offsets) per length."""
        return [(length, *map(list, zip(*runs))) for length, runs in self.runs.items()]


def pack(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  A
    null or empty text is a document of one separator.  Repeated rows are packed
    once per row; other columns are ignored.  An empty table gives no rows.
    """
    numbered = positions_within(document_pieces(docs, path, capacity), ["length"],
                                [F.col("doc_id").asc_nulls_first(), "piece", "ids_crc32"], "_number")
    # One row per distinct length: at most ``capacity`` of them at any input size.
    counts = {r["length"]: r["n"] for r in numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = {row[0]: tuple(np.array(x, dtype=np.int64) for x in row[1:]) for row in PackingPlan(counts, capacity).rows()}
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), dtype=np.int64)
        length, number = lengths.to_numpy(), numbers.to_numpy() - 1
        for x in np.unique(length):
            rows = np.flatnonzero(length == x)
            first, sequence, offset = plan.value[int(x)]
            run = np.searchsorted(first, number[rows], side="right") - 1
            out[rows, 0] = sequence[run] + number[rows] - first[run]
            out[rows, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file(VOCABULARY))
