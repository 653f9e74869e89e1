"""Token counts of whole texts by byte-pair merging, without building identifiers.

A word starts as one symbol per UTF-8 byte.  Its adjacent pairs lie in a heap
ordered by merge rank, and its symbols in a linked list: the lowest-ranked pair
is popped and merged until no pair has a rank.  Each merge removes one symbol,
so a word's count is its initial symbols minus its merges.
"""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, tokenizer_file
from starforge.llm.words import WordMemo, byte_symbols, chunks

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


class MergeCounter(WordMemo):
    """Counts the tokens of texts under one vocabulary file with word-end symbols."""

    def read_model(self, model: dict) -> None:
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self._inner = [vocab[s] for s in byte_symbols()]
        self._last = [vocab[s + end] for s in byte_symbols()]
        # Both sides' ids packed in one integer -> rank and merged id packed in another.
        self._pairs = {vocab[a] << 16 | vocab[b]: rank << 16 | vocab[a + b]
                       for rank, (a, b) in enumerate(model["merges"])}

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null and empty texts have none.

        No token spans white space, so the text is counted chunk by chunk.
        """
        return sum(map(self.__getitem__, chunks(text))) if text else 0

    def of_special(self, token: str) -> int:
        return 1

    joined = staticmethod(sum)

    def of_word(self, word: str) -> int:
        """Initial symbols minus merges of one word.

        Heap entries pack a pair's rank, merged id and left position into one
        integer, so the lowest rank comes first and ties go to the leftmost.
        """
        data = word.encode("utf-8", "replace")
        n = len(data)
        inner, pairs = self._inner, self._pairs
        symbol = [inner[b] for b in data]
        symbol[-1] = self._last[data[-1]]
        heap = [found << 32 | i for i in range(n - 1)
                if (found := pairs.get(symbol[i] << 16 | symbol[i + 1])) is not None]
        heapq.heapify(heap)
        right, left = [*range(1, n), -1], list(range(-1, n - 1))
        merges = 0
        while heap:
            entry = heapq.heappop(heap)
            i = entry & 0xFFFFFFFF
            j = right[i]
            # A popped pair may be out of date: its left symbol gone, or either side merged since.
            if symbol[i] < 0 or j < 0 or pairs.get(symbol[i] << 16 | symbol[j]) != entry >> 32:
                continue
            symbol[i] = merged = entry >> 32 & 0xFFFF
            symbol[j] = -1
            right[i] = after = right[j]
            if after >= 0:
                left[after] = i
                if (found := pairs.get(merged << 16 | symbol[after])) is not None:
                    heapq.heappush(heap, found << 32 | i)
            if (before := left[i]) >= 0 and (found := pairs.get(symbol[before] << 16 | merged)) is not None:
                heapq.heappush(heap, found << 32 | before)
            merges += 1
        return n - merges


@lru_cache(maxsize=2)
def merge_counter(path: str) -> MergeCounter:
    """One counter per vocabulary file and Python worker."""
    return MergeCounter(path)


def token_count(text, path: str):
    """Column of token counts of the ``text`` column under the vocabulary file at ``path``."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        count = merge_counter(path).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, path: str, context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per document: doc_id, UTF-8 bytes, tokens, and whether it exceeds the context.

    Null texts count as empty.  Repeated rows each get their own result row;
    other columns are ignored.  Every text is counted whole.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, to plan context lengths and token budgets."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file(VOCABULARY))
