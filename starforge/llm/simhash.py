"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits; a bit is set when it is set in over half the hashes
of a text's word shingles.  Two texts are linked when few bits differ.  All
distinct fingerprints are compared, tile against tile, with vectorized
exclusive-or and bit counts.  Fingerprints are dealt into tiles by their number
of set bits.  That number differs by at most the distance, so tiles whose
numbers lie further apart than the radius are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import component_roots
from starforge.llm.tables import numbered_rows, read_table
from starforge.operators.keys import pin

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE_ROWS = 1 << 14
_BLOCK_ROWS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a whole text as an unsigned integer.

    A-Z are lowered and words end at ASCII white space, which is what the
    methods of ``bytes`` do.  Repeated shingles count each time.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    spans = zip(starts, ends[shingle_words - 1:]) if len(words) > shingle_words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        set_in += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's bits in a signed long."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(bits.view(np.int64))

    return docs.select("doc_id", of_text("text").alias("fingerprint"))


def linking_forest(a: np.ndarray, b: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs within ``radius`` bits of two tiles.

    ``b`` is None to compare a tile with itself.  A link is kept only if it
    joins two groups that were apart, so a dense group of n gives n - 1 links.
    """
    both = a if b is None else np.concatenate([a, b])
    other, shift = (a, 0) if b is None else (b, len(a))
    parent = np.arange(len(both))
    links = []

    def roots(at: np.ndarray) -> np.ndarray:
        top = parent[at]
        while (parent[top] != top).any():
            top = parent[top]
        parent[at] = top
        return top

    for start in range(0, len(a), _BLOCK_ROWS):
        block = a[start:start + _BLOCK_ROWS]
        skip = start if b is None else 0
        near = np.bitwise_count(block[:, None] ^ other[None, skip:]) <= radius
        for row in np.flatnonzero(near.sum(axis=1) > (b is None)):
            i = start + int(row)
            found = np.flatnonzero(near[row]) + skip + shift
            own = int(roots(np.array([i]))[0])
            tops, first = np.unique(roots(found), return_index=True)
            apart = tops != own
            links += [(int(both[i]), int(both[j])) for j in found[first[apart]]]
            parent[tops[apart]] = own
    return links


def near_links(distinct: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Links (node, root) that connect all distinct fingerprints within ``radius`` bits."""
    ones = F.bit_count("fingerprint")
    sizes = dict(distinct.groupBy(ones.alias("ones")).count().collect())  # at most 65 rows
    tiles = [-(-sizes.get(p, 0) // tile_rows) for p in range(65)]
    first = [0, *accumulate(tiles)]
    # Tiles are numbered by set bits, so a tile's partners are the run up to the last tile in reach.
    last = F.array(*[F.lit(first[min(p + radius, 64) + 1] - 1) for p in range(65)])
    share = F.pmod(F.xxhash64("fingerprint"), F.greatest(F.element_at(F.array(*map(F.lit, tiles)), ones + 1), F.lit(1)))
    tiled = (distinct.withColumn("tile", (F.element_at(F.array(*map(F.lit, first)), ones + 1) + share).cast("int"))
             .withColumn("last", F.element_at(last, ones + 1))
             .groupBy("tile").agg(F.collect_list("fingerprint").alias("rows"), F.max("last").alias("last")))
    tiled = pin(tiled)
    left = tiled.select("rows", F.col("tile").alias("own"), F.explode(F.sequence("tile", "last")).alias("tile"))
    pairs = left.join(tiled.select("tile", F.col("rows").alias("others")), "tile")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, tile, rows, others in batch.itertuples(index=False):
                a = np.asarray(rows, dtype=np.int64).view(np.uint64)
                b = None if own == tile else np.asarray(others, dtype=np.int64).view(np.uint64)
                found = np.array(linking_forest(a, b, radius), dtype=np.uint64).reshape(-1, 2).view(np.int64)
                yield pd.DataFrame(found, columns=["node", "root"])

    spread = max(1, first[-1] * (first[-1] + 1) // 2)
    width = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.select("own", "tile", "rows", "others").repartition(min(spread, 4 * width), "own", "tile")
    return dealt.mapInPandas(compare, "node long, root long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    The component is the smallest doc_id reachable over links of at most
    ``radius`` differing bits, the document itself included.  Equal
    fingerprints are compared once, however many documents share them.  Null
    and empty texts have fingerprint zero and link like any other.  Repeated
    rows give repeated result rows; other columns are ignored.
    """
    marked = pin(fingerprints(docs, shingle_words))
    distinct = pin(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(distinct, radius, tile_rows)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = named.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(member, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, the one with the smallest doc_id.

    Every row is a document of its own, also where rows share a doc_id or are
    equal.  One without a doc_id stays only if no other of its group has one.
    """
    rows = numbered_rows(docs)
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    kept = near_duplicates(rows.select(key.alias("doc_id"), "doc.text")).where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
