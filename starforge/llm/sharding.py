"""Shards that all hold the same mixture of sources, by proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  A row's
fractional rank, its rank over its source's size, spreads each source evenly
over (0, 1).  Sorting all rows by it interleaves the sources in proportion, so
cutting that order into equal runs gives every shard each source's share to
within one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.operators.keys import positions_within, rank_key

SHARDS = 16


def interleave(rows: DataFrame, key: str, stratum: str, shards: int, seed: int) -> DataFrame:
    """Add shard (from 0) and slot (from 0 within the shard) to each row.

    Shard sizes differ by at most one row.  Rows with a null stratum form a
    stratum of their own.  Equal rows are interchangeable, so each still gets
    its own slot.  The same rows and seed give the same shards.
    """
    named = rows.select("*", F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum"),
                        F.xxhash64(F.lit(seed), key).alias("_shuffle"))
    order = ["_shuffle", F.col(key).asc_nulls_first()]
    ranked = positions_within(named, ["_stratum"], order, "_rank")
    sizes = ranked.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    fraction = (F.col("_rank") - 0.5) / F.col("_size")
    spread = ranked.join(sizes, "_stratum").withColumn("_fraction", fraction)
    placed, total = rank_key(spread, ["_fraction", "_stratum", *order], "_position")
    at = F.col("_position") - 1
    total = max(total, 1)
    shard = F.expr(f"((_position - 1) * {shards}L) div {total}L")
    first = F.expr(f"(_shard * {total}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("_shard", shard)
            .select(*rows.columns, F.col("_shard").cast("int").alias("shard"), (at - first).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Assign documents to shards with equal row counts and equal source mixtures.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law,
    shard, slot and grown_shard (always null: the rows law moves rows when the
    shard count changes).  Null texts have no bytes.  Only these narrow rows
    are shuffled, never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(rows, "doc_id", "source", shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of equal size and mixture."""
    return shard_documents(read_table(spark, folder, "documents"))
