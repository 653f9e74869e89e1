"""From raw documents to packed training sequences, in four stages.

Toxic documents go first, then near duplicates, then documents that contain
benchmark passages; what is left is tokenized and packed.  Each stage's result
is stored as Parquet before the next one reads it, so a lost executor never
costs more than the running stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import decontaminate, packing, simhash, toxicity
from starforge.llm.tables import read_table, tokenizer_file
from starforge.sources.storage import workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the remaining documents and pack them into training sequences."""
    return packing.pack(docs, tokenizer_file(packing.VOCABULARY))


STAGES: list[tuple[str, Stage]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_copies", drop_benchmark_copies),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    out = workspace(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
