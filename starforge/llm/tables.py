"""Reading corpus tables and the small text helpers that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import pin

BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder; the folder may be on any file system Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def numbered_rows(table: DataFrame) -> DataFrame:
    """(row, doc): every row of ``table`` as a struct, with a number that no other row has.

    The rows are checkpointed, so a number stays with its row however often it is read.
    """
    return pin(table.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file's path: in ``folder``, else in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other character as it was.

    Spark's ``lower`` also changes letters such as É, so only texts that are
    wholly ASCII (where both agree) take that faster function.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """``side`` marked for broadcast if its measured content is under the limit, else left to a shuffle join."""
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side
