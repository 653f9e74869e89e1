"""All goals stored so that both the edition slicer and the team slicer read few files.

Sorting by one column helps that column's slicer alone.  Here the rows are cut
into equal slices by year, and each slice into equal tiles by team name, so a
file holds a short range of both.  A year or team with very many goals is spread
evenly over several files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.measures import with_attributes
from starforge.plans.model import StarModel, model_job
from starforge.sources import storage

SLICERS = ("year", "team_name")
TILE_ROWS = 2_000_000
LEAST_PARTS = 8
_STEPS = 1 << 20


def _cut(rows: DataFrame, within: Sequence[str], column: str, key: str, parts: int, name: str) -> DataFrame:
    """Add ``name``: the number of the equal part of ``within`` that a row falls into by ``column``.

    Only the counts per value are ordered, never the rows.  Rows of one value
    are spread over its share of the parts by a hash of ``key``.
    """
    group = [F.col(c) for c in within]
    counts = rows.groupBy(*within, column).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy(column).rowsBetween(Window.unboundedPreceding, -1))
    placed = counts.select(*within, F.col(column).alias("_value"), "_n", F.coalesce(before, F.lit(0)).alias("_before"),
                           F.sum("_n").over(Window.partitionBy(*group)).alias("_all"))
    same = F.col(column).eqNullSafe(F.col("_value"))
    for c in within:
        placed = placed.withColumnRenamed(c, f"_{c}")
        same = same & (F.col(c) == F.col(f"_{c}"))
    spread = F.pmod(F.xxhash64(key, F.lit(name)), F.lit(_STEPS)) / _STEPS
    part = F.floor((F.col("_before") + spread * F.col("_n")) / F.col("_all") * parts).cast("int")
    return rows.join(placed, same).select(*rows.columns, part.alias(name))


def store_tiled(rows: DataFrame, path: str, columns: Sequence[str], key: str, tile_rows: int = TILE_ROWS) -> None:
    """Write ``rows`` as Parquet in tiles of about ``tile_rows``, each a short range of both ``columns``.

    There are at least 8 by 8 tiles, one file each; ``key`` tells rows apart.
    """
    parts = max(LEAST_PARTS, math.ceil(math.sqrt(rows.count() / tile_rows)))
    first, second = columns
    tiled = _cut(_cut(rows, [], first, key, parts, "slice"), ["slice"], second, key, parts, "tile")
    tiled.repartition("slice", "tile").write.partitionBy("slice", "tile").parquet(path)


def slicer_reads(stored: DataFrame, columns: Sequence[str] = SLICERS) -> DataFrame:
    """Rows per slicer value of a stored table, and how many of its files hold a range with that value.

    Ranges that include a value are those that begin at or before it, less those
    that end before it, so running totals over the values count them without
    comparing every value with every file.  Nulls have no range: a file that holds
    only nulls in a column isn't counted for that column.
    """
    cells = stored.select(F.col("_metadata.file_path").alias("file"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("slicer"), F.col(c).cast("string").alias("value")) for c in columns]))).where("value IS NOT NULL")
    counts = cells.groupBy("slicer", "value", "file").agg(F.count(F.lit(1)).alias("goals"))
    ends = counts.groupBy("slicer", "file").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    none = F.lit(0).cast("long")
    marks = ends.select("slicer", F.inline(F.array(
        F.struct(F.col("least").alias("value"), none.alias("goals"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("greatest").alias("value"), none.alias("goals"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))))
    values = (counts.select("slicer", "value", "goals", F.lit(0).alias("begun"), F.lit(0).alias("ended")).unionByName(marks)
              .groupBy("slicer", "value").agg(*[F.sum(c).alias(c) for c in ("goals", "begun", "ended")]))
    up_to = Window.partitionBy("slicer").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reads = F.sum("begun").over(up_to) - F.sum("ended").over(up_to) + F.col("ended")
    files = F.sum("begun").over(Window.partitionBy("slicer"))
    return values.select("slicer", "value", "goals", files.alias("files"), reads.alias("files_read"))


@model_job
def clustered_facts(model: StarModel) -> DataFrame:
    """Store all goals with their edition's year and team, and answer each year and team from the stored table."""
    path = storage.workspace(model.spark, "clustered-goals", uuid.uuid4().hex)
    store_tiled(with_attributes(model, model.fact_goals, SLICERS), path, SLICERS, "goal_key")
    return slicer_reads(model.spark.read.parquet(path))
