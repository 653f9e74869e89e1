"""Deterministic surrogate keys and per-group positions.

A key is the 1-based position of a row in a total order.  A global window
would pull every row into one task, so large tables are range-partitioned on
the order, sorted within partitions and pinned with a reliable checkpoint
(range bounds are sampled, so the layout must not change between the count
and the numbering).  Each row's key is then its partition's offset plus its
position inside the partition, which ``monotonically_increasing_id`` exposes
in its low 33 bits.  Only one number per partition reaches the driver.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import StorageLevel

from starforge.operators.conform import tasks_for

_LOW_BITS = 1 << 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    is always used when present.  Only a local session without one gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-ckpt-"))
    return sc.getCheckpointDir()


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _pinned_layout(df: DataFrame, cols: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``cols``, pinned in the checkpoint folder.

    Sampling the range bounds reads the whole input once and the shuffle reads
    it again, so the input is cached for the duration: its plan (scans and
    lookups) runs once.  A lost cache block is recomputed from the same rows,
    and the pinned layout no longer depends on it.  Unless ``partitions`` is
    given, their number follows the rows, so that each is sorted in memory.
    """
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        laid_out = src.repartitionByRange(partitions or tasks_for(src, src.count()), *cols).sortWithinPartitions(*cols)
        return pin(laid_out)
    finally:
        src.unpersist(blocking=False)


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in order:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c)
    return out


def rank_key(df: DataFrame, order: Sequence[Column | str], name: str,
             partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 1-based position of each row in ``order``; returns (frame, rows).

    ``order`` entries may carry ``asc_nulls_last()`` and similar.  Ties keep
    distinct keys; identical rows are interchangeable.
    """
    cols = _sort_cols(order)
    pinned = _pinned_layout(df, cols, partitions)
    tagged = (pinned.withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id()))
    counts = dict(tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]),
                          F.col("_p") + 1)
    local = F.col("_m") - F.col("_p").cast("long") * F.lit(_LOW_BITS)
    keyed = tagged.withColumn(name, (offset + local + 1).cast("long")).drop("_p", "_m")
    return keyed.select(name, *[c for c in df.columns]), running


def small_rank_key(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Row-number key for a dimension whose size is fixed by its source tables."""
    w = Window.orderBy(*_sort_cols(order))
    return df.select(F.row_number().over(w).cast("long").alias(name), *df.columns)


def positions_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                     name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``group`` by ``order``.

    Unlike a window partitioned by the group, a hot group is spread over
    several range partitions; per (partition, group) counts give offsets.
    """
    cols = [F.col(g) for g in group] + _sort_cols(order)
    pinned = _pinned_layout(df, cols, partitions)
    tagged = (pinned.withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id()))
    runs = (tagged.groupBy("_p", *group)
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0")))
    before = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = (tagged.join(runs, ["_p", *group], "inner")
           .withColumn(name, (F.col("_off") + F.col("_m") - F.col("_m0") + 1).cast("long")))
    return out.select(*df.columns, name)
