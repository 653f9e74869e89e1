"""Conforming operators: scope filters, alias resolution, first-wins merges.

All of them are declarative DataFrame plans, so Catalyst can push filters
and prune columns through them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scope_filter(c: Column | str, include: str, exclude: str | None = None) -> Column:
    """Case-insensitive include pattern and optional exclude pattern (SQL LIKE syntax)."""
    c = _col(c)
    cond = c.ilike(include)
    if exclude:
        cond = cond & ~c.ilike(exclude)
    return cond


def alias_map(aliases: Mapping[str, str] | Sequence[tuple[str, str]]) -> Column:
    """A literal map column of source spelling -> canonical name."""
    pairs = list(aliases.items()) if isinstance(aliases, Mapping) else list(aliases)
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in pairs for x in kv])


def resolve_alias(c: Column | str, aliases) -> Column:
    """Replace a name by its canonical form when it exactly equals an alias; else keep it.

    One hop, exact match; NULL stays NULL.  The alias table is a literal map,
    so the lookup is an expression inside the scan stage, not a join.
    """
    c = _col(c)
    return F.coalesce(F.try_element_at(alias_map(aliases), c), c)


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that sorts ascending with NULLs last in every field."""
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


# About as many rows as one task sorts or merges at a time, whatever the size of the tables.
TASK_ROWS = 500_000


def dealt(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df`` dealt out by ``key`` to so many tasks that ``rows`` rows are about ``TASK_ROWS`` for each.

    Left to itself, adaptive execution joins partitions by their compressed size,
    and narrow rows then fill many times that in memory.
    """
    return df.repartition(rows // TASK_ROWS + 1, *key)


def tasks_for(df: DataFrame, rows: int) -> int:
    """The session's number of shuffle partitions, or more if ``rows`` rows would be over ``TASK_ROWS`` for each."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def dealt_if_large(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df`` for a join on ``key``, dealt out if the session's own partitions would be too large to sort in memory.

    The join then keeps that layout and brings its other side to it.
    """
    return dealt(df, rows, *key) if tasks_for(df, rows) > tasks_for(df, 0) else df


def _by_key(df: DataFrame, key: Sequence[str], rows: int = 0) -> DataFrame:
    """``df`` of about ``rows`` rows dealt out by ``key``, for merges of rows that rarely share one.

    Merging whole rows sorts them.  Done before the shuffle, that would sort all a
    scan task reads, in memory that grows with the files, and remove hardly a row.
    """
    large = dealt_if_large(df, rows, *key)
    return df.repartition(*key) if large is df else large


def first_wins(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], rows: int = 0) -> DataFrame:
    """One row per non-NULL ``key``: the row that sorts first by ``order`` (NULLs last).

    Rows with a NULL key part never conflict and are all kept, as a unique
    constraint ignores NULL keys.  ``rows``, the size of ``df`` if it is known,
    keeps the tasks of a large merge small.
    """
    rest = [c for c in df.columns if c not in key]
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = (_by_key(df.where(has_key), key, rows)
             .groupBy(*key)
             .agg(F.min_by(F.struct(*rest), nulls_last_key(*order)).alias("_w"))
             .select(*key, *[F.col("_w")[c].alias(c) for c in rest]))
    return keyed.unionByName(df.where(~has_key))


def latest_version(df: DataFrame, key: Sequence[str], version: str, rows: int = 0) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` column.

    Rows equal in key and version are copies, so any of them may win.  ``rows``
    is as for ``first_wins``.
    """
    rest = [c for c in df.columns if c not in key]
    return (_by_key(df, key, rows).groupBy(*key)
            .agg(F.max_by(F.struct(*rest), F.col(version)).alias("_w"))
            .select(*key, *[F.col("_w")[c].alias(c) for c in rest]))


def one_per_key(df: DataFrame, key: Sequence[str], rows: int = 0, deal: Sequence[str] = ()) -> DataFrame:
    """Drop re-landed copies: rows equal in ``key`` are identical, keep one; ``rows`` is as for ``first_wins``.

    ``deal`` names the columns of ``key`` that a join follows on, so that the rows are shuffled once for both.
    """
    return _by_key(df, deal or key, rows).dropDuplicates(list(key))


def new_members(candidates: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Candidates whose ``on`` value is not yet in ``dim`` (NULL candidates drop, as NOT IN)."""
    return (candidates.where(F.col(on).isNotNull())
            .join(dim.select(on).where(F.col(on).isNotNull()), on, "left_anti"))


def lookup_spread(df: DataFrame, dim: DataFrame, on: str, spread: str, rows: int = 0) -> DataFrame:
    """Left join to ``dim`` on ``on``; rows without a value are dealt over many tasks by ``spread``.

    They match nothing, yet a plain join would send them all to the task of the
    NULL key.  The second key holds 0 for every row that can match.  ``rows``, the
    size of ``df`` if it is known, keeps the tasks of a large join small.
    """
    deal = F.when(F.col(on).isNull(), F.pmod(F.xxhash64(spread), F.lit(1 << 12)) + 1).otherwise(0).alias("_deal")
    known = dim.select("*", F.when(F.col(on).isNull(), -1).otherwise(0).cast("long").alias("_deal"))
    return dealt_if_large(df.select("*", deal), rows, on, "_deal").join(known, [on, "_deal"], "left").drop("_deal")


# Most that a join may copy to every executor, and what a column of a row is reckoned at.
BROADCAST_BYTES = 32 << 20
COLUMN_BYTES = 64


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """A broadcast hint for a join side whose counted rows and columns fit ``BROADCAST_BYTES``.

    Larger sides get no hint, so the planner shuffles both sides (or adaptive
    execution broadcasts at run time when the measured size allows).
    ``rows`` passes a count already known; otherwise the side is counted.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n * len(df.columns) * COLUMN_BYTES <= BROADCAST_BYTES else df
