"""Constraint checks as queries that count violations.

Parquet tables carry no key constraints, so each constraint of the model is a
query: unique keys, required columns and foreign keys.  Each check returns
rows of (table_name, check_type, column_name, violations).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_COLUMNS = ("table_name", "check_type", "column_name", "violations")


def _row(df: DataFrame, table: str, check: str, column: str, violations) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_type"),
                     F.lit(column).alias("column_name"),
                     F.coalesce(violations, F.lit(0)).cast("long").alias("violations"))


class IntegrityError(RuntimeError):
    """Raised when a unique, not-null or foreign-key check finds violations."""


def constraint_report(tables: dict[str, DataFrame],
                      unique: Sequence[tuple[str, Sequence[str]]],
                      not_null: Sequence[tuple[str, str]],
                      foreign: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Every constraint of a set of tables, evaluated together however many tables there are.

    ``unique`` lists (table, key columns), ``not_null`` (table, column) and
    ``foreign`` (child table, column, parent table, parent column).

    Whole-number keys are summed up first, in one job.  A column whose values are
    all distinct needs no further check, and where they also have no gaps, a
    reference to it is valid if it lies in their range, so its table is only
    scanned.  For all other keys every single value is compared, as text, which is
    exact for integers and texts.
    """
    spans = _key_spans(tables, {(t, cols[0]) for t, cols in unique if len(cols) == 1} | {(p, pcol) for _, _, p, pcol in foreign})
    in_doubt = [(t, cols) for t, cols in unique if not (len(cols) == 1 and (t, cols[0]) in spans and spans[t, cols[0]].distinct)]
    ranged = [f for f in foreign if f[2:] in spans and spans[f[2:]].gapless and _is_whole(tables[f[0]], f[1])]
    looked_up = [f for f in foreign if f not in ranged]

    def key_text(cols: Sequence[str]) -> Column:
        if len(cols) == 1:
            return F.col(cols[0]).cast("string")
        return F.to_json(F.struct(*[F.col(c) for c in cols]))

    def has_all(cols: Sequence[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])

    found = "table_name string, column_name string, violations bigint"
    none_found = next(iter(tables.values())).sparkSession.createDataFrame([], found)
    dup = none_found
    if in_doubt:
        keys = reduce(DataFrame.unionByName, [
            tables[t].where(has_all(cols)).select(F.lit(t).alias("table_name"),
                                                  F.lit(",".join(cols)).alias("column_name"),
                                                  key_text(cols).alias("k"))
            for t, cols in in_doubt])
        dup = (keys.groupBy("table_name", "column_name", "k").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("table_name", "column_name")
               .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("violations")))
    unique_rows = (_spec_frame(tables, [(t, ",".join(c)) for t, c in unique])
                   .join(dup, ["table_name", "column_name"], "left")
                   .select("table_name", F.lit("unique").alias("check_type"), "column_name",
                           F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))

    by_table: dict[str, list[str]] = {}
    for t, c in not_null:
        by_table.setdefault(t, []).append(c)
    nulls = reduce(DataFrame.unionByName, [
        tables[t].select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing"))
            for c in cols])).alias("x")).select(F.lit(t).alias("table_name"), "x.*")
        for t, cols in by_table.items()])
    null_rows = (nulls.groupBy("table_name", "column_name")
                 .agg(F.count_if("missing").alias("violations"))
                 .select("table_name", F.lit("not_null").alias("check_type"), "column_name",
                         F.col("violations").cast("long").alias("violations")))

    orphans = none_found
    if looked_up:
        children = reduce(DataFrame.unionByName, [
            tables[c].where(F.col(col).isNotNull()).select(
                F.lit(c).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(f"{p}.{pcol}").alias("parent"), F.col(col).cast("string").alias("k"))
            for c, col, p, pcol in looked_up])
        # Counted before the join: a key that many rows share becomes one row.
        children = children.groupBy("table_name", "column_name", "parent", "k").agg(F.count(F.lit(1)).alias("n"))
        parents = reduce(DataFrame.unionByName, [
            tables[p].where(F.col(pcol).isNotNull()).select(
                F.lit(f"{p}.{pcol}").alias("parent"), F.col(pcol).cast("string").alias("k"))
            for p, pcol in sorted({(p, pcol) for _, _, p, pcol in looked_up})]).distinct()
        orphans = (children.join(parents, ["parent", "k"], "left_anti")
                   .select("table_name", "column_name", F.col("n").alias("violations")))
    for c in dict.fromkeys(f[0] for f in ranged):
        outside = [F.struct(F.lit(col).alias("column_name"), F.count_if(~F.col(col).between(*spans[p, pcol].ends)).alias("violations"))
                   for child, col, p, pcol in ranged if child == c]
        orphans = orphans.unionByName(tables[c].agg(F.array(*outside).alias("x")).select(F.lit(c).alias("table_name"), F.inline("x")))
    orphans = orphans.groupBy("table_name", "column_name").agg(F.sum("violations").alias("violations"))
    fk_rows = (_spec_frame(tables, [(c, col) for c, col, _, _ in foreign])
               .join(orphans, ["table_name", "column_name"], "left")
               .select("table_name", F.lit("foreign_key").alias("check_type"), "column_name",
                       F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
    return unique_rows.unionByName(null_rows).unionByName(fk_rows)


def _is_whole(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.IntegralType)


class KeySpan(NamedTuple):
    """What the values of a whole-number column have in common, NULLs aside."""

    distinct: bool
    gapless: bool
    ends: tuple[int, int]


def _key_spans(tables: dict[str, DataFrame], columns: set[tuple[str, str]]) -> dict[tuple[str, str], KeySpan]:
    """The ``KeySpan`` of every column of (table, column) that holds whole numbers and is not empty.

    64 neighbouring values share a row of the aggregation, each as one bit.  Tables
    are stored in the order of their keys, so tasks pass on hardly a row.
    """
    whole = [(t, c) for t, c in sorted(columns) if _is_whole(tables[t], c)]
    if not whole:
        return {}
    values = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull()).select(F.lit(i).alias("i"), F.col(c).cast("long").alias("k"))
        for i, (t, c) in enumerate(whole)])
    blocks = values.groupBy("i", F.shiftright("k", 6).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.expr("shiftleft(1L, CAST(k & 63 AS INT))")).alias("seen"),
        F.min("k").alias("low"), F.max("k").alias("high"))
    found = blocks.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.bit_count("seen")).alias("values"),
                                    F.min("low").alias("low"), F.max("high").alias("high")).collect()
    return {whole[r["i"]]: KeySpan(r["n"] == r["values"], r["high"] - r["low"] + 1 == r["values"], (r["low"], r["high"]))
            for r in found}


def _spec_frame(tables: dict[str, DataFrame], specs: Sequence[tuple[str, str]]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(list(specs), "table_name string, column_name string")


def check_counts(actual: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare counts with expectations, overall or per group.

    ``actual`` and ``expected`` carry the grouping ``keys`` and a count column
    named ``actual`` and ``expected`` respectively.  Groups missing on either
    side count as 0 there; ``matches`` tells whether the two agree.  Other
    columns of ``expected`` are kept.  Both sides are one row per group, so the
    full outer join is small.
    """
    a = actual.select(*keys, F.col("actual").cast("long").alias("actual"))
    e = expected.withColumn("expected", F.col("expected").cast("long"))
    others = [c for c in expected.columns if c not in (*keys, "expected")]
    out = a.join(e, [a[k].eqNullSafe(e[k]) for k in keys] or F.lit(True), "full_outer")
    cols = [F.coalesce(a[k], e[k]).alias(k) for k in keys]
    act = F.coalesce(F.col("actual"), F.lit(0))
    exp = F.coalesce(F.col("expected"), F.lit(0))
    return out.select(*cols, *others, act.alias("actual"), exp.alias("expected"), (act == exp).alias("matches"))
