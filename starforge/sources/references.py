"""Which columns of the raw feeds refer to columns of other feeds.

Before any model exists this shows how the feeds hang together: a column refers
to another if nearly all of its values occur there.  All columns are compared at
once.  Each value is shuffled once with its count per column; values that occur
in the same columns are then added up, and only these few sums are paired.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.feeds import FEED_SCHEMAS, OPTIONAL_SCHEMAS, RawFeeds

# A column refers to another if at least this many percent of its values occur there.
LEAST_PERCENT = 95
_KINDS = {T.StringType: "text", T.LongType: "number"}


def column_references(tables: dict[str, DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per text or bigint column and column of the same type in another table that it refers to.

    Values are compared exactly and counted by row; nulls don't count.  Returns
    feed, column_name, ref_feed, ref_column, row_count (rows with a value),
    matched_rows (those whose value occurs in the other column) and ref_unique
    (no value of the other column stands in two rows that differ anywhere).
    """
    def cells(name: str, df: DataFrame) -> DataFrame:
        # A hash passes over nulls, so rows with nulls in different places differ only by the marks.
        row = F.xxhash64(*[c for f in df.schema for c in (F.col(f.name), F.col(f.name).isNull())]).alias("row")
        values = [F.struct(F.lit(place[name, f.name]).alias("place"), F.lit(_KINDS[type(f.dataType)]).alias("kind"), F.col(f.name).cast("string").alias("value"))
                  for f in df.schema if type(f.dataType) in _KINDS]
        return df.select(row, F.inline(F.array(*values))).where("value IS NOT NULL")

    # Cells carry the number of their column, not its names, which would outweigh most values.
    named = [(name, f.name) for name, df in tables.items() for f in df.schema if type(f.dataType) in _KINDS]
    place = {column: i for i, column in enumerate(named)}
    counts = (reduce(DataFrame.unionByName, [cells(*t) for t in tables.items()]).groupBy("kind", "value", "place")
              .agg(F.count(F.lit(1)).alias("n"), (F.min("row") != F.max("row")).alias("repeats")))
    places = counts.groupBy("kind", "value").agg(F.array_sort(F.collect_list(F.struct("place", "n", "repeats"))).alias("at"))
    # A value has at most one entry per column, and values of the same columns are added up before they are paired.
    shared = places.select(F.transform("at", lambda a: F.struct(a["place"], a["repeats"])).alias("others"), F.inline("at"))
    few = shared.groupBy("others", "place").agg(F.sum("n").alias("n"))
    names = F.array(*[F.struct(F.lit(feed).alias("feed"), F.lit(column).alias("column_name")) for feed, column in named])
    sums = few.select(F.transform("others", lambda a: F.struct(names[a["place"]]["feed"], names[a["place"]]["column_name"], a["repeats"])).alias("others"),
                      names[F.col("place")]["feed"].alias("feed"), names[F.col("place")]["column_name"].alias("column_name"), "n")
    pairs = sums.select("feed", "column_name", "n", F.inline("others").alias("ref_feed", "ref_column", "repeats"))
    rows = F.when((F.col("feed") == F.col("ref_feed")) & (F.col("column_name") == F.col("ref_column")), F.col("n"))
    own = sums.groupBy("feed", "column_name").agg(F.sum("n").alias("row_count"))
    unique = (pairs.where(rows.isNotNull()).groupBy(F.col("feed").alias("ref_feed"), F.col("column_name").alias("ref_column"))
              .agg((~F.bool_or("repeats")).alias("ref_unique")))
    matched = (pairs.where("feed != ref_feed").groupBy("feed", "column_name", "ref_feed", "ref_column").agg(F.sum("n").alias("matched_rows")))
    return (matched.join(own, ["feed", "column_name"]).where(100 * F.col("matched_rows") >= least_percent * F.col("row_count"))
            .join(unique, ["ref_feed", "ref_column"])
            .select("feed", "column_name", "ref_feed", "ref_column", "row_count", "matched_rows", "ref_unique"))


def feed_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the columns of all feeds under ``root``."""
    feeds = RawFeeds(spark, root)
    return column_references({name: feeds[name] for name in (*FEED_SCHEMAS, *OPTIONAL_SCHEMAS) if feeds.has(name)})


# Reference SQL (DuckDB, raw feeds as views): every column joined with every other.
_COLUMNS = [(feed, f.name, _KINDS[type(f.dataType)]) for feed, schema in (FEED_SCHEMAS | OPTIONAL_SCHEMAS).items()
            for f in schema if type(f.dataType) in _KINDS]
FEED_REFERENCES_SQL = "WITH cells AS (" + "\nUNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS col, '{kind}' AS kind, CAST(\"{c}\" AS VARCHAR) AS v, count(*) AS n, count(DISTINCT CAST(t AS VARCHAR)) AS variants "
    f"FROM {feed} t WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\"" for feed, c, kind in _COLUMNS) + """),
columns AS (SELECT feed, col, sum(n) AS n, max(variants) = 1 AS is_unique FROM cells GROUP BY feed, col),
matched AS (SELECT a.feed, a.col, b.feed AS ref_feed, b.col AS ref_col, sum(a.n) AS n
            FROM cells a JOIN cells b ON a.kind = b.kind AND a.v = b.v AND a.feed <> b.feed GROUP BY ALL)
SELECT m.feed, m.col, m.ref_feed, m.ref_col, c.n, m.n, r.is_unique
FROM matched m JOIN columns c ON c.feed = m.feed AND c.col = m.col JOIN columns r ON r.feed = m.ref_feed AND r.col = m.ref_col
WHERE m.n >= 0.95 * c.n
"""
