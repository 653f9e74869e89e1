"""Likely canonical names for team names that the historical team feed doesn't know.

Names are compared by the two-character pieces they share.  Comparing every name
with every other is avoided by a prefix-filtered join: with the pieces of all
names in order of rarity, two names that are similar enough must share one of
their first few pieces, and sizes and positions rule out most pairs that do.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.feeds import RawFeeds

# Feed columns that hold team names, apart from the team feed itself.
NAME_COLUMNS = {
    "hist_tournaments": ("winner",), "hist_matches": ("home_team_name", "away_team_name"), "hist_goals": ("team_name",),
    "hist_bookings": ("team_name",), "hist_award_winners": ("team_name",), "cur_teams": ("team_name",), "manual_awards": ("team_name",),
}


def plain_name(name: str) -> str:
    """A name in lower case, without accents, and with one space for each run of other characters than letters and digits."""
    bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[\W_]+", " ", bare).strip()


def name_pieces(names: DataFrame) -> DataFrame:
    """``names`` (name) with their distinct two-character pieces; shorter names have none."""
    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({p[i:i + 2] for p in [plain_name(t)] for i in range(len(p) - 1)}))

    return names.select("name", pieces.asNondeterministic()("name").alias("pieces"))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(name, other, similarity) of all pairs whose similarity exceeds one half.

    Both sides have distinct names.  The similarity is twice the number of
    shared pieces over the sum of both names' pieces, so a pair needs more than a
    quarter of that sum, and neither name can have three times the other's pieces.
    """
    sides = [name_pieces(left).withColumn("side", F.lit(0)), name_pieces(right).withColumn("side", F.lit(1))]
    every = sides[0].unionByName(sides[1]).where(F.size("pieces") > 0)
    spread = every.select("side", "name", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
    rarity = spread.groupBy("piece").agg(F.count(F.lit(1)).alias("uses"))
    ranked = (spread.join(rarity, "piece").groupBy("side", "name", "n")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "piece"))).alias("ordered"))
              .select("side", "name", "n", F.expr("transform(ordered, o -> o.piece)").alias("pieces")))
    # More than a third of a name's pieces must be shared, whatever the other's size, so one is among the first two thirds.
    first = ranked.select("*", F.posexplode(F.expr("slice(pieces, 1, n - int(n / 3))")).alias("at", "piece"))
    one, two = (first.where(F.col("side") == k).select(*[F.col(c).alias(f"{c}{k}") for c in ("name", "n", "pieces", "at")], "piece") for k in (0, 1))
    possible = (one.join(two, "piece").where("4 * least(n0 - at0, n1 - at1) > n0 + n1")
                .select("name0", "name1", "pieces0", "pieces1").distinct())
    shared = F.size(F.array_intersect("pieces0", "pieces1"))
    similarity = (2 * shared / (F.size("pieces0") + F.size("pieces1"))).cast("double")
    return possible.select(F.col("name0").alias("name"), F.col("name1").alias("other"), similarity.alias("similarity")).where("similarity > 0.5")


def suggest_aliases(feeds: RawFeeds) -> DataFrame:
    """One row per unknown team name and similar known one: source_name, suggested_name, similarity and uses.

    A name is unknown if no team of the historical feed has exactly this name.
    One without a similar known name has a single row without a suggestion: it
    is probably a new team.  ``uses`` counts the name in all feeds, repeated rows included.
    """
    columns = [feeds[feed].select(F.explode(F.array(*names)).alias("name")).where("name IS NOT NULL").groupBy("name").count()
               for feed, names in NAME_COLUMNS.items() if feeds.has(feed)]
    known = feeds["hist_teams"].where("team_name IS NOT NULL").select(F.col("team_name").alias("name")).distinct()
    unknown = (reduce(DataFrame.unionByName, columns).groupBy("name").agg(F.sum("count").cast("long").alias("uses"))
               .join(known, "name", "left_anti"))
    found = similar_names(unknown.select("name"), known)
    return unknown.join(found, "name", "left").select(F.col("name").alias("source_name"), F.col("other").alias("suggested_name"), "similarity", "uses")


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggested canonical names for the unknown team names of the feeds under ``root``."""
    return suggest_aliases(RawFeeds(spark, root))


# Reference SQL (DuckDB, raw feeds as views): all pairs of names compared.
ALIAS_SUGGESTIONS_SQL = """
WITH uses AS (SELECT name, count(*) AS uses FROM (""" + "\nUNION ALL ".join(
    f"SELECT {c} AS name FROM {feed}" for feed, columns in NAME_COLUMNS.items() for c in columns) + """) n WHERE name IS NOT NULL GROUP BY name),
plain AS (SELECT name, trim(regexp_replace(strip_accents(lower(name)), '[^\\p{L}\\p{N}]+', ' ', 'g')) AS p
          FROM (SELECT name FROM uses UNION SELECT team_name FROM hist_teams) x),
pieces AS (SELECT name, list_distinct(list_transform(range(1, length(p)), lambda i: substring(p, i, 2))) AS s FROM plain),
pairs AS (SELECT u.name, t.name AS other, 2.0::DOUBLE * len(list_intersect(u.s, t.s)) / (len(u.s) + len(t.s)) AS similarity
          FROM pieces u, pieces t WHERE t.name IN (SELECT team_name FROM hist_teams) AND len(u.s) > 0 AND len(t.s) > 0)
SELECT u.name AS source_name, p.other AS suggested_name, p.similarity, u.uses
FROM uses u LEFT JOIN (SELECT * FROM pairs WHERE similarity > 0.5) p ON p.name = u.name
WHERE u.name NOT IN (SELECT team_name FROM hist_teams WHERE team_name IS NOT NULL)
"""
