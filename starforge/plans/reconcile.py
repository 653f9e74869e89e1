"""Account for every feed row of a model build: loaded, repeated, out of scope or without a known team."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.config import CURRENT, HISTORICAL, MANUAL
from starforge.operators.checks import check_counts
from starforge.operators.conform import dealt
from starforge.plans.model import CARD_EVENTS, GOAL_EVENTS, StarModel, model_job

# Each loaded table and source, with the feed it comes from.
LOADS = {
    ("fact_matches", HISTORICAL): "hist_matches", ("fact_matches", CURRENT): "cur_matches",
    ("fact_goals", HISTORICAL): "hist_goals", ("fact_goals", CURRENT): "cur_match_events",
    ("fact_bookings", HISTORICAL): "hist_bookings", ("fact_bookings", CURRENT): "cur_match_events",
    ("fact_awards", HISTORICAL): "hist_award_winners", ("fact_awards", MANUAL): "manual_awards",
    ("dim_player_current", CURRENT): "cur_squads_and_players",
    ("fact_match_events_current", CURRENT): "cur_match_events",
    ("fact_match_team_stats_current", CURRENT): "cur_match_team_stats",
}
_NATIVE_IDS = {
    "hist_matches": ["match_id"], "cur_matches": ["match_id"], "hist_goals": ["goal_id"], "hist_bookings": ["booking_id"],
    "hist_award_winners": ["award_winner_id"], "manual_awards": ["award_name"], "cur_squads_and_players": ["player_id"],
    "cur_match_events": ["event_id"], "cur_match_team_stats": ["match_id", "team_id"],
}
_EVENT_TYPES = {"fact_goals": GOAL_EVENTS, "fact_bookings": CARD_EVENTS}
_KEYS = ["table_name", "source"]


def _known(df: DataFrame, on: Column | str, members: DataFrame, flag: str, rows: int | None = None) -> DataFrame:
    """``df`` with ``flag``: whether ``on`` is among the distinct values of the one-column ``members``.

    ``rows`` is the size of both sides together where ``members`` may be large too.
    """
    side = members.toDF("_member").withColumn(flag, F.lit(True))
    out = df.withColumn("_on", F.col(on) if isinstance(on, str) else on)
    if rows is not None:
        out, side = dealt(out, rows, "_on"), dealt(side, rows, "_member")
    return out.join(side, F.col("_on") == F.col("_member"), "left").drop("_on", "_member").fillna(False, [flag])


def _feed_rows(model: StarModel, table: str, source: str, feed: str) -> DataFrame:
    """The feed's rows for one load: native ids, and whether the edition or match and the team are in the model."""
    rows = model.raw[feed]
    if feed == "cur_match_events" and table in _EVENT_TYPES:
        rows = rows.where(F.col("event_type").isin(*_EVENT_TYPES[table]))
    if feed in ("hist_matches", "hist_award_winners"):
        editions = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id"))
        rows = _known(rows, "tournament_id", editions, "in_scope")
    elif table != "fact_matches" and "match_id" in rows.columns:
        matches = model.fact_matches.where(F.col("source") == source).select("source_match_id")
        rows = _known(rows, F.col("match_id").cast("string"), matches, "in_scope",
                      model.size_of(feed) + model.size_of("fact_matches"))
    else:
        rows = rows.withColumn("in_scope", F.lit(True))
    if table == "fact_matches":
        rows = rows.withColumn("resolved", F.lit(True))
    elif "team_id" in rows.columns and source == CURRENT:
        teams = model.team_id_crosswalk.where(F.col("team_key").isNotNull()).select("team_id")
        rows = _known(rows, "team_id", model.bounded("team_id_crosswalk", teams), "resolved")
    else:
        name = model.hist_team_name("team_name") if table == "fact_goals" else model.canonical("team_name")
        rows = _known(rows, name, model.bounded("dim_team", model.dim_team.select("team_name")), "resolved")
    return rows.select(*_NATIVE_IDS[feed], "in_scope", "resolved")


def _account(model: StarModel, table: str, source: str, feed: str) -> DataFrame:
    """One row: how many rows the feed has for a load, and how many ids fall under each reason."""
    ids = _NATIVE_IDS[feed]
    once = dealt(_feed_rows(model, table, source, feed), model.size_of(feed), *ids).groupBy(*ids).agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("in_scope").alias("in_scope"), F.bool_or("resolved").alias("resolved"))
    return once.agg(
        F.sum("n").alias("raw_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.count_if(~F.col("in_scope")).alias("out_of_scope_rows"),
        F.count_if(F.col("in_scope") & ~F.col("resolved")).alias("unresolved_rows"),
        F.count_if(F.col("in_scope") & F.col("resolved")).alias("expected")).select(
        F.lit(table).alias("table_name"), F.lit(source).alias("source"), "*")


@model_job
def load_reconciliation(model: StarModel) -> DataFrame:
    """Expected and loaded rows of each table and source, and why the other feed rows were dropped.

    A difference is reported, never raised.  A feed that is absent counts as empty.
    """
    accounts = reduce(DataFrame.unionByName, [
        _account(model, table, source, feed) for (table, source), feed in LOADS.items() if model.raw.has(feed)])
    # A zero for every load keeps those without any rows in the report.
    loaded = [model.spark.createDataFrame([(*load, 0) for load in LOADS], "table_name string, source string, n long")]
    for table in dict.fromkeys(table for table, _ in LOADS):
        built = getattr(model, table)
        source = F.col("source") if "source" in built.columns else F.lit(CURRENT)
        loaded.append(built.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(table).alias("table_name"), "source", "n"))
    actual = reduce(DataFrame.unionByName, loaded).groupBy(*_KEYS).agg(F.sum("n").alias("actual"))
    dropped = ["raw_rows", "repeated_rows", "out_of_scope_rows", "unresolved_rows"]
    return check_counts(actual, accounts, _KEYS).select(
        *_KEYS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in dropped],
        F.col("expected").alias("expected_rows"), F.col("actual").alias("loaded_rows"))
