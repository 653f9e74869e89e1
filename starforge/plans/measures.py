"""Named measures of the report, evaluated per conformed team.

Every measure aggregates one fact on its own (map-side partial aggregation
first) and only then meets the small team dimension, so no fact is joined to
another fact before it is reduced.  A team filter reaches matches through the
side rows of ``StarModel.sides``, and the other facts through their own
``team_key``.  ``evaluate`` is the general form: any set of measures under
slicers on dimension attributes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import CURRENT, HISTORICAL
from starforge.operators.conform import dealt_if_large
from starforge.plans.model import StarModel, model_job


def _per_team(model: StarModel, agg: DataFrame, cols: Sequence[str], zero: bool = True) -> DataFrame:
    """Every dim_team team with the aggregated columns; missing counts become 0."""
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    out = teams.join(agg, "team_key", "left")
    sel = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if zero else F.col(c) for c in cols]
    return out.select("team_name", *sel)


def _team_sides(model: StarModel) -> DataFrame:
    """Side rows of a resolved team, with a flag for the second row of a self-meeting."""
    s = model.sides.where(F.col("team_key").isNotNull())
    return s.withColumn("_repeat", (F.col("side") == "away") &
                        F.col("team_key").eqNullSafe(F.col("opponent_key")))


def _wdl_agg(model: StarModel) -> DataFrame:
    s = model.sides.where(F.col("team_key").isNotNull())
    return s.groupBy("team_key").agg(
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("draws"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("losses"))


def _played_agg(model: StarModel) -> DataFrame:
    # A match appears at most twice for a team (a self-meeting after a merge);
    # dropping that second row counts each match once without a distinct.
    return (_team_sides(model).where(~F.col("_repeat")).groupBy("team_key")
            .agg(F.count(F.lit(1)).alias("matches")))


def _titles_agg(model: StarModel) -> DataFrame:
    teams = model.bounded("dim_team", model.dim_team.select("team_key", F.col("team_name").alias("winner")))
    return (model.dim_tournament.join(teams, "winner", "inner").groupBy("team_key")
            .agg(F.count(F.lit(1)).alias("titles")))


@model_job
def matches_played(model: StarModel) -> DataFrame:
    """Distinct matches per team in either role; a self-meeting counts once."""
    return _per_team(model, _played_agg(model), ["matches"])


@model_job
def wins_draws_losses(model: StarModel) -> DataFrame:
    """Wins, draws and losses per team from scores alone; a shootout is a draw."""
    return _per_team(model, _wdl_agg(model), ["wins", "draws", "losses"])


@model_job
def title_wins(model: StarModel) -> DataFrame:
    """Editions won per team: canonical winner equal to the team name."""
    return _per_team(model, _titles_agg(model), ["titles"])


def _goal_counts(model: StarModel, cond: Column, name: str) -> DataFrame:
    g = model.fact_goals.where(cond)
    return g.groupBy("team_key").agg(F.count(F.lit(1)).alias(name))


@model_job
def goals_scored(model: StarModel) -> DataFrame:
    """Non-own goals per team, historical penalties and current shootout goals included."""
    return _per_team(model, _goal_counts(model, ~F.col("own_goal"), "goals"), ["goals"])


@model_job
def in_play_penalty_goals(model: StarModel) -> DataFrame:
    """Historical in-play penalty goals per team."""
    cond = (F.col("source") == HISTORICAL) & F.col("penalty")
    return _per_team(model, _goal_counts(model, cond, "penalty_goals"), ["penalty_goals"])


@model_job
def shootout_goals(model: StarModel) -> DataFrame:
    """Current-edition shootout goals per team."""
    cond = (F.col("source") == CURRENT) & F.col("penalty")
    return _per_team(model, _goal_counts(model, cond, "shootout_goals"), ["shootout_goals"])


def _shootout_agg(model: StarModel) -> DataFrame:
    return (_team_sides(model).where(F.col("penalty_shootout") & ~F.col("_repeat"))
            .groupBy("team_key").agg(F.count(F.lit(1)).alias("shootout_matches")))


@model_job
def shootout_matches(model: StarModel) -> DataFrame:
    """Matches decided by a shootout per team, either role, both sources."""
    return _per_team(model, _shootout_agg(model), ["shootout_matches"])


def _card_agg(model: StarModel) -> DataFrame:
    c = F.col("card_type")
    return model.fact_bookings.groupBy("team_key").agg(
        F.count_if(c == "Yellow").alias("yellow"),
        F.count_if(c == "Second Yellow").alias("second_yellow"),
        F.count_if(c == "Red").alias("red"),
        F.count(F.lit(1)).alias("total_cards"))


@model_job
def card_counts(model: StarModel) -> DataFrame:
    """Yellow, second-yellow, red and all cards per team."""
    return _per_team(model, _card_agg(model), ["yellow", "second_yellow", "red", "total_cards"])


@model_job
def avg_possession(model: StarModel) -> DataFrame:
    """Mean possession share per team over its current-edition stat rows."""
    s = model.fact_match_team_stats_current.groupBy("team_key").agg(
        F.avg(F.col("possession_pct").cast("double")).alias("avg_possession"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return teams.join(s, "team_key", "inner").select("team_name", "avg_possession")


@model_job
def avg_shots_per_match(model: StarModel) -> DataFrame:
    """Shots per match per team: summed shots over the team's distinct stat matches."""
    per_match = (model.fact_match_team_stats_current.groupBy("team_key", "match_key")
                 .agg(F.sum("total_shots").alias("shots")))
    s = per_match.groupBy("team_key").agg(
        F.try_divide(F.sum("shots").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("avg_shots"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return teams.join(s, "team_key", "inner").select("team_name", "avg_shots")


def _detail_sides(model: StarModel) -> DataFrame:
    """Current detail matches once per team playing in them (a self-meeting once)."""
    d = model.fact_matches_current_detail.select("match_key", "home_xg", "away_xg")
    m = model.fact_matches.where(F.col("source") == CURRENT).select(
        "match_key", "home_team_key", "away_team_key", "home_score", "away_score")
    j = d.join(m, "match_key", "inner")
    second = F.when(~F.col("away_team_key").eqNullSafe(F.col("home_team_key")), F.col("away_team_key"))
    teams = F.array(F.col("home_team_key"), second)
    return (j.select("*", F.explode(teams).alias("team_key"))
            .where(F.col("team_key").isNotNull()))


@model_job
def avg_xg_per_match(model: StarModel) -> DataFrame:
    """Mean combined expected goals of the current matches each team played."""
    s = (_detail_sides(model).where(F.col("home_xg").isNotNull() & F.col("away_xg").isNotNull())
         .groupBy("team_key")
         .agg(F.avg((F.col("home_xg") + F.col("away_xg")).cast("double")).alias("avg_xg")))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return teams.join(s, "team_key", "inner").select("team_name", "avg_xg")


@model_job
def total_xg_and_goals(model: StarModel) -> DataFrame:
    """Total expected goals beside actual goals per team over its current matches."""
    s = _detail_sides(model).groupBy("team_key").agg(
        F.sum(F.col("home_xg") + F.col("away_xg")).cast("double").alias("total_xg"),
        F.sum(F.col("home_score") + F.col("away_score")).cast("long").alias("total_goals"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return teams.join(s, "team_key", "inner").select("team_name", "total_xg", "total_goals")


# ------------------------------------------------------------ filter context
@dataclass(frozen=True)
class Measure:
    """A named aggregate over one fact; counts without rows are 0, other measures null."""

    fact: str
    agg: Callable[[], Column]
    zero: bool = True


MEASURES: dict[str, Measure] = {
    "matches_played": Measure("matches", lambda: F.count_if("played")),
    "wins": Measure("matches", lambda: F.count_if("won")),
    "draws": Measure("matches", lambda: F.count_if("drawn")),
    "losses": Measure("matches", lambda: F.count_if("lost")),
    "shootout_matches": Measure("matches", lambda: F.count_if("shootout")),
    "goals_scored": Measure("goals", lambda: F.count_if(~F.col("own_goal"))),
    "in_play_penalty_goals": Measure("goals", lambda: F.count_if((F.col("source") == HISTORICAL) & F.col("penalty"))),
    "shootout_goals": Measure("goals", lambda: F.count_if((F.col("source") == CURRENT) & F.col("penalty"))),
    "yellow_cards": Measure("cards", lambda: F.count_if(F.col("card_type") == "Yellow")),
    "second_yellow_cards": Measure("cards", lambda: F.count_if(F.col("card_type") == "Second Yellow")),
    "red_cards": Measure("cards", lambda: F.count_if(F.col("card_type") == "Red")),
    "total_cards": Measure("cards", lambda: F.count(F.lit(1))),
    "avg_possession": Measure("stats", lambda: F.avg(F.col("possession_pct").cast("double")), zero=False),
    "avg_shots": Measure("stats", lambda: F.try_divide(F.sum("total_shots").cast("double"), F.count_distinct("match_key").cast("double")), zero=False),
    "avg_xg": Measure("xg", lambda: F.avg(F.col("total_xg").cast("double")), zero=False),
    "total_xg": Measure("xg", lambda: F.sum("total_xg").cast("double"), zero=False),
    "titles": Measure("titles", lambda: F.count(F.lit(1))),
}

# Attribute -> the dimension that holds it and the key by which facts reach that dimension.
MATCH_ATTRIBUTES = {
    "tournament_id": ("dim_tournament", "tournament_id"), "tournament_name": ("dim_tournament", "tournament_id"),
    "year": ("dim_tournament", "tournament_id"), "host_country": ("dim_tournament", "tournament_id"),
    "stage_name": ("dim_stage", "stage_key"),
    "stadium_name": ("dim_venue", "venue_key"), "city": ("dim_venue", "venue_key"), "country": ("dim_venue", "venue_key"),
}
TEAM_ATTRIBUTES = {"team_name": ("dim_team", "team_key"), "confederation_name": ("dim_team", "team_key")}
# Editions have winners; stages, venues and single matches have not, so they don't narrow titles down.
TITLE_ATTRIBUTES = ("tournament_id", "tournament_name", "year", "host_country", *TEAM_ATTRIBUTES)
# Every fact row carries these itself; the card type belongs to cards alone.
FACT_ATTRIBUTES = ("match_key", "source", "card_type")

_MATCH_FLAGS = ("played", "won", "drawn", "lost", "shootout")


def _match_rows(model: StarModel, per_team: bool) -> DataFrame:
    """Matches as flags: one row per match, or one per side with that side's view of the result.

    A side that meets itself is counted as played once.
    """
    home, away = F.col("home_score"), F.col("away_score")
    keys = ["match_key", "source", "tournament_id", "stage_key", "venue_key"]
    shootout = F.col("penalty_shootout").alias("shootout")
    if not per_team:
        return model.fact_matches.select(*keys, F.lit(True).alias("played"), (home != away).alias("won"),
                                         (home == away).alias("drawn"), (home != away).alias("lost"), shootout)

    def side(team: str, first: Column, own: Column, other: Column) -> Column:
        return F.struct(F.col(team).alias("team_key"), F.lit(team == "home_team_key").alias("at_home"), first.alias("played"), (own > other).alias("won"),
                        (own == other).alias("drawn"), (own < other).alias("lost"),
                        (first & F.col("penalty_shootout")).alias("shootout"))

    second = ~F.col("home_team_key").eqNullSafe(F.col("away_team_key"))
    return model.fact_matches.select(*keys, F.inline(F.array(side("home_team_key", F.lit(True), home, away),
                                                             side("away_team_key", second, away, home))))


def _xg_rows(model: StarModel, per_team: bool) -> DataFrame:
    """Both sides' expected goals of each current match that has them: one row, or one per team playing in it."""
    xg = (F.col("home_xg") + F.col("away_xg")).alias("total_xg")
    rows = _detail_sides(model).select("match_key", "team_key", xg) if per_team else model.fact_matches_current_detail.select("match_key", xg)
    return rows.where("total_xg IS NOT NULL").withColumn("source", F.lit(CURRENT))


def _title_rows(model: StarModel) -> DataFrame:
    """Editions with their winner's team key; editions won by no modelled team are left out."""
    teams = model.bounded("dim_team", model.dim_team.select("team_key", F.col("team_name").alias("winner")))
    return model.dim_tournament.join(teams, "winner", "inner").select("tournament_id", "team_key")


def with_attributes(model: StarModel, fact: DataFrame, names: Sequence[str]) -> DataFrame:
    """``fact`` with the named dimension attributes; an unresolved key leaves them null."""
    wanted: dict[tuple[str, str], list[str]] = {}
    for name in names:
        place = MATCH_ATTRIBUTES.get(name) or TEAM_ATTRIBUTES.get(name)
        if place:
            wanted.setdefault(place, []).append(name)
    through_match = sorted({key for _, key in wanted if key not in fact.columns})
    if through_match:
        fact = fact.join(model.fact_matches.select("match_key", *through_match), "match_key", "inner")
    for (table, key), columns in wanted.items():
        columns = [c for c in columns if c != key]
        if columns:
            fact = fact.join(model.bounded(table, getattr(model, table).select(key, *columns)), key, "left")
    return fact


def evaluate(model: StarModel, measures: Sequence[str], by: Sequence[str] = ("team_name",),
             where: dict | None = None) -> DataFrame:
    """Evaluate measures grouped by dimension attributes under slicers.

    ``by`` and ``where`` take any of ``MATCH_ATTRIBUTES``, ``TEAM_ATTRIBUTES``
    and ``FACT_ATTRIBUTES``; ``where`` maps them to a value or several.  A
    filter on ``match_key`` drills through to single matches.  ``card_type``
    filters the card measures alone and can group only those.

    Each fact is aggregated once, with all of its measures, before the small
    results are folded together.  Within a group a match counts once, however
    many of its sides the group holds.  Rows without a known team are left out
    as soon as a team attribute is used.  Titles belong to an edition and its
    winner, so slicers on stages, venues and matches leave them as they are.
    """
    where = {c: list(v) if isinstance(v, (list, tuple, set)) else [v] for c, v in (where or {}).items()}
    used = list(dict.fromkeys([*by, *where]))
    if unknown := set(used) - {*MATCH_ATTRIBUTES, *TEAM_ATTRIBUTES, *FACT_ATTRIBUTES}:
        raise ValueError(f"unknown attributes: {sorted(unknown)}")
    if "card_type" in by and any(MEASURES[m].fact != "cards" for m in measures):
        raise ValueError("only card measures can be grouped by card_type")
    per_team = any(c in TEAM_ATTRIBUTES for c in used)
    facts = {"matches": lambda: _match_rows(model, per_team), "goals": lambda: model.fact_goals,
             "cards": lambda: model.fact_bookings, "xg": lambda: _xg_rows(model, per_team), "titles": lambda: _title_rows(model),
             "stats": lambda: model.fact_match_team_stats_current.withColumn("source", F.lit(CURRENT))}
    # Titles don't depend on every slicer, so groups that are told apart by others have their titles looked up.
    title_by = [c for c in by if c in TITLE_ATTRIBUTES]
    apart = "titles" in measures and len(title_by) < len(by)
    asked = [m for m in measures if not (apart and m == "titles")] or ["matches_played"]
    parts = []
    for fact in dict.fromkeys(MEASURES[m].fact for m in [*asked, *(["titles"] if apart else [])]):
        own_by, reached = (title_by, [c for c in used if c in TITLE_ATTRIBUTES]) if fact == "titles" else (by, used)
        rows = facts[fact]()
        if per_team:
            rows = rows.where(F.col("team_key").isNotNull())
        rows = with_attributes(model, rows, reached)
        for column, values in where.items():
            if (column in reached) and (column != "card_type" or fact == "cards"):
                rows = rows.where(F.col(column).isin(*values))
        if fact == "matches" and per_team and "team_name" not in by:
            # Both sides of a match may be in one group.
            rows = rows.groupBy(*dict.fromkeys(["match_key", *by])).agg(*[F.bool_or(f).alias(f) for f in _MATCH_FLAGS])
        if fact == "xg" and per_team and "team_name" not in by:
            rows = rows.groupBy(*dict.fromkeys(["match_key", *by])).agg(F.max("total_xg").alias("total_xg"))
        found = rows.groupBy(*own_by).agg(*[MEASURES[m].agg().alias(m) for m in dict.fromkeys([*asked, *measures]) if MEASURES[m].fact == fact])
        if fact == "titles" and apart:
            titles = found
        else:
            parts.append(found)
    # One row per group and fact: stack them and fold with one aggregation.
    # Null group values form one group, as slicers do.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    folded = stacked.groupBy(*by).agg(*[F.max(m).alias(m) for m in asked])
    if apart:
        same = reduce(lambda a, b: a & b, [F.col(f"f.{c}").eqNullSafe(F.col(f"t.{c}")) for c in title_by], F.lit(True))
        folded = folded.alias("f").join(F.broadcast(titles.alias("t")), same, "left").select("f.*", "t.titles")
    return folded.select(*by, *[F.coalesce(m, F.lit(0)).cast("long").alias(m) if MEASURES[m].zero else F.col(m)
                                for m in measures])


@model_job
def measure_filter_context(model: StarModel) -> DataFrame:
    """Team page of the current edition: every team measure under the edition slicer."""
    return evaluate(model, list(MEASURES), by=("team_name",),
                    where={"tournament_id": model.config.current_edition["tournament_id"]})


def _goal_and_card_counts() -> dict[str, Column]:
    names = {"goals": "goals_scored", "penalty_goals": "in_play_penalty_goals", "shootout_goals": "shootout_goals",
             "yellow": "yellow_cards", "second_yellow": "second_yellow_cards", "red": "red_cards"}
    return {short: MEASURES[name].agg() for short, name in names.items()}


@model_job
def match_measures(model: StarModel) -> DataFrame:
    """Every measure for each single match, as its drill-through shows them.

    Counts are 0 without rows; statistics and expected goals exist only for
    matches of the current edition and are null elsewhere.
    """
    counts = _goal_and_card_counts()
    goals = model.fact_goals.groupBy("match_key").agg(
        *[counts[c].alias(c) for c in ("goals", "penalty_goals", "shootout_goals")])
    cards = model.fact_bookings.groupBy("match_key").agg(
        *[counts[c].alias(c) for c in ("yellow", "second_yellow", "red")], F.count(F.lit(1)).alias("total_cards"))
    stats = model.fact_match_team_stats_current.groupBy("match_key").agg(
        MEASURES["avg_possession"].agg().alias("avg_possession"), F.sum("total_shots").cast("long").alias("total_shots"))
    detail = model.fact_matches_current_detail.select(
        "match_key", (F.col("home_xg") + F.col("away_xg")).cast("double").alias("total_xg"))
    out = dealt_if_large(model.fact_matches.select("match_key", "source", "source_match_id"), model.size_of("fact_matches"), "match_key")
    for part in (goals, cards, stats, detail):
        out = out.join(part, "match_key", "left")
    return out.select("source", "source_match_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                     for c in (*counts, "total_cards")],
                      "avg_possession", "total_shots", "total_xg")


CUBE_SLICERS = ("year", "host_country", "source", "stage_name", "team_name")


@model_job
def measure_cube(model: StarModel) -> DataFrame:
    """Count measures for every combination of edition, host, source, stage and team slicers.

    ``slicers`` names the slicers a row uses; the others are null there.  The
    facts are reduced to one row per combination of all slicers first, so only
    those few rows are expanded into the subsets.  A match counts for each of
    its teams where teams are told apart, else once: its home side carries it.
    """
    counts = _goal_and_card_counts()
    at_home = F.col("at_home")
    parts = {
        "matches": (_match_rows(model, True), {
            "per_team": F.count_if("played"), "once": F.count_if(at_home),
            "shootouts_per_team": F.count_if("shootout"), "shootouts_once": F.count_if(at_home & F.col("shootout"))}),
        "goals": (model.fact_goals, {c: counts[c] for c in ("goals", "penalty_goals", "shootout_goals")}),
        "cards": (model.fact_bookings, {c: counts[c] for c in ("yellow", "second_yellow", "red")}),
    }
    reduced = [with_attributes(model, fact, CUBE_SLICERS).groupBy(*CUBE_SLICERS)
               .agg(*[a.alias(c) for c, a in aggs.items()], F.count(F.lit(1)).alias(f"{name}_rows"))
               for name, (fact, aggs) in parts.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reduced)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    by_team = F.grouping("team_name") == 0
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_SLICERS])
    cube = stacked.cube(*CUBE_SLICERS).agg(
        used.alias("slicers"), F.when(by_team, total("per_team")).otherwise(total("once")).alias("matches"),
        F.when(by_team, total("shootouts_per_team")).otherwise(total("shootouts_once")).alias("shootout_matches"),
        *[total(c).alias(c) for c in counts], (total("goals_rows") + total("cards_rows")).alias("_rows"))
    return (cube.where(F.col("matches") + F.col("_rows") > 0)
            .select("slicers", *CUBE_SLICERS, "matches", "shootout_matches", *counts))


AVERAGE_SLICERS = ("year", "host_country", "stage_name", "team_name")


@model_job
def average_measure_cube(model: StarModel) -> DataFrame:
    """Titles, possession, shots and expected goals for every combination of edition, host, stage and team slicers.

    Averages are kept as sums and counts per combination of all slicers, so each
    fact is read once and only those few rows are expanded into the subsets.
    Where teams are told apart, a match counts for each of its teams with that
    team's statistics, else once with those of both.
    """
    matches = (_match_rows(model, True).select("match_key", "tournament_id", "stage_key", "team_key", "at_home", "played")
               .join(_xg_rows(model, False).select("match_key", "total_xg"), "match_key", "left"))
    of_match = Window.partitionBy("match_key")
    sides = model.fact_matches.select("match_key", "tournament_id", "stage_key", "home_team_key", "away_team_key")
    stats = (model.fact_match_team_stats_current.groupBy("match_key", "team_key")
             .agg(F.sum("possession_pct").alias("possession"), F.count("possession_pct").alias("n"), F.sum("total_shots").alias("shots"))
             .withColumn("first", F.col("team_key") == F.min("team_key").over(of_match)).join(sides, "match_key")
             .withColumn("plays", F.coalesce(F.col("team_key").isin(F.col("home_team_key"), F.col("away_team_key")), F.lit(False))))

    def total(value: str, rows: str) -> Column:
        return F.sum(F.when(F.col(rows), F.col(value)))

    def cells(fact: DataFrame, **sums: Column) -> DataFrame:
        return with_attributes(model, fact, AVERAGE_SLICERS).groupBy(*AVERAGE_SLICERS).agg(*[c.alias(n) for n, c in sums.items()])

    known = F.col("total_xg").isNotNull()
    stacked = cells(
        matches, played_team=F.count_if("played"), played_all=F.count_if("at_home"), xg_team=total("total_xg", "played"),
        xg_all=total("total_xg", "at_home"), xg_n_team=F.count_if(known & F.col("played")), xg_n_all=F.count_if(known & F.col("at_home")),
    ).unionByName(cells(
        stats, possession_team=total("possession", "plays"), possession_all=F.sum("possession"), n_team=total("n", "plays"),
        n_all=F.sum("n"), shots_team=total("shots", "plays"), shots_all=F.sum("shots"), matches_team=F.count_if("plays"),
        matches_all=F.count_if("first")), allowMissingColumns=True)
    by_team = F.grouping("team_name") == 0

    def pick(name: str) -> Column:
        return F.when(by_team, F.sum(f"{name}_team")).otherwise(F.sum(f"{name}_all")).cast("double")

    def named(slicers: tuple[str, ...]) -> Column:
        return F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in slicers])

    edition = tuple(c for c in AVERAGE_SLICERS if c != "stage_name")
    cube = stacked.cube(*AVERAGE_SLICERS).agg(
        named(AVERAGE_SLICERS).alias("slicers"), named(edition).alias("title_slicers"), pick("played").alias("matches"),
        F.try_divide(pick("possession"), pick("n")).alias("avg_possession"),
        F.try_divide(pick("shots"), pick("matches")).alias("avg_shots"), F.try_divide(pick("xg"), pick("xg_n")).alias("avg_xg"))
    titles = (with_attributes(model, _title_rows(model), edition).cube(*edition)
              .agg(named(edition).alias("title_slicers"), F.count(F.lit(1)).alias("titles")))  # a few rows per edition
    same = F.col("c.title_slicers") == F.col("t.title_slicers")
    for c in edition:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"t.{c}"))
    return (cube.where("matches > 0").alias("c").join(F.broadcast(titles.alias("t")), same, "left")
            .select("slicers", *[F.col(f"c.{c}").alias(c) for c in AVERAGE_SLICERS], F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
                    "avg_possession", "avg_shots", "avg_xg"))
