"""Analytics over the model and the raw feeds: form, streaks, feed health.

Per-team sequences (rolling form, streaks) are numbered with
``positions_within``, which spreads a hot team over several range partitions
instead of putting all of its rows in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import CURRENT, HISTORICAL
from starforge.functions.exprs import result_points
from starforge.operators.conform import dealt, scope_filter
from starforge.operators.keys import positions_within
from starforge.plans.model import StarModel, model_job, source_rank


def _played_sides(model: StarModel, scored: bool = True) -> DataFrame:
    """Side rows with both names present and different (self-meetings left out)."""
    s = model.sides.where(F.col("team_name").isNotNull() & F.col("opponent_name").isNotNull() &
                          (F.col("team_name") != F.col("opponent_name")))
    if scored:
        s = s.where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    return s


def side_order() -> list:
    """Replay order of a team's matches: date, then historical first, then match id."""
    return [F.col("match_date").asc_nulls_last(), source_rank("source"), F.col("source_match_id")]


@model_job
def head_to_head(model: StarModel) -> DataFrame:
    """Record of every unordered pair of teams that met, each match once."""
    s = _played_sides(model, scored=False).where(F.col("side") == "home")
    a = F.least("team_name", "opponent_name")
    a_is_home = F.col("team_name") == a
    a_for = F.when(a_is_home, F.col("goals_for")).otherwise(F.col("goals_against"))
    b_for = F.when(a_is_home, F.col("goals_against")).otherwise(F.col("goals_for"))
    return (s.select(a.alias("team_a"), F.greatest("team_name", "opponent_name").alias("team_b"),
                     a_for.alias("a"), b_for.alias("b"))
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
                 F.count_if(F.col("a") < F.col("b")).alias("team_b_wins"),
                 F.count_if(F.col("a") == F.col("b")).alias("draws"))
            .select("team_a", "team_b", *[F.col(c).cast("long").alias(c) for c in
                                          ("matches", "team_a_wins", "team_b_wins", "draws")]))


@model_job
def host_advantage(model: StarModel) -> DataFrame:
    """Win, draw and loss rates of host sides against all others, historical editions."""
    s = _played_sides(model).where(F.col("source") == HISTORICAL)
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "host_country"))
    hosts = F.transform(F.split(F.col("host_country"), ", "), lambda x: F.trim(x))
    s = s.join(t, "tournament_id", "inner").withColumn(
        "is_host", F.coalesce(F.array_contains(hosts, F.col("team_name")), F.lit(False)))
    n = F.count(F.lit(1))
    return s.groupBy("is_host").agg(
        n.cast("long").alias("sides"),
        (F.count_if(F.col("goals_for") > F.col("goals_against")) / n).cast("double").alias("win_rate"),
        (F.count_if(F.col("goals_for") == F.col("goals_against")) / n).cast("double").alias("draw_rate"),
        (F.count_if(F.col("goals_for") < F.col("goals_against")) / n).cast("double").alias("loss_rate"))


def _numbered_sides(model: StarModel) -> DataFrame:
    s = _played_sides(model).select("team_name", "source", "source_match_id", "match_date",
                                    "goals_for", "goals_against")
    return positions_within(s, ["team_name"], side_order(), "seq")


# Rows of one team that a window task takes at once, and results that count as form.
CHUNK_ROWS = 1 << 16
FORM_RESULTS = 5


def rolling_form(numbered: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``numbered`` (team_name, seq from 1, points) with form_points and matches_in_window over the last five results.

    A team's results are cut into chunks, so a hot team is spread over many
    tasks.  Only the few results just before a chunk are copied into it.
    """
    before = FORM_RESULTS - 1
    chunk = lambda at: F.floor((at - 1) / chunk_rows)
    # The last results of a chunk also lie, as copies, in the next one.
    places = F.array_distinct(F.array(chunk(F.col("seq")), chunk(F.col("seq") + before)))
    last = Window.partitionBy("team_name", "_chunk").orderBy("seq").rowsBetween(-before, Window.currentRow)
    return (numbered.withColumn("_chunk", F.explode(places))
            .withColumn("form_points", F.sum("points").over(last)).withColumn("matches_in_window", F.count(F.lit(1)).over(last))
            .where(F.col("_chunk") == chunk(F.col("seq"))).drop("_chunk"))


@model_job
def team_form_rolling(model: StarModel) -> DataFrame:
    """Points of each result and the sum over the team's last five results up to it."""
    s = _numbered_sides(model).withColumn("points", result_points("goals_for", "goals_against"))
    return rolling_form(s).select("team_name", "source", "source_match_id", "match_date",
                                  *[F.col(c).cast("int").alias(c) for c in ("points", "form_points", "matches_in_window")])


@model_job
def scoring_streaks(model: StarModel) -> DataFrame:
    """Longest run of consecutive scoring matches per team, with its first and last date."""
    s = _numbered_sides(model)
    scoring = s.where(F.col("goals_for") >= 1)
    scoring = positions_within(scoring, ["team_name"], [F.col("seq")], "scoring_seq")
    # Within a run, position and scoring position rise together.
    runs = (scoring.withColumn("run", F.col("seq") - F.col("scoring_seq"))
            .groupBy("team_name", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("seq").alias("first_seq"),
                 F.min_by("match_date", "seq").alias("streak_start"),
                 F.max_by("match_date", "seq").alias("streak_end")))
    best = runs.groupBy("team_name").agg(
        F.min_by(F.struct("length", "streak_start", "streak_end"),
                 F.struct((-F.col("length")).alias("l"), F.col("first_seq"))).alias("b"))
    return best.select("team_name", F.col("b.length").cast("int").alias("longest_streak"),
                       F.col("b.streak_start").alias("streak_start"),
                       F.col("b.streak_end").alias("streak_end"))


def minute_band(c) -> F.Column:
    """Fifteen-minute band start: 1, 16, ..., 76 for minutes 1-90, 91 above; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c > 90, 91).when(c.isNotNull(),
                                    (F.floor((F.greatest(c, F.lit(1)) - 1) / 15) * 15 + 1))
            .cast("int"))


@model_job
def goal_minute_distribution(model: StarModel) -> DataFrame:
    """Non-own goals per fifteen-minute band of the match clock, by source."""
    g = model.fact_goals.where(~F.col("own_goal"))
    return (g.groupBy("source", minute_band("minute").alias("band_start"))
            .agg(F.count(F.lit(1)).cast("long").alias("goals")))


@model_job
def approx_goal_minute_quantiles(model: StarModel) -> DataFrame:
    """Approximate quartiles and 90th percentile of goal minutes per source."""
    g = model.fact_goals.where(~F.col("own_goal") & F.col("minute").isNotNull())
    q = F.percentile_approx("minute", [0.25, 0.5, 0.75, 0.9], 10000)
    return g.groupBy("source").agg(q.alias("q")).select(
        "source", *[F.col("q")[i].cast("int").alias(n) for i, n in
                    enumerate(("q25", "q50", "q75", "q90"))])


def _men_goals(model: StarModel) -> DataFrame:
    """Historical goal rows, one per goal id, in matches of men's editions, own goals left out."""
    cfg = model.config
    t = (model.raw["hist_tournaments"]
         .where(scope_filter("tournament_name", cfg.include_pattern, cfg.exclude_pattern))
         .select("tournament_id"))
    m = (model.raw["hist_matches"].select("match_id", "tournament_id")
         .join(model.bounded("hist_tournaments", t), "tournament_id", "left_semi"))
    g = (model.raw["hist_goals"].select("goal_id", "match_id", "player_id", "own_goal")
         .where(~F.col("own_goal").eqNullSafe(F.lit(1))))
    return g.join(m, "match_id", "inner")


@model_job
def approx_distinct_scorers(model: StarModel) -> DataFrame:
    """Approximate distinct scorers per men's edition (HyperLogLog++, 1% relative error)."""
    g = _men_goals(model).where(F.col("player_id").isNotNull())
    return g.groupBy("tournament_id").agg(
        F.approx_count_distinct("player_id", 0.01).cast("double").alias("scorers"))


@model_job
def top_scorers(model: StarModel) -> DataFrame:
    """The twenty leading scorers of the men's editions by player id."""
    g = _men_goals(model).where(F.col("player_id").isNotNull()).dropDuplicates(["goal_id"])
    per = g.groupBy("player_id").agg(F.count(F.lit(1)).cast("long").alias("goals"))
    order = [F.col("goals").desc(), F.col("player_id").asc()]
    top = per.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "player_id", "goals")


@model_job
def current_scorer_leaderboard(model: StarModel) -> DataFrame:
    """The twenty leading current players by goals, then assists, from the event log."""
    e = model.fact_match_events_current.where(F.col("player_key").isNotNull())
    per = e.groupBy("player_key").agg(F.count_if(F.col("event_type") == "Goal").alias("goals"),
                                      F.count_if(F.col("event_type") == "Assist").alias("assists"))
    players = model.dim_player_current.select("player_key", "raw_player_id", "player_name", "team_key")
    per = per.where(F.col("goals") + F.col("assists") >= 1).join(players, "player_key", "inner")
    order = [F.col("goals").desc(), F.col("assists").desc(), F.col("raw_player_id").asc()]
    top = per.orderBy(*order).limit(20)
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .join(teams, "team_key", "left")
            .select("position", "raw_player_id", "player_name", "team_name",
                    F.col("goals").cast("long").alias("goals"),
                    F.col("assists").cast("long").alias("assists")))


@model_job
def squad_value_by_team(model: StarModel) -> DataFrame:
    """Squad size and market value per team of the current edition."""
    p = model.dim_player_current.groupBy("team_key").agg(
        F.count(F.lit(1)).cast("long").alias("players"),
        F.count("market_value_eur").cast("long").alias("valued_players"),
        F.sum("market_value_eur").cast("long").alias("total_value"),
        F.max("market_value_eur").cast("long").alias("max_value"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return p.join(teams, "team_key", "inner").select("team_name", "players", "valued_players",
                                                     "total_value", "max_value")


@model_job
def group_standings(model: StarModel) -> DataFrame:
    """Group tables of the current edition from completed group-stage matches."""
    stages = model.bounded("cur_stages", model.raw["cur_stages"].where(F.col("stage_name") == "Group Stage")
                         .select("stage_id"))
    m = (model.latest_cur_matches.where(F.col("status") == "Completed")
         .join(stages, "stage_id", "left_semi"))
    rows = F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score").alias("gf"),
                 F.col("away_score").alias("ga")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score").alias("gf"),
                 F.col("home_score").alias("ga"))))
    sides = m.select(rows)
    agg = sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").alias("goals_for"), F.sum("ga").alias("goals_against"))
    teams = model.raw["cur_teams"].select("team_id", "team_name", "group_letter")
    cols = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    t = model.bounded("cur_teams", teams).join(agg, "team_id", "left").select(
        "group_letter", "team_name", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols])
    t = t.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int")) \
         .withColumn("points", (3 * F.col("wins") + F.col("draws")).cast("int"))
    w = Window.partitionBy("group_letter").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("team_name").asc())
    return t.withColumn("rank", F.row_number().over(w).cast("int"))


@model_job
def xg_calibration(model: StarModel) -> DataFrame:
    """Mean expected and actual goals per half-goal band of expected goals."""
    m = model.latest_cur_matches.where(F.col("status") == "Completed")
    sides = m.select(F.inline(F.array(
        F.struct(F.col("home_xg").alias("xg"), F.col("home_score").alias("goals")),
        F.struct(F.col("away_xg").alias("xg"), F.col("away_score").alias("goals")))))
    sides = sides.where(F.col("xg").isNotNull() & F.col("goals").isNotNull())
    return (sides.groupBy((F.floor(F.col("xg") / 0.5) * 0.5).cast("double").alias("band"))
            .agg(F.count(F.lit(1)).cast("long").alias("sides"),
                 F.avg("xg").cast("double").alias("mean_xg"),
                 F.avg("goals").cast("double").alias("mean_goals")))


@model_job
def event_counts_by_type(model: StarModel) -> DataFrame:
    """Modelled current events per exact event-type text."""
    return (model.fact_match_events_current.groupBy("event_type")
            .agg(F.count(F.lit(1)).cast("long").alias("events")))


@model_job
def duplicate_event_report(model: StarModel) -> DataFrame:
    """Event ids delivered more than once, with copies and delivery span."""
    e = model.raw["cur_match_events"].select("event_id", "received_at")
    return (e.groupBy("event_id")
            .agg(F.count(F.lit(1)).cast("long").alias("copies"),
                 F.count_distinct("received_at").cast("long").alias("distinct_received"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") > 1))


@model_job
def late_event_report(model: StarModel) -> DataFrame:
    """Per match: rows delivered more than ten minutes late and the greatest delay."""
    e = model.raw["cur_match_events"].select("match_id", "event_ts", "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts"))
    secs = F.when(delay >= 0, F.floor(delay / 1_000_000)).otherwise(F.ceil(delay / 1_000_000)).cast("long")
    e = e.withColumn("delay", secs)
    return (e.groupBy("match_id")
            .agg(F.count_if(F.col("delay") > 600).cast("long").alias("late_rows"),
                 F.max("delay").cast("long").alias("max_delay_seconds"))
            .where(F.col("late_rows") > 0))


@model_job
def score_goal_mismatch(model: StarModel) -> DataFrame:
    """Matches whose goal rows do not add up to the recorded score."""
    m = model.fact_matches.where(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull() &
        F.col("home_team_key").isNotNull() & F.col("away_team_key").isNotNull() &
        (F.col("home_team_key") != F.col("away_team_key")))
    g = model.fact_goals.where(~((F.col("source") == CURRENT) & F.col("penalty")))
    per = g.groupBy("match_key", "team_key").agg(F.count(F.lit(1)).alias("n"))
    home = per.select("match_key", F.col("team_key").alias("home_team_key"),
                      F.col("n").alias("home_goal_rows"))
    away = per.select("match_key", F.col("team_key").alias("away_team_key"),
                      F.col("n").alias("away_goal_rows"))
    j = (m.join(home, ["match_key", "home_team_key"], "left")
         .join(away, ["match_key", "away_team_key"], "left")
         .withColumn("home_goal_rows", F.coalesce("home_goal_rows", F.lit(0)).cast("long"))
         .withColumn("away_goal_rows", F.coalesce("away_goal_rows", F.lit(0)).cast("long")))
    return (j.where((F.col("home_goal_rows") != F.col("home_score")) |
                    (F.col("away_goal_rows") != F.col("away_score")))
            .select("source", "source_match_id", "home_score", "away_score",
                    "home_goal_rows", "away_goal_rows"))


@model_job
def conformance_check(model: StarModel) -> DataFrame:
    """Per alias: whether its source spelling survived as a team and its target exists."""
    names = model.bounded("dim_team", model.dim_team.select("team_name"))
    a = model.team_name_overrides
    src = names.select(F.col("team_name").alias("source_name"), F.lit(True).alias("source_survives"))
    tgt = names.select(F.col("team_name").alias("canonical_name"),
                       F.lit(True).alias("canonical_present"))
    return (a.join(src, "source_name", "left").join(tgt, "canonical_name", "left")
            .select("source_name", "canonical_name",
                    F.coalesce("source_survives", F.lit(False)).alias("source_survives"),
                    F.coalesce("canonical_present", F.lit(False)).alias("canonical_present")))


@model_job
def model_quality_report(model: StarModel) -> DataFrame:
    """Counts that reveal silent loss: unresolved keys, missing venues and players."""
    m = model.fact_matches.groupBy("source").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_team_key").isNull() | F.col("away_team_key").isNull())
        .alias("matches_unresolved_team"),
        F.count_if(F.col("venue_key").isNull()).alias("matches_without_venue"))
    g = model.fact_goals.groupBy("source").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count_if(F.col("player_name").isNull()).alias("goals_without_player"))
    b = model.fact_bookings.groupBy("source").agg(F.count(F.lit(1)).alias("cards"))
    e = model.fact_match_events_current.agg(
        F.count_if(F.col("player_key").isNull()).alias("events_without_player")).withColumn(
        "source", F.lit(CURRENT))
    sources = model.spark.createDataFrame([(HISTORICAL,), (CURRENT,)], "source string")
    parts = []
    for df, cols in ((m, ["matches", "matches_unresolved_team", "matches_without_venue"]),
                     (g, ["goals", "goals_without_player"]), (b, ["cards"])):
        full = sources.join(df, "source", "left")
        for c in cols:
            parts.append(full.select(F.lit(c).alias("metric"), "source",
                                     F.coalesce(F.col(c), F.lit(0)).cast("long").alias("value")))
    parts.append(e.select(F.lit("events_without_player").alias("metric"), "source",
                          F.col("events_without_player").cast("long").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@model_job
def comeback_record(model: StarModel) -> DataFrame:
    """How often each team fell behind, and how those matches ended.

    Only matches whose goals all have a minute and add up to the score count,
    shootouts aside.  Goals of one minute count together, since their order is
    not recorded.
    """
    m = model.fact_matches.where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_key != away_team_key")
    match = ["match_key", "home_team_key", "away_team_key", "home_score", "away_score"]
    goals = (model.fact_goals.where(~((F.col("source") == CURRENT) & F.col("penalty")))
             .select("match_key", "team_key", "minute"))
    rows = model.size_of("fact_goals") + model.size_of("fact_matches")
    per_minute = (dealt(m.select(*match), rows, "match_key").join(dealt(goals, rows, "match_key"), "match_key", "inner")
                  .groupBy(*match, "minute")
                  .agg(F.count_if(F.col("team_key") == F.col("home_team_key")).alias("home"),
                       F.count_if(F.col("team_key") == F.col("away_team_key")).alias("away")))
    so_far = Window.partitionBy("match_key").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    lead = per_minute.withColumn("lead", F.sum(F.col("home") - F.col("away")).over(so_far))
    complete = lead.groupBy(*match).agg(
        F.sum("home").alias("home"), F.sum("away").alias("away"), F.bool_or(F.col("minute").isNull()).alias("untimed"),
        F.min("lead").alias("lowest"), F.max("lead").alias("highest")).where(
        "home = home_score AND away = away_score AND NOT untimed")

    def side(team: str, deficit, margin):
        return F.struct(F.col(team).alias("team_key"), deficit.cast("int").alias("deficit"), margin.alias("margin"))

    margin = F.col("home_score") - F.col("away_score")
    behind = complete.select(F.inline(F.array(side("home_team_key", -F.col("lowest"), margin),
                                              side("away_team_key", F.col("highest"), -margin)))).where("deficit > 0")
    record = behind.groupBy("team_key").agg(
        F.count(F.lit(1)).alias("matches_behind"), F.count_if(F.col("margin") > 0).alias("won"),
        F.count_if(F.col("margin") == 0).alias("drawn"), F.count_if(F.col("margin") < 0).alias("lost"),
        F.max(F.when(F.col("margin") > 0, F.col("deficit"))).alias("largest_deficit_won"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return record.join(teams, "team_key", "inner").select("team_name", "matches_behind", "won", "drawn", "lost",
                                                          "largest_deficit_won")
