"""Report queries: the data behind each page and visual of the football report.

Facts are reduced per match (or per team) before they meet another fact, and
small dimensions are broadcast.  Ordered reports use a total order with a
tie-break so their positions are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.config import CURRENT, HISTORICAL
from starforge.functions.exprs import score_text
from starforge.plans import measures as M
from starforge.plans.model import StarModel, model_job


def _years(model: StarModel) -> DataFrame:
    return model.dim_tournament.select("year").distinct()


def _per_tournament(model: StarModel, fact: DataFrame, aggs: dict) -> DataFrame:
    """Aggregate a match-level fact per match first, then per edition."""
    per_match = fact.groupBy("match_key").agg(*[v.alias(k) for k, v in aggs.items()])
    matches = model.fact_matches.select("match_key", "tournament_id")
    return (per_match.join(matches, "match_key", "inner").groupBy("tournament_id")
            .agg(*[F.sum(k).alias(k) for k in aggs]))


def _per_year(model: StarModel, fact: DataFrame, aggs: dict) -> DataFrame:
    per_t = _per_tournament(model, fact, aggs)
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "year"))
    per_year = per_t.join(t, "tournament_id", "inner").groupBy("year").agg(
        *[F.sum(k).alias(k) for k in aggs])
    # One row per edition year on both sides: the aggregated side is no larger
    # than the edition dimension.
    return (_years(model).join(model.bounded("dim_tournament", per_year), "year", "left")
            .select("year", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in aggs]))


@model_job
def team_match_sides(model: StarModel) -> DataFrame:
    """Two rows per modelled match, one per side, with goals for and against."""
    return model.sides.select("source", "source_match_id", "side", "team_name", "opponent_name",
                              "goals_for", "goals_against", "penalty_shootout")


@model_job
def overview_kpis(model: StarModel) -> DataFrame:
    """Matches, goals, yellow and second-yellow cards over the whole model, in one row."""
    tagged = (model.fact_matches.select(F.lit("m").alias("k"))
              .unionByName(model.fact_goals.where(~F.col("own_goal")).select(F.lit("g").alias("k")))
              .unionByName(model.fact_bookings.select(F.col("card_type").alias("k"))))
    k = F.col("k")
    return tagged.agg(F.count_if(k == "m").cast("long").alias("matches"),
                      F.count_if(k == "g").cast("long").alias("goals"),
                      F.count_if(k == "Yellow").cast("long").alias("yellow_cards"),
                      F.count_if(k == "Second Yellow").cast("long").alias("second_yellow_cards"))


@model_job
def goals_by_year(model: StarModel) -> DataFrame:
    """Non-own goals per edition year, current shootout goals included; zeros kept."""
    g = model.fact_goals.where(~F.col("own_goal"))
    return _per_year(model, g, {"goals": F.count(F.lit(1))})


@model_job
def top_teams_by_wins(model: StarModel) -> DataFrame:
    """Teams with at least one win, ranked by wins, then name."""
    w = M.wins_draws_losses.on_model(model).where(F.col("wins") > 0).select("team_name", "wins")
    # One row per team, bounded by the team dimension: one ordered partition is fine.
    order = Window.orderBy(F.col("wins").desc(), F.col("team_name").asc())
    return w.withColumn("position", F.row_number().over(order))


@model_job
def host_countries(model: StarModel) -> DataFrame:
    """One row per host country of each edition, for host maps.

    A joint host label ("A, B" or "A / B") splits into its countries in listed order.
    Each row keeps the label, the number of joint hosts, the conformed team
    of that country when one exists, and the edition's modelled matches.
    """
    parts = F.split(F.col("host_country"), ", | / ")
    hosts = (model.dim_tournament
             .select("tournament_id", "year", F.col("host_country").alias("host_label"),
                     F.size(parts).alias("joint_hosts"), F.posexplode(parts).alias("_pos", "_part"))
             .select("tournament_id", "year", "host_label", "joint_hosts",
                     (F.col("_pos") + 1).alias("host_position"),
                     F.trim(F.col("_part")).alias("host_country")))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    per_t = model.fact_matches.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("matches"))
    return (hosts.join(teams, model.hist_team_name(F.col("host_country")) == F.col("team_name"), "left")
            .join(per_t, "tournament_id", "left")
            .select("tournament_id", "year", "host_label", "host_position", "joint_hosts",
                    "host_country", "team_key",
                    F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches")))


@model_job
def stage_goal_rates(model: StarModel) -> DataFrame:
    """Goals per match for each stage of each edition, group and knockout rounds compared.

    Only matches with both scores count; extra-time and shootout shares show how
    often the stage went beyond regular time.
    """
    scored = model.fact_matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    per = scored.groupBy("tournament_id", "stage_key").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum(F.col("home_score") + F.col("away_score")).cast("long").alias("goals"),
        F.avg((F.col("home_score") == F.col("away_score")).cast("double")).alias("draw_share"),
        F.avg(F.coalesce(F.col("extra_time"), F.lit(False)).cast("double")).alias("extra_time_share"),
        F.avg(F.coalesce(F.col("penalty_shootout"), F.lit(False)).cast("double")).alias("shootout_share"))
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "year"))
    st = model.bounded("dim_stage", model.dim_stage.select("stage_key", "stage_name", "is_knockout"))
    return (per.join(t, "tournament_id", "inner").join(st, "stage_key", "left")
            .select("year", "stage_name", "is_knockout", "matches", "goals",
                    (F.col("goals") / F.col("matches")).alias("goals_per_match"),
                    "draw_share", "extra_time_share", "shootout_share"))


@model_job
def matches_by_host(model: StarModel) -> DataFrame:
    """Matches per host label of their edition; joint hosts stay one label."""
    per_t = model.fact_matches.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("matches"))
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "host_country"))
    return (per_t.join(t, "tournament_id", "inner").groupBy("host_country")
            .agg(F.sum("matches").cast("long").alias("matches")))


@model_job
def team_summary(model: StarModel) -> DataFrame:
    """Played, wins, draws, losses and titles per team."""
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    out = (teams.join(M._played_agg(model), "team_key", "left")
           .join(M._wdl_agg(model), "team_key", "left")
           .join(M._titles_agg(model), "team_key", "left"))
    return out.select("team_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(n) for c, n in
                                     (("matches", "played"), ("wins", "wins"), ("draws", "draws"),
                                      ("losses", "losses"), ("titles", "titles"))])


@model_job
def team_result_split(model: StarModel) -> DataFrame:
    """Count and share of wins, draws and losses per team with a counted result."""
    w = M.wins_draws_losses.on_model(model)
    total = F.col("wins") + F.col("draws") + F.col("losses")
    w = w.where(total > 0).withColumn("_t", total)
    rows = F.inline(F.array(
        F.struct(F.lit("Win").alias("result"), F.col("wins").alias("count")),
        F.struct(F.lit("Draw").alias("result"), F.col("draws").alias("count")),
        F.struct(F.lit("Loss").alias("result"), F.col("losses").alias("count"))))
    return (w.select("team_name", "_t", rows)
            .select("team_name", "result", F.col("count").cast("long").alias("count"),
                    (F.col("count") / F.col("_t")).cast("double").alias("share")))


@model_job
def editions_won(model: StarModel) -> DataFrame:
    """Edition years per canonical winner."""
    return (model.dim_tournament.where(F.col("winner").isNotNull())
            .select(F.col("winner").alias("team_name"), "year"))


@model_job
def penalty_kpis(model: StarModel) -> DataFrame:
    """Historical in-play penalty goals beside current shootout goals, in one row."""
    g = model.fact_goals
    return g.agg(
        F.count_if((F.col("source") == HISTORICAL) & F.col("penalty")).cast("long")
        .alias("in_play_penalty_goals"),
        F.count_if((F.col("source") == CURRENT) & F.col("penalty")).cast("long")
        .alias("shootout_goals"))


@model_job
def top_shootout_teams(model: StarModel) -> DataFrame:
    """The ten teams in the most shootout-decided matches, ties by name."""
    s = M.shootout_matches.on_model(model).where(F.col("shootout_matches") > 0)
    top = s.orderBy(F.col("shootout_matches").desc(), F.col("team_name").asc()).limit(10)
    order = Window.orderBy(F.col("shootout_matches").desc(), F.col("team_name").asc())
    return top.select(F.row_number().over(order).alias("position"), "team_name", "shootout_matches")


@model_job
def penalty_trend(model: StarModel) -> DataFrame:
    """In-play penalty goals and shootout goals per edition year; zeros kept."""
    g = model.fact_goals.where(F.col("penalty"))
    return _per_year(model, g, {
        "in_play_penalty_goals": F.count_if(F.col("source") == HISTORICAL),
        "shootout_goals": F.count_if(F.col("source") == CURRENT)})


@model_job
def cards_by_year(model: StarModel) -> DataFrame:
    """Yellow and second-yellow cards per edition year; zeros kept."""
    return _per_year(model, model.fact_bookings, {
        "yellow_cards": F.count_if(F.col("card_type") == "Yellow"),
        "second_yellow_cards": F.count_if(F.col("card_type") == "Second Yellow")})


@model_job
def cards_by_team(model: StarModel) -> DataFrame:
    """Cards per team and card type; a booking without a type is its own group."""
    c = model.fact_bookings.groupBy("team_key", "card_type").agg(F.count(F.lit(1)).alias("cards"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return c.join(teams, "team_key", "inner").select("team_name", "card_type",
                                                     F.col("cards").cast("long").alias("cards"))


@model_job
def cards_by_source(model: StarModel) -> DataFrame:
    """Cards per edition year and source."""
    per_match = model.fact_bookings.groupBy("match_key", "source").agg(
        F.count(F.lit(1)).alias("cards"))
    matches = model.fact_matches.select("match_key", "tournament_id")
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "year"))
    return (per_match.join(matches, "match_key", "inner").join(t, "tournament_id", "inner")
            .groupBy("year", "source").agg(F.sum("cards").cast("long").alias("cards")))


@model_job
def card_distribution(model: StarModel) -> DataFrame:
    """Count and share of each card type over all bookings."""
    c = model.fact_bookings.groupBy("card_type").agg(F.count(F.lit(1)).alias("cards"))
    # The grouped result has one row per card type, so a global window is tiny.
    total = F.sum("cards").over(Window.partitionBy(F.lit(0)))
    return c.select("card_type", F.col("cards").cast("long").alias("cards"),
                    (F.col("cards") / total).cast("double").alias("share"))


@model_job
def edition_awards(model: StarModel) -> DataFrame:
    """Manual awards of the current edition whose canonical team is a modelled team."""
    a = model.manual_awards.where(F.col("tournament_id") == model.config.current_edition["tournament_id"])
    team = model.canonical("team_name") if model.config.alias_scope == "all" else F.col("team_name")
    teams = model.bounded("dim_team", model.dim_team.select("team_name"))
    return (a.select("award_name", "player_name", team.alias("team_name"), "tournament_id")
            .join(teams, "team_name", "left_semi")
            .select("award_name", "player_name", "team_name", "tournament_id"))


@model_job
def edition_kpis(model: StarModel) -> DataFrame:
    """Per edition: matches, shootout matches and current shootout goals; zeros kept."""
    m = model.fact_matches.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("penalty_shootout")).alias("shootout_matches"))
    g = model.fact_goals.where((F.col("source") == CURRENT) & F.col("penalty"))
    g = _per_tournament(model, g, {"shootout_goals": F.count(F.lit(1))})
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id"))
    out = t.join(m, "tournament_id", "left").join(g, "tournament_id", "left")
    return out.select("tournament_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                         for c in ("matches", "shootout_matches", "shootout_goals")])


@model_job
def match_quality(model: StarModel) -> DataFrame:
    """Average possession, shots per match and expected goals per match, in one row."""
    s = model.fact_match_team_stats_current.agg(
        F.avg(F.col("possession_pct").cast("double")).alias("avg_possession"),
        F.try_divide(F.sum("total_shots").cast("double"),
                     F.count_distinct("match_key").cast("double")).alias("avg_shots_per_match"),
        F.lit(0).alias("_k"))
    d = model.fact_matches_current_detail.where(
        F.col("home_xg").isNotNull() & F.col("away_xg").isNotNull()).agg(
        F.avg((F.col("home_xg") + F.col("away_xg")).cast("double")).alias("avg_xg_per_match"),
        F.lit(0).alias("_k"))
    return s.join(d, "_k", "inner").select("avg_possession", "avg_shots_per_match",
                                           "avg_xg_per_match")


@model_job
def xg_vs_goals(model: StarModel) -> DataFrame:
    """Expected beside actual goals for every current match."""
    d = model.fact_matches_current_detail.select("match_key", "home_xg", "away_xg")
    m = model.fact_matches.where(F.col("source") == CURRENT).select(
        "match_key", "source_match_id", "home_score", "away_score")
    return d.join(m, "match_key", "inner").select(
        "source_match_id", (F.col("home_xg") + F.col("away_xg")).cast("double").alias("total_xg"),
        (F.col("home_score") + F.col("away_score")).cast("int").alias("total_goals"))


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows of a total order with their 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


@model_job
def top_players_by_value(model: StarModel) -> DataFrame:
    """The fifteen most valuable current players, ties broken by native id."""
    p = model.dim_player_current.where(F.col("market_value_eur").isNotNull()).select(
        "raw_player_id", "player_name", "team_key", "market_value_eur")
    order = [F.col("market_value_eur").desc(), F.col("raw_player_id").asc()]
    top = _ranked_top(p, order, 15)
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return top.join(teams, "team_key", "left").select(
        F.col("position").cast("int").alias("position"), "raw_player_id", "player_name",
        "team_name", "market_value_eur")


@model_job
def venue_details(model: StarModel) -> DataFrame:
    """Current venues with the conformed venue's names and the current attributes."""
    a = model.dim_venue_current_attributes
    v = model.dim_venue
    return a.join(v, "venue_key", "inner").select(
        "stadium_name", "city", "country", "capacity", "elevation_meters", "latitude", "longitude")


@model_job
def match_card(model: StarModel) -> DataFrame:
    """Home team, away team and score text for every modelled match."""
    m = model.fact_matches
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return (m.join(teams.select(F.col("team_key").alias("home_team_key"),
                                F.col("team_name").alias("home_team")), "home_team_key", "left")
            .join(teams.select(F.col("team_key").alias("away_team_key"),
                               F.col("team_name").alias("away_team")), "away_team_key", "left")
            .select("source", "source_match_id", "home_team", "away_team",
                    score_text("home_score", "away_score").alias("score")))


@model_job
def match_timeline(model: StarModel) -> DataFrame:
    """Ordered event timeline of every current match."""
    e = model.fact_match_events_current
    players = model.dim_player_current.select("player_key", "player_name")
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    matches = model.fact_matches.where(F.col("source") == CURRENT).select("match_key", "source_match_id")
    # One match holds a bounded number of events, so a window per match is safe.
    w = Window.partitionBy("match_key").orderBy(F.col("minute").asc_nulls_last(), F.col("event_key"))
    return (e.join(players, "player_key", "left").join(teams, "team_key", "left")
            .join(matches, "match_key", "inner")
            .select("source_match_id", F.row_number().over(w).cast("int").alias("seq"), "minute",
                    "event_type", "player_name", "team_name"))


@model_job
def match_team_comparison(model: StarModel) -> DataFrame:
    """Possession, shots, shots on target and corners of both teams per current match."""
    s = model.fact_match_team_stats_current
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    matches = model.fact_matches.select("match_key", "source_match_id")
    return (s.join(matches, "match_key", "inner").join(teams, "team_key", "inner")
            .select("source_match_id", "team_name",
                    F.col("possession_pct").cast("double").alias("possession_pct"),
                    "total_shots", "shots_on_target", "corners"))


@model_job
def match_officials(model: StarModel) -> DataFrame:
    """Referee id and player of the match (with team) for every current match."""
    d = model.fact_matches_current_detail.select("match_key", "referee_id", "player_of_the_match_key")
    players = model.dim_player_current.select(
        F.col("player_key").alias("player_of_the_match_key"),
        F.col("player_name").alias("player_of_the_match"), "team_key")
    teams = model.bounded("dim_team", model.dim_team.select("team_key", F.col("team_name").alias("potm_team")))
    matches = model.fact_matches.select("match_key", "source_match_id")
    return (d.join(matches, "match_key", "inner")
            .join(players, "player_of_the_match_key", "left").join(teams, "team_key", "left")
            .select("source_match_id", "referee_id", "player_of_the_match", "potm_team"))


@model_job
def referees_by_cards(model: StarModel) -> DataFrame:
    """Current referees by stored cards per game, beside cards per match seen in the events."""
    r = model.dim_referee_current
    rates = referee_card_rates_from(model).select(
        F.col("referee_id").alias("raw_referee_id"), "matches", "cards_per_match")
    out = r.join(rates, "raw_referee_id", "left")
    return out.select("raw_referee_id", "referee_name", "country",
                      F.col("avg_cards_per_game").cast("double").alias("avg_cards_per_game"),
                      F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                      "cards_per_match").orderBy(
        F.col("avg_cards_per_game").desc_nulls_last(), F.col("cards_per_match").desc_nulls_last(),
        F.col("raw_referee_id"))


def referee_card_rates_from(model: StarModel) -> DataFrame:
    """Cards per completed match per referee id, counted from the event feed."""
    m = model.latest_cur_matches.where((F.col("status") == "Completed") &
                                       F.col("referee_id").isNotNull()).select("match_id", "referee_id")
    cards = F.col("event_type")
    e = model.events_once.where(cards.isin("Yellow Card", "Red Card")).select("match_id", "event_type")
    per_match = e.groupBy("match_id").agg(F.count_if(cards == "Yellow Card").alias("yellow"),
                                          F.count_if(cards == "Red Card").alias("red"))
    out = (m.join(per_match, "match_id", "left").groupBy("referee_id")
           .agg(F.count(F.lit(1)).alias("matches"),
                F.coalesce(F.sum("yellow"), F.lit(0)).alias("yellow"),
                F.coalesce(F.sum("red"), F.lit(0)).alias("red")))
    return out.select("referee_id", F.col("matches").cast("long").alias("matches"),
                      F.col("yellow").cast("long").alias("yellow"),
                      F.col("red").cast("long").alias("red"),
                      ((F.col("yellow") + F.col("red")) / F.col("matches")).cast("double")
                      .alias("cards_per_match"))


@model_job
def referee_card_rates(model: StarModel) -> DataFrame:
    """Cards shown per completed match for each referee id, from the event feed."""
    return referee_card_rates_from(model)


@model_job
def team_cards_by_year(model: StarModel) -> DataFrame:
    """Cards per team, edition year and card type, to follow discipline across editions."""
    per_match = model.fact_bookings.groupBy("match_key", "team_key", "card_type").agg(
        F.count(F.lit(1)).alias("cards"))
    matches = model.fact_matches.select("match_key", "tournament_id")
    t = model.bounded("dim_tournament", model.dim_tournament.select("tournament_id", "year"))
    teams = model.bounded("dim_team", model.dim_team.select("team_key", "team_name"))
    return (per_match.join(matches, "match_key", "inner").join(t, "tournament_id", "inner")
            .groupBy("team_key", "year", "card_type").agg(F.sum("cards").cast("long").alias("cards"))
            .join(teams, "team_key", "inner")
            .select("team_name", "year", "card_type", "cards"))


@model_job
def venue_goal_rates(model: StarModel) -> DataFrame:
    """Goals per completed current match at each venue, beside capacity and elevation."""
    done = model.fact_matches_current_detail.where(F.col("status") == "Completed").select("match_key")
    m = (model.fact_matches.where((F.col("source") == CURRENT) & F.col("venue_key").isNotNull())
         .join(done, "match_key", "left_semi"))
    per_venue = m.groupBy("venue_key").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum(F.col("home_score") + F.col("away_score")).cast("long").alias("goals"),
        F.avg(F.col("home_score") + F.col("away_score")).cast("double").alias("goals_per_match"))
    v = model.dim_venue.select("venue_key", "stadium_name", "city")
    a = model.dim_venue_current_attributes.select("venue_key", "capacity", "elevation_meters")
    return (per_venue.join(v, "venue_key", "inner").join(a, "venue_key", "left")
            .select("stadium_name", "city", "matches", "goals", "goals_per_match", "capacity",
                    "elevation_meters"))
