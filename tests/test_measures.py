"""Measures under slicers, against counts written out over plain match rows."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from starforge.config import CURRENT
from starforge.plans import analytics, measures
from starforge.plans.model import StarModel
from tests.helpers import data_root

COUNTS = ["matches_played", "wins", "draws", "losses", "shootout_matches", "goals_scored", "total_cards"]

# Made-up matches: (home, away, goals, goals), with a team that meets itself and unresolved ones.
MATCHES = [(1, 2, 2, 0), (2, 1, 1, 1), (1, 1, 3, 0), (None, 2, 0, 4), (None, None, 1, 1), (3, 1, None, None)]


@pytest.fixture(scope="module")
def small(spark):
    """A made-up model of six matches in two stages, with goals and cards."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    matches = table([(i, CURRENT, str(i), "T", 1 + i % 2, None, home, away, a, b, i == 1)
                     for i, (home, away, a, b) in enumerate(MATCHES)],
                    "match_key long, source string, source_match_id string, tournament_id string, stage_key long, "
                    "venue_key long, home_team_key long, away_team_key long, home_score int, away_score int, "
                    "penalty_shootout boolean")
    goals = [(0, 1, 10), (0, 1, 50), (1, 1, 5), (1, 2, 5), (3, 2, 9), (1, 2, 120)]
    tables = {
        "fact_matches": matches,
        "dim_team": table([(1, "Ado", "X"), (2, "Bex", "X"), (3, "Cor", "Y")],
                          "team_key long, team_name string, confederation_name string"),
        "dim_stage": table([(1, "Group"), (2, "Final")], "stage_key long, stage_name string"),
        "dim_tournament": table([("T", "Cup", 2026, "Land")],
                                "tournament_id string, tournament_name string, year int, host_country string"),
        "fact_goals": table([(CURRENT, m, t, minute, False, minute == 120) for m, t, minute in goals],
                            "source string, match_key long, team_key long, minute int, own_goal boolean, penalty boolean"),
        "fact_bookings": table([(CURRENT, 0, 1, "Yellow"), (CURRENT, 0, 2, "Red"), (CURRENT, 3, 2, "Yellow")],
                               "source string, match_key long, team_key long, card_type string"),
    }
    return StarModel.from_published(spark, data_root("sf0.001"), tables)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_totals_count_each_match_once(small):
    assert _rows(measures.evaluate(small, COUNTS, by=())) == [(6, 3, 2, 3, 1, 6, 3)]


def test_teams_with_an_unresolved_opponent_and_a_self_meeting(small):
    found = _rows(measures.evaluate(small, COUNTS[:4]))
    assert found == [("Ado", 4, 2, 1, 1), ("Bex", 3, 1, 1, 1), ("Cor", 1, 0, 0, 0)]


def test_a_match_between_two_teams_of_one_group_counts_once(small):
    found = _rows(measures.evaluate(small, ["matches_played"], by=("confederation_name",)))
    assert found == [("X", 5), ("Y", 1)]
    assert _rows(measures.evaluate(small, ["matches_played"], by=(), where={"team_name": ["Ado", "Bex"]})) == [(5,)]


def test_slicers_on_stage_year_match_and_card_type(small):
    ask = ["matches_played", "goals_scored", "total_cards"]
    assert _rows(measures.evaluate(small, ask, by=("year", "stage_name"))) == [(2026, "Final", 3, 4, 1), (2026, "Group", 3, 2, 2)]
    assert _rows(measures.evaluate(small, ask, by=("match_key",), where={"match_key": 0})) == [(0, 1, 2, 2)]
    assert _rows(measures.evaluate(small, ask, by=(), where={"card_type": "Red"})) == [(6, 6, 1)]
    with pytest.raises(ValueError):
        measures.evaluate(small, ask, by=("card_type",))
    with pytest.raises(ValueError):
        measures.evaluate(small, ask, by=("shoe_size",))


def test_cube_by_hand(small):
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in measures.measure_cube.on_model(small).collect()}
    assert cube["", None, None, None, None, None] == (6, 1, 6, 0, 1, 2, 0, 1)
    assert cube["team_name", None, None, None, None, "Bex"] == (3, 1, 3, 0, 1, 1, 0, 1)
    assert cube["team_name", None, None, None, None, None] == (2, 0, 0, 0, 0, 0, 0, 0)
    assert cube["year,stage_name", 2026, None, None, "Final", None] == (3, 1, 4, 0, 1, 1, 0, 0)
    assert len({k[0] for k in cube}) == 32


def test_titles_shots_and_expected_goals_under_slicers(spark, small):
    # Made-up statistics: a match without expected goals, and a second edition that is won but not played.
    own = {"dim_tournament": spark.createDataFrame(
               [("T", "Cup", 2026, "Land", "Ado"), ("U", "Cup", 2022, "Land", "Ado"), ("V", "Cup", 2022, "Hill", "Gone")],
               "tournament_id string, tournament_name string, year int, host_country string, winner string"),
           "fact_matches_current_detail": spark.createDataFrame([(0, 1.0, 0.5), (1, 2.0, 2.5), (4, None, 1.0), (2, 3.0, 0.0)],
                                                                "match_key long, home_xg double, away_xg double"),
           "fact_match_team_stats_current": spark.createDataFrame([(0, 1, 60.0, 10), (0, 2, 40.0, 5), (1, 1, 30.0, 3)],
                                                                  "match_key long, team_key long, possession_pct double, total_shots int")}
    keep = {n: getattr(small, n) for n in ("fact_matches", "dim_team", "dim_stage", "fact_goals", "fact_bookings")}
    model = StarModel.from_published(spark, small.root, keep | own)
    ask = ["titles", "avg_shots", "avg_xg", "total_xg"]
    assert _rows(measures.evaluate(model, ask, by=())) == [(2, 9.0, 3.0, 9.0)]
    assert _rows(measures.evaluate(model, ask)) == [("Ado", 2, 6.5, 3.0, 9.0), ("Bex", 0, 5.0, 3.0, 6.0)]
    assert _rows(measures.evaluate(model, ask, by=("confederation_name",))) == [("X", 2, 9.0, 3.0, 9.0)]
    assert _rows(measures.evaluate(model, ask, by=(), where={"year": 2022})) == [(1, None, None, None)]
    # Stages don't narrow titles down.
    assert _rows(measures.evaluate(model, ask, by=("stage_name",))) == [("Final", 2, 3.0, 4.5, 4.5), ("Group", 2, 15.0, 2.25, 4.5)]
    assert _rows(measures.evaluate(model, ["titles"], by=("stage_name", "team_name"), where={"stage_name": "Final"})) == [
        ("Final", "Ado", 2), ("Final", "Bex", 0), ("Final", "Cor", 0)]


def test_average_cube_equals_plain_loops(spark):
    model = StarModel.open(spark, data_root("sf0.001"))
    editions = {r.tournament_id: r for r in model.dim_tournament.collect()}
    stages = {r.stage_key: r.stage_name for r in model.dim_stage.collect()}
    teams = {None: None} | {r.team_key: r.team_name for r in model.dim_team.collect()}
    xg = {r.match_key: float(r.home_xg + r.away_xg) for r in model.fact_matches_current_detail.collect() if None not in (r.home_xg, r.away_xg)}
    stats = {}
    for r in model.fact_match_team_stats_current.collect():
        stats.setdefault(r.match_key, []).append(r)
    groups = {}
    for m in model.fact_matches.collect():
        values = (editions[m.tournament_id].year, editions[m.tournament_id].host_country, stages.get(m.stage_key))
        for use in product((True, False), repeat=4):
            for team in {m.home_team_key, m.away_team_key} if use[3] else {0}:
                key = tuple(v if u else None for u, v in zip(use, (*values, teams[team] if use[3] else None)))
                own = [s for s in stats.get(m.match_key, []) if not use[3] or s.team_key == team]
                groups.setdefault((use, key), []).append((own, xg.get(m.match_key)))
    mean = lambda v: round(sum(v) / len(v), 6) if v else None
    wanted = {}
    for (use, key), rows in groups.items():
        won = sum(e.winner in teams.values() and all(not u or v == k for u, v, k in zip((use[0], use[1], use[3]), (e.year, e.host_country, e.winner), (key[0], key[1], key[3])))
                  for e in editions.values())
        shots = [sum(s.total_shots for s in own) for own, _ in rows if own]
        slicers = ",".join(n for n, u in zip(measures.AVERAGE_SLICERS, use) if u)
        wanted[slicers, *key] = (won, mean([float(s.possession_pct) for own, _ in rows for s in own]), mean(shots), mean([x for _, x in rows if x is not None]))
    found = {tuple(r)[:5]: (r.titles, *(None if v is None else round(v, 6) for v in tuple(r)[6:])) for r in measures.average_measure_cube.on_model(model).collect()}
    assert found.keys() == wanted.keys()
    for key, row in wanted.items():
        assert found[key] == pytest.approx(row, abs=2e-6), key


def test_comebacks_by_hand(spark, small):
    # Made-up matches: a comeback from two down, and goals that don't add up to the score.
    matches = small.fact_matches.limit(0).unionByName(spark.createDataFrame(
        [(0, 1, 2, 3, 2), (1, 1, 2, 1, 1), (2, 2, 1, 1, 0)],
        "match_key long, home_team_key long, away_team_key long, home_score int, away_score int"), allowMissingColumns=True)
    times = {0: [(2, 5), (2, 9), (1, 30), (1, 40), (1, 90)], 1: [(2, 7), (1, 7)], 2: [(2, 3), (1, 8)]}
    goals = spark.createDataFrame([(CURRENT, m, t, at, False, False) for m, rows in times.items() for t, at in rows],
                                  small.fact_goals.schema)
    model = StarModel.from_published(spark, small.root, {"fact_matches": matches, "fact_goals": goals, "dim_team": small.dim_team})
    found = _rows(analytics.comeback_record.on_model(model))
    assert found == [("Ado", 1, 1, 0, 0, 2), ("Bex", 1, 0, 0, 1, None)]


def test_measures_of_single_matches_add_up(spark):
    model = StarModel.open(spark, data_root("sf0.01"))
    found = measures.match_measures.on_model(model).cache()
    assert found.count() == model.fact_matches.count()
    totals = found.agg(*[F.sum(c) for c in ("goals", "yellow", "total_cards")]).first()
    cards = Counter(r["card_type"] for r in model.fact_bookings.select("card_type").collect())
    assert tuple(totals) == (model.fact_goals.where("NOT own_goal").count(), cards["Yellow"], sum(cards.values()))
    assert found.where("source = 'historical' AND (avg_possession IS NOT NULL OR total_xg IS NOT NULL)").count() == 0
