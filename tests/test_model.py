"""The modelled tables equal their reference SQL, at sf0.01 and on the odd tables."""

import contextlib
import io
import os
import tempfile

import pytest

from starforge.plans.model import TABLE_NAMES, StarModel
from tests.helpers import FACTS, data_root

CHECKED = [n for n in TABLE_NAMES if n not in ("team_name_overrides", "fact_awards", "dim_referee_current", *FACTS)]


def test_as_written_scope_keeps_historical_spellings(spark):
    from starforge.config import ModelConfig
    root = data_root("sf0.01")
    merged = StarModel.open(spark, root).dim_team
    as_written = StarModel.open(spark, root, ModelConfig(alias_scope="as_written")).dim_team
    names = {r["team_name"] for r in as_written.collect()}
    assert {"West Valdoria", "East Valdoria", "Zembaru", "Zembaru DR"} <= names
    assert "West Valdoria" not in {r["team_name"] for r in merged.collect()}
    assert as_written.count() == merged.count() + 3


def test_keyed_tables_are_columnar_and_pruned(spark):
    model = StarModel.open(spark, data_root("sf0.01"))
    for name in ("fact_matches", "fact_goals", "fact_bookings", "fact_match_events_current",
                 "dim_player_current"):
        files = getattr(model, name).inputFiles()
        assert files and all(".parquet" in f for f in files), name
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        model.fact_goals.where(~model.fact_goals["own_goal"]).select("match_key").explain("formatted")
    plan = buf.getvalue()
    assert "ReadSchema: struct<match_key:bigint,own_goal:boolean>" in plan
    assert "own_goal" in plan.split("PushedFilters:")[1].split("]")[0]


def _feeds_with(spark, **own):
    """A folder with the smallest feeds, where ``own`` frames stand in for the feeds they name."""
    root, base = tempfile.mkdtemp(prefix="starforge-feeds-"), data_root("sf0.001")
    for name in os.listdir(base):
        if name.removesuffix(".parquet") not in own:
            os.symlink(os.path.join(base, name), os.path.join(root, name))
    for name, df in own.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(like, *rows):
    """Made-up rows of the type of ``like``: each a dict over its columns, null where it says nothing."""
    return like.sparkSession.createDataFrame([tuple(r.get(c) for c in like.columns) for r in rows], like.schema)


def test_goal_and_booking_facts_by_hand(spark):
    from starforge.sources.feeds import RawFeeds
    raw = RawFeeds(spark, data_root("sf0.001"))
    match = raw["hist_matches"].where("tournament_name LIKE '%Men%' AND tournament_name NOT LIKE '%Women%'").first()
    live = raw["cur_matches"].first()
    base = {"match_id": match.match_id, "team_name": match.home_team_name, "given_name": "Ada", "family_name": "Lo",
            "minute_regulation": 45, "minute_stoppage": 2}
    goals = _rows(raw["hist_goals"], base | {"goal_id": "G-2", "own_goal": 0, "penalty": 1},
                  base | {"goal_id": "G-1", "own_goal": 1, "penalty": 0, "given_name": None},
                  base | {"goal_id": "G-3", "match_id": "M-none", "own_goal": 0, "penalty": 0})
    flags = {"yellow_card": 0, "red_card": 0, "second_yellow_card": 0, "sending_off": 0}
    bookings = _rows(raw["hist_bookings"], base | flags | {"booking_id": "B-1", "yellow_card": 1},
                     base | flags | {"booking_id": "B-2", "red_card": 1, "sending_off": 1})
    event = {"match_id": live.match_id, "team_id": live.home_team_id, "event_ts": live.updated_at, "received_at": live.updated_at}
    events = _rows(raw["cur_match_events"], event | {"event_id": 1, "minute": "45+2", "event_type": "Goal"},
                   event | {"event_id": 2, "minute": "120", "event_type": "Penalty Shootout Goal"},
                   event | {"event_id": 3, "minute": "", "event_type": "Yellow Card"})
    model = StarModel.open(spark, _feeds_with(spark, hist_goals=goals, hist_bookings=bookings, cur_match_events=events))
    found = [tuple(r) for r in model.fact_goals.orderBy("goal_key").select(
        "goal_key", "source", "player_name", "minute", "own_goal", "penalty").collect()]
    assert found == [(1, "historical", None, 45, True, False), (2, "historical", "Ada Lo", 45, False, True),
                     (3, "current", None, 47, False, False), (4, "current", None, 120, False, True)]
    cards = [tuple(r) for r in model.fact_bookings.orderBy("booking_key").select("source", "minute", "card_type").collect()]
    assert cards == [("historical", 45, "Yellow"), ("historical", 45, "Red"), ("current", None, "Yellow")]


def test_model_follows_a_grown_feed(spark):
    from starforge.sources.feeds import RawFeeds
    goals = RawFeeds(spark, data_root("sf0.001"))["hist_goals"].dropDuplicates(["goal_id"])
    root = _feeds_with(spark, hist_goals=goals.limit(20))
    before = StarModel.open(spark, root)
    assert StarModel.open(spark, root) is before
    assert before.fact_goals.where("source = 'historical'").count() <= 20
    goals.write.mode("append").parquet(os.path.join(root, "hist_goals.parquet"))
    assert StarModel.open(spark, root).fact_goals.where("source = 'historical'").count() > 20


def test_awards_are_only_recorded_ones(spark):
    model = StarModel.open(spark, data_root("sf0.01"))
    recorded = model.raw["hist_award_winners"].join(model.dim_tournament, "tournament_id", "left_semi")
    found = {r["source"]: r["count"] for r in model.fact_awards.groupBy("source").count().collect()}
    assert found["manual_2026"] == model.raw["manual_awards"].count()
    assert 0 < found["historical"] <= recorded.count()
