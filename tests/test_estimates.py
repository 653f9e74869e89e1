"""Estimated strengths lie at the maximum of the likelihood; in-play forecasts beat label frequencies."""

import math

import numpy as np
from pyspark.sql import functions as F

from starforge.plans import in_play
from starforge.plans.model import StarModel
from starforge.plans.outcome import CUTOFF
from starforge.plans.strength import fit_strengths, team_strength_model
from starforge.sources.feeds import read_feed
from tests.helpers import data_root


def test_strengths_lie_at_the_maximum():
    rng = np.random.default_rng(3)
    matches = rng.integers(0, 4, (6, 6)) * (1 - np.eye(6))
    home, away = rng.poisson(1.6 * matches), rng.poisson(1.1 * matches)
    goals = home + away.T
    attack, defence = fit_strengths(matches, goals, home.sum())
    assert abs(attack.sum()) < 1e-6 and abs(defence.sum()) < 1e-6

    def best_level(a, d):
        """The likelihood with the best common level and home advantage for these strengths."""
        rate = np.exp(a[:, None] - d[None, :])
        at_home, abroad = (matches * rate).sum(), (matches.T * rate).sum()
        return (home.sum() * math.log(home.sum() / at_home) + away.sum() * math.log(away.sum() / abroad)
                + (goals * np.log(rate)).sum() - 0.5 * (a @ a + d @ d))

    top = best_level(attack, defence)
    for _ in range(200):
        assert best_level(attack + rng.normal(0, 0.01, 6), defence + rng.normal(0, 0.01, 6)) < top
    assert np.isfinite(fit_strengths(matches, 0 * goals, 0.0)).all()


def test_every_scoring_team_has_a_strength(spark):
    model = StarModel.open(spark, data_root("sf0.001"))
    rows = team_strength_model.on_model(model).collect()
    played = model.fact_matches.where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_key != away_team_key")
    assert sum(r["matches"] for r in rows) == 2 * played.count()
    assert abs(sum(math.log(r["attack"]) for r in rows)) < 1e-5 and abs(sum(math.log(r["defence"]) for r in rows)) < 1e-5


def test_in_play_forecasts_beat_label_frequencies(spark):
    tables = [read_feed(spark, data_root("sf0.01"), t) for t in ("cur_matches", "cur_teams", "cur_match_events")]
    states = in_play.match_states(*tables).cache()
    counts = dict(states.where(F.col("match_date") < F.lit(CUTOFF)).groupBy("label").count().collect())
    truth = {(r["match_id"], r["minute"]): int(r["label"]) for r in states.where(F.col("match_date") >= F.lit(CUTOFF)).collect()}
    rows = {(r["match_id"], r["minute"]): tuple(r)[2:] for r in in_play.fit_and_score_states(states).collect()}
    assert rows.keys() == truth.keys() and all(abs(sum(p) - 1) < 1e-6 for p in rows.values())
    loss = -sum(math.log(max(p[truth[k]], 1e-15)) for k, p in rows.items())
    base = -sum(math.log(counts[y] / sum(counts.values())) for y in truth.values())
    print("loss over base", loss / base)
    assert loss <= 0.9 * base
    states.unpersist()
