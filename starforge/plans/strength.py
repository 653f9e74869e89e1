"""Attack and defence of every team, estimated from all match scores at once.

Goals are Poisson distributed: a side's expected goals grow with its attack and
shrink with its opponent's defence, and the home side has an advantage.  Scores
only enter as totals per pair of teams, so Spark reduces all matches to one row
per pair, and the estimate itself works on these totals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.model import StarModel, model_job


def fit_strengths(matches: np.ndarray, goals: np.ndarray, home_goals: float) -> tuple[np.ndarray, np.ndarray]:
    """Log attack and log defence that maximise the penalised likelihood.

    ``matches[i, j]`` counts matches of home team i against j, ``goals[i, j]``
    all goals of i against j, and ``home_goals`` all goals of home sides.
    Newton steps, halved while they do not improve, reach the only maximum.
    """
    n = len(matches)
    unit = np.concatenate([[0, 0], np.ones(2 * n)])

    def parts(x):
        at_home = matches * np.exp(x[0] + x[1] + x[2:n + 2, None] - x[None, n + 2:])
        away = matches.T * np.exp(x[0] + x[2:n + 2, None] - x[None, n + 2:])
        return at_home, at_home + away

    def loss(x):
        rate = x[0] + x[2:n + 2, None] - x[None, n + 2:]
        return parts(x)[1].sum() - (goals * rate).sum() - x[1] * home_goals + 0.5 * (unit * x * x).sum()

    x = np.zeros(2 * n + 2)
    x[0] = np.log(max(goals.sum(), 0.5) / (2 * matches.sum()))
    for _ in range(100):
        home, every = parts(x)
        slope = np.concatenate([[every.sum() - goals.sum(), home.sum() - home_goals],
                                every.sum(1) - goals.sum(1), goals.sum(0) - every.sum(0)]) + unit * x
        curve = np.zeros((2 * n + 2, 2 * n + 2))
        curve[0, 0], curve[0, 1], curve[1, 1] = every.sum(), home.sum(), home.sum()
        curve[0, 2:], curve[1, 2:] = (np.concatenate([g.sum(1), -g.sum(0)]) for g in (every, home))
        curve[2:n + 2, n + 2:] = -every
        curve += np.triu(curve, 1).T
        curve[range(2, 2 * n + 2), range(2, 2 * n + 2)] = np.concatenate([every.sum(1), every.sum(0)]) + 1
        # A trace of ridge keeps the step defined when no goal was ever scored.
        step = np.linalg.solve(curve + 1e-9 * np.eye(len(x)), slope)
        size, before = 1.0, loss(x)
        while size > 1e-9 and not loss(x - size * step) <= before + 1e-9 * abs(before):
            size /= 2
        x = x - size * step
        if np.abs(size * step).max() < 1e-9:
            break
    return x[2:n + 2], x[n + 2:]


@model_job
def team_strength_model(model: StarModel) -> DataFrame:
    """Matches, attack and defence per team; above 1 means scoring more, or conceding less, than the average team."""
    played = model.fact_matches.where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_key != away_team_key")
    # At most one row per ordered pair of teams, however many matches there are.
    pairs = played.groupBy("home_team_key", "away_team_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("home_score").alias("home"), F.sum("away_score").alias("away")).collect()
    spark = model.fact_matches.sparkSession
    keys = sorted({k for p in pairs for k in (p["home_team_key"], p["away_team_key"])})
    place = {k: i for i, k in enumerate(keys)}
    matches, goals = np.zeros((2, len(keys), len(keys)))
    for p in pairs:
        i, j = place[p["home_team_key"]], place[p["away_team_key"]]
        matches[i, j] += p["n"]
        goals[i, j] += p["home"]
        goals[j, i] += p["away"]
    attack, defence = fit_strengths(matches, goals, float(sum(p["home"] for p in pairs))) if keys else ([], [])
    total = matches.sum(0) + matches.sum(1)
    rows = [(k, int(total[i]), float(np.exp(attack[i])), float(np.exp(defence[i]))) for k, i in place.items()]
    fitted = spark.createDataFrame(rows, "team_key long, matches long, attack double, defence double")
    return (model.dim_team.select("team_key", "team_name").join(F.broadcast(fitted), "team_key")  # one row per team
            .select("team_name", "matches", "attack", "defence"))
