"""Predict how a current match ends from its state during play.

A state is what is known at a minute: the lead, the difference in red cards and
the teams' ratings.  One multinomial logistic regression (Spark ML) learns
separate weights for each of the minutes, since a lead is worth more later on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.exprs import parse_stoppage_minute
from starforge.operators.conform import latest_version, one_per_key
from starforge.plans.outcome import CUTOFF, LABELS
from starforge.sources.feeds import read_feed

MINUTES = (0, 15, 30, 45, 60, 75)


def match_states(matches: DataFrame, teams: DataFrame, events: DataFrame) -> DataFrame:
    """One row per completed match and minute of ``MINUTES``: lead, reds, rating gap and the 0/1/2 label.

    Events without a minute and those of other teams count for neither side;
    a match without events is level throughout.
    """
    m = latest_version(matches, ["match_id"], "updated_at").where(
        "status = 'Completed' AND home_score IS NOT NULL AND away_score IS NOT NULL")
    shown = one_per_key(events.where(F.col("event_type").isin("Goal", "Red Card"))
                        .select("event_id", "match_id", "team_id", "event_type", parse_stoppage_minute("minute").alias("minute")),
                        ["event_id"])
    so_far = lambda kind: F.array(*[F.count_if((F.col("event_type") == kind) & (F.col("minute") <= k)) for k in MINUTES])
    sides = shown.groupBy("match_id", "team_id").agg(so_far("Goal").alias("goals"), so_far("Red Card").alias("reds"))
    rating = teams.select("team_id", F.col("elo_rating").cast("double").alias("elo"))

    def side(name: str) -> DataFrame:
        return sides.select("match_id", F.col("team_id").alias(f"{name}_team_id"), F.col("goals").alias(f"{name}_goals"),
                            F.col("reds").alias(f"{name}_reds"))

    for name in ("home", "away"):
        m = (m.join(side(name), ["match_id", f"{name}_team_id"], "left")
             .join(rating.select(F.col("team_id").alias(f"{name}_team_id"), F.col("elo").alias(f"{name}_elo")),
                   f"{name}_team_id", "left"))
    ahead = lambda what, i: (F.coalesce(F.col(f"home_{what}")[i], F.lit(0)) - F.coalesce(F.col(f"away_{what}")[i], F.lit(0))).cast("double")
    states = F.array(*[F.struct(F.lit(k).alias("minute"), ahead("goals", i).alias("lead"), ahead("reds", i).alias("reds"))
                       for i, k in enumerate(MINUTES)])
    label = F.when(F.col("home_score") > F.col("away_score"), 0.0).when(F.col("home_score") == F.col("away_score"), 1.0).otherwise(2.0)
    return m.select("match_id", F.to_date("date").alias("match_date"), label.alias("label"),
                    F.coalesce((F.col("home_elo") - F.col("away_elo")) / 400, F.lit(0.0)).alias("gap"), F.inline(states))


def fit_and_score_states(states: DataFrame, cutoff: dt.date = CUTOFF, penalty: float = 0.003) -> DataFrame:
    """Fit on matches before ``cutoff``; outcome probabilities for each state of all others."""
    known = {"lead": F.col("lead"), "gone": F.abs("lead"), "level": (F.col("lead") == 0).cast("double"),
             "reds": F.col("reds"), "gap": F.col("gap"), "on": F.lit(1.0)}
    wide = states.select("*", *[F.when(F.col("minute") == k, x).otherwise(0.0).alias(f"{name}_{k}")
                                for k in MINUTES for name, x in known.items()])
    before = F.coalesce(F.col("match_date") < F.lit(cutoff), F.lit(False))
    names = [f"{name}_{k}" for k in MINUTES for name in known]
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                             LogisticRegression(family="multinomial", regParam=penalty, maxIter=60)]).fit(wide.where(before))
    p = vector_to_array("probability")
    return model.transform(wide.where(~before)).select(
        "match_id", "minute", *[F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)).alias(f"p_{name}") for i, name in enumerate(LABELS)])


def in_play_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities at six minutes of each current match on or after the cut-off date."""
    return fit_and_score_states(match_states(*[read_feed(spark, root, t) for t in ("cur_matches", "cur_teams", "cur_match_events")]))
