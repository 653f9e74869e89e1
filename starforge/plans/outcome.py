"""Predict current match outcomes from pre-match team strength.

Features are the Elo rating and pre-tournament ranking of both teams, and
nothing else.  A multinomial logistic regression (Spark ML, fitted with
distributed L-BFGS) learns on completed matches before a cut-off date and
scores the later ones; the scored rows carry the three class probabilities.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.conform import broadcast_if_small, latest_version
from starforge.sources.feeds import read_feed

CUTOFF = dt.date(2026, 7, 9)
LABELS = ("home", "draw", "away")
FEATURES = ("home_elo", "away_elo", "home_rank", "away_rank")


def outcome_frame(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Completed latest-version matches with both scores, features and the 0/1/2 label."""
    m = latest_version(matches, ["match_id"], "updated_at").where(
        (F.col("status") == "Completed") & F.col("home_score").isNotNull() &
        F.col("away_score").isNotNull())
    t = teams.select("team_id", F.col("elo_rating").cast("double").alias("elo"),
                     F.col("fifa_ranking_pre_tournament").cast("double").alias("rank"))
    t = broadcast_if_small(t)
    home = t.select(F.col("team_id").alias("home_team_id"),
                    F.col("elo").alias("home_elo"), F.col("rank").alias("home_rank"))
    away = t.select(F.col("team_id").alias("away_team_id"),
                    F.col("elo").alias("away_elo"), F.col("rank").alias("away_rank"))
    label = (F.when(F.col("home_score") > F.col("away_score"), 0)
             .when(F.col("home_score") == F.col("away_score"), 1).otherwise(2)).cast("double")
    return (m.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
            .select("match_id", F.to_date("date").alias("match_date"), *FEATURES, label.alias("label")))


def _pipeline(reg: float) -> Pipeline:
    filled = [f"{c}_f" for c in FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(FEATURES), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=40),
    ])


def _probabilities(scored: DataFrame) -> DataFrame:
    p = vector_to_array(F.col("probability"))
    return scored.select("match_id", "label",
                         *[p[i].cast("double").alias(f"p_{name}") for i, name in enumerate(LABELS)])


def _frequencies(train: DataFrame) -> list[float]:
    counts = dict(train.groupBy("label").count().collect())
    total = sum(counts.values())
    return [counts.get(float(k), 0) / total for k in range(len(LABELS))]


def _with_frequencies(df: DataFrame, freq: list[float]) -> DataFrame:
    return df.select("match_id", "label",
                     *[F.lit(f).cast("double").alias(f"p_{name}") for f, name in zip(freq, LABELS)])


def _row_loss(probs: DataFrame) -> F.Column:
    picked = (F.when(F.col("label") == 0, F.col("p_home")).when(F.col("label") == 1, F.col("p_draw"))
              .otherwise(F.col("p_away")))
    return -F.log(F.greatest(picked, F.lit(1e-15)))


def log_loss(probs: DataFrame) -> float:
    """Mean negative log probability of the true label."""
    return float(probs.agg(F.avg(_row_loss(probs))).first()[0])


def _significant_gain(model: DataFrame, base: DataFrame, z: float) -> tuple[bool, float]:
    """Paired comparison of per-match losses: is the model better by ``z`` standard errors?"""
    m = model.select("match_id", _row_loss(model).alias("lm"))
    b = base.select("match_id", _row_loss(base).alias("lb"))
    d = m.join(b, "match_id").select((F.col("lm") - F.col("lb")).alias("d"))
    mean, sd, n = d.agg(F.avg("d"), F.stddev_samp("d"), F.count(F.lit(1))).first()
    if not n or mean is None:
        return False, 0.0
    se = (sd or 0.0) / (n ** 0.5)
    return mean + z * se < 0, mean


def fit_and_score(frame: DataFrame, cutoff: dt.date = CUTOFF,
                  regs: tuple[float, ...] = (0.01, 0.1, 1.0), z: float = 2.0) -> DataFrame:
    """Fit on matches before ``cutoff``; class probabilities of the others.

    The regularisation is chosen on the last fifth of the training dates.  The
    training label frequencies are a candidate too, and a fitted model replaces
    them only when its per-match losses on that validation slice are lower by
    more than ``z`` standard errors: when the features carry no signal, the
    frequencies are the honest forecast.
    """
    # Every candidate fit reads the frame many times: keep one row per match cached until the last fit.
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _chosen_forecast(frame, cutoff, regs, z).drop("label")
    finally:
        frame.unpersist()


def _chosen_forecast(frame: DataFrame, cutoff: dt.date, regs: tuple[float, ...], z: float) -> DataFrame:
    """Forecasts of the best candidate for the matches from ``cutoff`` on."""
    train = frame.where(F.col("match_date") < F.lit(cutoff))
    test = frame.where(~(F.col("match_date") < F.lit(cutoff)) | F.col("match_date").isNull())
    day = F.datediff(F.col("match_date"), F.lit(dt.date(1970, 1, 1)))
    split = train.select(day.alias("d")).approxQuantile("d", [0.8], 0.001)[0]
    fit_part, val = train.where(day < split), train.where(day >= split)
    base = _with_frequencies(val, _frequencies(fit_part))

    def candidate(reg: float) -> tuple[bool, float]:
        return _significant_gain(_probabilities(_pipeline(reg).fit(fit_part).transform(val)), base, z)

    # The candidate fits are independent jobs; Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=len(regs)) as pool:
        results = list(pool.map(candidate, regs))
    best_reg, best_gain = None, 0.0
    for reg, (better, gain) in zip(regs, results):
        if better and gain < best_gain:
            best_reg, best_gain = reg, gain
    if best_reg is None:
        return _with_frequencies(test, _frequencies(train))
    return _probabilities(_pipeline(best_reg).fit(train).transform(test))


def match_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out outcome probabilities for current matches on or after the cut-off date."""
    frame = outcome_frame(read_feed(spark, root, "cur_matches"), read_feed(spark, root, "cur_teams"))
    return fit_and_score(frame)
