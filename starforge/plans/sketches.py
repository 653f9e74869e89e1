"""Distinct goal scorers under any slicer, from small summaries that are stored once.

Exact distinct counts can't be added up: a scorer of two editions would count
twice.  A sketch of each year, stage and team can be merged with others, and the
merged sketch estimates the scorers of all of them together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.measures import with_attributes
from starforge.plans.model import StarModel, model_job
from starforge.sources import storage

SLICERS = ("year", "stage_name", "team_name")
# 2^14 registers: a standard error under one in a hundred; small groups are counted exactly.
PRECISION = 14


def store_scorer_sketches(model: StarModel, path: str) -> None:
    """Write one sketch of the scorers of each year, stage and team with a goal; own goals don't count."""
    goals = model.goal_log.where("NOT own_goal AND scorer_id IS NOT NULL")
    scorer = F.concat_ws(":", "source", "scorer_id")
    (with_attributes(model, goals, SLICERS).groupBy(*SLICERS)
     .agg(F.hll_sketch_agg(scorer, F.lit(PRECISION)).alias("scorers")).write.parquet(path))


def estimate_scorers(sketches: DataFrame) -> DataFrame:
    """Estimated distinct scorers for every combination of slicers, from stored sketches alone."""
    used = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICERS])
    merged = sketches.cube(*SLICERS).agg(used.alias("slicers"), F.hll_sketch_estimate(F.hll_union_agg("scorers")).cast("double").alias("scorers"))
    return merged.select("slicers", *SLICERS, "scorers")


@model_job
def scorer_sketches(model: StarModel) -> DataFrame:
    """Store the scorer sketches of the model and answer every slicer from them."""
    path = storage.workspace(model.spark, "scorer-sketches", uuid.uuid4().hex)
    store_scorer_sketches(model, path)
    return estimate_scorers(model.spark.read.parquet(path))
