"""Tasks hold a bounded number of rows, however large the tables are."""

import pytest
from pyspark.sql import functions as F

from starforge.operators import conform, keys
from starforge.plans import analytics, measures, reconcile
from starforge.plans.model import StarModel
from tests.helpers import data_root


@pytest.mark.parametrize("query, tables", [
    (analytics.comeback_record, ["fact_goals", "fact_matches"]),
    (reconcile.load_reconciliation, ["cur_match_events"]),
])
def test_partitions_follow_the_rows(spark, monkeypatch, query, tables):
    model = StarModel.open(spark, data_root("sf0.01"))
    monkeypatch.setattr(conform, "TASK_ROWS", 1000)
    parts = sum(model.size_of(t) for t in tables) // 1000 + 1
    assert parts > 1
    plan = query.on_model(model)._jdf.queryExecution().executedPlan().toString()
    assert f", {parts}), REPARTITION_BY_NUM" in plan


def test_keyed_rows_are_sorted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(conform, "TASK_ROWS", 100)
    keyed, n = keys.rank_key(spark.range(5000).select(F.col("id").alias("v")), ["v"], "key")
    assert n == 5000 and keyed.where("key != v + 1").isEmpty()
    assert max(r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()) < 5000 / 8


def test_merges_and_joins_of_the_model_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(conform, "TASK_ROWS", 500)
    model = StarModel(spark, data_root("sf0.01"))
    for query, table in ((lambda m: m.events_once, "cur_match_events"), (measures.match_measures.on_model, "fact_matches")):
        frame = query(model)
        parts = model.size_of(table) // 500 + 1
        assert parts > 8 and f", {parts}), REPARTITION_BY_NUM" in frame._jdf.queryExecution().executedPlan().toString()
    known = StarModel.open(spark, data_root("sf0.01"))
    for table in ("fact_goals", "fact_bookings", "fact_match_events_current", "fact_matches_current_detail", "fact_match_team_stats_current"):
        assert getattr(model, table).exceptAll(getattr(known, table)).isEmpty()
        assert getattr(model, table).count() == getattr(known, table).count()


def test_rows_are_dealt_out_once_to_drop_copies_and_find_matches(spark, monkeypatch):
    model = StarModel.open(spark, data_root("sf0.01"))
    keys_of_matches = model.fact_matches.select("source_match_id", "match_key")
    monkeypatch.setattr(conform, "TASK_ROWS", 500)
    stats = model.current_team_stats(keys_of_matches)
    assert stats._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 1
    assert stats.count() == model.fact_match_team_stats_current.count()
