"""A model refreshed by deliveries equals a full build; scores at cards equal a nested loop; names equal all pairs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans import measures, names, sketches
from starforge.plans.model import StarModel
from starforge.plans.refresh import GROWING, LiveModel
from starforge.sources.feeds import RawFeeds
from tests.helpers import assert_same, data_root, duck, rows_of_spark

LOGS = ("match_log", "event_log", "goal_log", "booking_log", "fact_match_team_stats_current", "dim_referee_current")


def _by_native_id(model, table):
    """Rows of a stored table in which the feeds' own ids stand for the numbered keys."""
    df = getattr(model, table).drop(GROWING.get(table, "match_key"))
    if "match_key" in df.columns:
        df = df.join(model.fact_matches.select("match_key", "source_match_id"), "match_key").drop("match_key")
    return rows_of_spark(df.select(*sorted(df.columns)))


def test_refreshed_model_equals_a_full_build(spark):
    root = data_root("sf0.001")
    feeds = RawFeeds(spark, root)
    late = {"cur_matches": F.col("updated_at") >= "2026-07-03", "cur_match_events": F.col("received_at") >= "2026-06-28"}
    first = RawFeeds(spark, root, {n: feeds[n].where(~c) for n, c in late.items()})
    rest = [feeds[n].where(c) for n, c in late.items()]
    live = LiveModel(spark, first, tempfile.mkdtemp(prefix="live-model-"))
    with pytest.raises(RuntimeError):
        live.refresh(*rest)
    live.build()
    # Events come first, so some of them wait for their match.
    only_events = {r["table_name"]: r for r in live.refresh(rest[0].limit(0), rest[1]).collect()}
    assert only_events["fact_matches"]["inserted_rows"] == 0 < only_events["fact_match_events_current"]["inserted_rows"]
    report = live.refresh(*rest).collect()
    assert all(r["rows_before"] + r["inserted_rows"] == r["rows_after"] for r in report)
    full = StarModel.open(spark, root)
    refreshed = live.open()
    for table in LOGS:
        assert _by_native_id(refreshed, table) == _by_native_id(full, table), table
        keys = getattr(refreshed, table).select(GROWING.get(table, "match_key"))
        assert keys.distinct().count() == keys.count()
    assert {r["table_name"]: r["rows_after"] for r in report} == {
        r["table_name"]: getattr(refreshed, r["table_name"]).count() for r in report}
    again = live.refresh(*rest).collect()
    assert not any(r["inserted_rows"] or r["updated_rows"] for r in again)


def test_scorer_sketches_are_close_to_exact_counts(spark):
    model = StarModel.open(spark, data_root("sf0.01"))
    goals = measures.with_attributes(model, model.goal_log.where("NOT own_goal AND scorer_id IS NOT NULL"), sketches.SLICERS)
    exact = {tuple(r)[:-1]: r.n for r in goals.cube(*sketches.SLICERS).agg(
        F.grouping_id().alias("g"), F.count_distinct("source", "scorer_id").alias("n")).select(*sketches.SLICERS, "g", "n").collect()}
    bits = {",".join(n for i, n in enumerate(sketches.SLICERS) if not g >> (2 - i) & 1): g for g in range(8)}
    found = {(r.year, r.stage_name, r.team_name, bits[r.slicers]): r.scorers for r in sketches.scorer_sketches.on_model(model).collect()}
    assert found.keys() == exact.keys() and len(found) > 500
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alias_suggestions_equal_all_pairs(spark, scale):
    root = data_root(scale)
    assert_same(names.alias_suggestions(spark, root), duck(root), names.ALIAS_SUGGESTIONS_SQL)


def test_similar_names_of_odd_names(spark):
    # Made-up names: accents, punctuation, repeated letters, and names without pieces.
    left, right = ["Türmen", "St. Orlan", "A", "", "aaaaaaaa", "Bel--Aruna!", "Q"], ["Turmen", "Saint Orlan", "A", "aaa", "Bel Aruna", "Belaruna", "Zzz"]
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "name string")
    def pieces(name):
        p = names.plain_name(name)
        return {p[i:i + 2] for i in range(len(p) - 1)}
    wanted = {(a, b, round(2 * len(pieces(a) & pieces(b)) / (len(pieces(a)) + len(pieces(b))), 9))
              for a in left for b in right if pieces(a) and pieces(b) and 4 * len(pieces(a) & pieces(b)) > len(pieces(a)) + len(pieces(b))}
    assert {(r.name, r.other, round(r.similarity, 9)) for r in names.similar_names(frame(left), frame(right)).collect()} == wanted
    assert names.plain_name("  Bel--Aruna É! ") == "bel aruna e" and len(wanted) >= 5
