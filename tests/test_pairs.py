"""Reviewed goals and silences of the live feed: late events, restarts and the reference SQL."""

import datetime as dt
import tempfile

import pytest

from starforge.sources.feeds import FEED_SCHEMAS
from starforge.streaming import pairs
from tests.helpers import assert_same, data_root, duck

T0 = dt.datetime(2026, 6, 12, 18, 0, 0)

# Made-up deliveries: (event, match, team, type, seconds after the start).  A review arrives before its goal,
# an event is sent again, and late events end one silence and split another.
DELIVERIES = [
    [(1, 10, 1, "Goal", 0), (2, 10, 2, "VAR Review", 300), (3, 11, 3, "VAR Review", 50), (4, 12, 5, "Assist", 0), (5, 12, 5, "Assist", 5401)],
    [(1, 10, 1, "Goal", 0), (6, 11, 4, "Goal", 20), (7, 10, 1, "Goal", 299), (8, 10, 1, "VAR Review", 301), (9, 12, 5, "Assist", 1800)],
    [(10, 13, 1, "Goal ", 0), (11, 13, 1, "VAR Review", 1), (2, 10, 2, "VAR Review", 300), (12, 10, 2, "Assist", 4000), (13, 12, 6, "Assist", 3600)],
    [(14, 10, 2, "Assist", 2101), (15, 12, 6, "Assist", 9001)],
]


def _deliver(spark, folder, number):
    rows = [(e, match, team, None, "1", kind, T0 + dt.timedelta(seconds=at), T0 + dt.timedelta(hours=number)) for e, match, team, kind, at in DELIVERIES[number]]
    spark.createDataFrame(rows, FEED_SCHEMAS["cur_match_events"]).coalesce(1).write.mode("append").parquet(folder)


def test_pairs_and_silences_survive_restarts_and_late_events(spark):
    source, out = tempfile.mkdtemp(prefix="pairs-src-"), tempfile.mkdtemp(prefix="pairs-out-")
    seconds = lambda t: int((t - T0).total_seconds())
    silences = []
    for number in range(len(DELIVERIES)):
        _deliver(spark, source, number)
        pairs.review_pairs(spark, source, f"{out}/reviews", f"{out}/c1", files_per_batch=1)
        pairs.track_silences(spark, source, f"{out}/silences", f"{out}/c2", files_per_batch=1)
        silences.append(sorted((r.match_id, seconds(r.silent_from), seconds(r.silent_until), r.silent_minutes) for r in pairs.silence_table(spark, f"{out}/silences").collect()))
    found = [(r.goal_event_id, r.review_event_id, r.match_id, r.team_id) for r in pairs.review_table(spark, f"{out}/reviews").collect()]
    assert sorted(found) == [(1, 2, 10, 1), (6, 3, 11, 4), (7, 2, 10, 1), (7, 8, 10, 1)]
    assert silences == [[(12, 0, 5401, 90)], [(12, 1800, 5401, 60)], [(10, 301, 4000, 61), (12, 3600, 5401, 30)],
                        [(10, 2101, 4000, 31), (12, 3600, 5401, 30), (12, 5401, 9001, 60)]]


def test_runs_of_events_in_any_order():
    assert pairs.merge_runs([], [50, 10, 12], longest=5) == [10, 12, 50, 50]
    assert pairs.merge_runs([10, 12, 50, 50], [17, 45, 11], longest=5) == [10, 17, 45, 50]
    assert pairs.merge_runs([0, 10, 20, 30], [15], longest=5) == [0, 30]


def test_repeated_batch_of_times_starts_from_earlier_batches(spark):
    table = tempfile.mkdtemp(prefix="silences-")
    minute = 60_000_000
    # Made-up times, in minutes: the second batch splits a silence of match 1 and adds match 2.
    batches = [[(1, 0), (1, 100), (3, 5)], [(1, 50), (2, 0), (2, 31), (3, 5)]]
    for number in (0, 1, 1):
        pairs.store_silences(spark.createDataFrame([(m, t * minute) for m, t in batches[number]], "match_id bigint, at bigint"), table, number)
    assert sorted((r.match_id, r.silent_minutes) for r in pairs.silence_table(spark, table).collect()) == [(1, 50), (1, 50), (2, 31)]
    assert spark.read.parquet(f"{table}/batch_id=1").count() == 2


@pytest.mark.parametrize("job, sql", [(pairs.reviewed_goals, pairs.REVIEWED_GOALS_SQL), (pairs.silent_matches, pairs.SILENT_MATCHES_SQL)])
def test_final_tables_equal_reference_sql(spark, job, sql):
    root = data_root("sf0.01")
    for _ in range(2):
        assert_same(job(spark, root), duck(root), sql)
