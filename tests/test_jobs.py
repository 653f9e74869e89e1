"""Landing, build and restart, live-feed jobs, upserts, quarantine, ratings and learned outputs."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.operators.checks import IntegrityError
from starforge.plans import analytics, measures, ops, outcome
from starforge.plans.model import StarModel
from starforge.sources.feeds import FEED_SCHEMAS, csv_scan
from starforge.streaming import events as live
from starforge.streaming.upsert import MatchTable, incremental_match_upsert
from tests.helpers import data_root, duck, rows_of_spark

T0 = dt.datetime(2026, 6, 12, 18, 0, 0)


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_csv_scan_keeps_quotes_newlines_and_nulls(spark):
    folder = _fresh("csv-")
    path = os.path.join(folder, "teams.csv")
    # Made-up rows for the test: a doubled quote, an embedded newline, NA tokens, UTF-8 names.
    with open(path, "w", encoding="utf-8") as f:
        f.write("team_id,team_name,confederation,fifa_code,group_letter,fifa_ranking_pre_tournament,"
                "elo_rating,manager_name\n")
        f.write('1,"Curaçavo ""Blue""",IFU,CUR,A,12,2072,"Line one\nline two"\n')
        f.write("2,Türmen,NA,TÜR,B,NA,2054,\n")
    df = csv_scan(spark, path, FEED_SCHEMAS["cur_teams"])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == (1, 'Curaçavo "Blue"', "IFU", "CUR", "A", 12, 2072, "Line one\nline two")
    assert rows[1] == (2, "Türmen", None, "TÜR", "B", None, 2054, None)


def test_match_upsert_reads_csv_feeds(spark):
    root = _fresh("upsert-csv-")
    names = FEED_SCHEMAS["cur_matches"].names

    def deliver(*matches):
        with open(f"{root}/cur_matches.csv", "w", encoding="utf-8") as f:
            f.write(",".join(reversed(names)) + "\n")
            f.writelines(",".join("" if v is None else str(v) for v in reversed(m)) + "\n" for m in matches)

    deliver(_match(1, "Live", 10, 1))
    assert [r["home_score"] for r in incremental_match_upsert(spark, root).collect()] == [1]
    deliver(_match(1, "Completed", 100, 2), _match(2, "Live", 5, 0))
    for _ in range(2):
        assert sorted((r["match_id"], r["home_score"]) for r in incremental_match_upsert(spark, root).collect()) == [(1, 2), (2, 0)]


# ------------------------------------------------------- build and restart
def test_resumed_build_equals_uninterrupted_build(spark):
    root = data_root("sf0.001")
    whole = ops.ModelBuild(spark, root, _fresh("wh-a-"))
    whole.run()
    stopped = ops.ModelBuild(spark, root, _fresh("wh-b-"))
    with pytest.raises(ops.BuildInterrupted):
        stopped.run(stop_after=7)
    assert ops.published_tables(spark, stopped.warehouse) == {}
    manifest = {r["table_name"]: r["status"] for r in stopped.run().collect()}
    assert manifest["dim_team"] == "reused" and manifest["fact_goals"] == "built"
    a = ops.published_tables(spark, whole.warehouse)
    b = ops.published_tables(spark, stopped.warehouse)
    assert set(a) == set(b)
    for name in a:
        assert rows_of_spark(a[name]) == rows_of_spark(b[name]), name


def test_reports_on_a_published_build_equal_reports_on_a_fresh_model(spark):
    from starforge.plans import reports
    root = data_root("sf0.001")
    warehouse = _fresh("wh-pub-")
    ops.ModelBuild(spark, root, warehouse).run()
    tables = ops.published_tables(spark, warehouse)
    published = StarModel.from_published(spark, root, tables)
    assert all(warehouse in f for f in published.fact_goals.inputFiles())
    assert all(warehouse in f for f in published.fact_matches.inputFiles())
    fresh = StarModel.open(spark, root)
    for job in (reports.goals_by_year, reports.top_teams_by_wins, reports.host_countries,
                measures.measure_filter_context):
        assert rows_of_spark(job.on_model(published)) == rows_of_spark(job.on_model(fresh))


def test_integrity_checks_pass_and_catch_violations(spark):
    root = data_root("sf0.01")
    report = ops.model_integrity_checks(spark, root)
    assert report.where("violations > 0").count() == 0
    model = StarModel.open(spark, root)
    tables = {n: getattr(model, n) for n, _ in ops.MODEL_TABLES}
    tables["fact_goals"] = tables["fact_goals"].unionByName(tables["fact_goals"].limit(1))
    with pytest.raises(IntegrityError):
        ops.run_checks(spark, tables)


# ---------------------------------------------------------------- live feed
def _event(eid, match, team, etype, minute, received_delta, event_delta=0):
    return (eid, match, team, 100 + eid, minute, etype, T0 + dt.timedelta(minutes=event_delta),
            T0 + dt.timedelta(minutes=received_delta))


def _write_batch(spark, folder, name, rows):
    # One Parquet file per delivery, with rising modification times so the
    # stream reads them in delivery order.
    tmp = _fresh("batch-")
    spark.createDataFrame(rows, FEED_SCHEMAS["cur_match_events"]).coalesce(1).write.mode(
        "overwrite").parquet(tmp)
    part = next(f for f in sorted(os.listdir(tmp)) if f.endswith(".parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    with open(os.path.join(tmp, part), "rb") as src, open(target, "wb") as dst:
        dst.write(src.read())
    stamp = 1_700_000_000 + 100 * len(os.listdir(folder))
    os.utime(target, (stamp, stamp))


def _live_batches():
    return [
        [_event(1, 10, 1, "Goal", "12", 1, 0), _event(2, 10, 2, "Yellow Card", "20", 2, 8),
         _event(1, 10, 1, "Goal", "12", 1, 0), _event(3, 11, 3, "Goal", "45+2", 3, 2)],
        [_event(1, 10, 1, "Goal", "12", 30, 0),            # re-sent later, same event
         _event(4, 10, 2, "Goal", "70", 31, 29), _event(5, 11, 4, "Red Card", "80", 32, 31)],
        [_event(6, 10, 1, "Yellow Card", "90+1", 4000, 5),  # delivered almost three days late
         _event(7, 12, 9, "Goal", "5", 4001, 3990)],
    ]


def test_event_ingest_survives_restart_and_keeps_first_copy(spark):
    source, out = _fresh("src-"), _fresh("out-")
    table, ckpt = f"{out}/table", f"{out}/ckpt"
    batches = _live_batches()
    for i, rows in enumerate(batches[:2]):
        _write_batch(spark, source, f"part{i}", rows)
    live.ingest_events(spark, source, table, ckpt, files_per_batch=1)
    _write_batch(spark, source, "part2", batches[2])
    live.ingest_events(spark, source, table, ckpt, files_per_batch=1)
    got = live.event_table(spark, table)
    assert got.count() == got.select("event_id").distinct().count() == 7
    first = {r["event_id"]: r["received_at"] for r in got.collect()}
    assert first[1] == T0 + dt.timedelta(minutes=1)


def test_running_scores_and_card_windows(spark):
    source, out = _fresh("src-"), _fresh("out-")
    for i, rows in enumerate(_live_batches()):
        _write_batch(spark, source, f"part{i}", rows)
    matches = spark.createDataFrame([(10, 1, 2), (11, 3, 4)],
                                    "match_id long, home_team_id long, away_team_id long")
    live.running_scores(spark, source, f"{out}/scores", f"{out}/ck1", files_per_batch=1)
    scores = {r["match_id"]: (r["home_goals"], r["away_goals"])
              for r in live.score_table(spark, f"{out}/scores", matches).collect()}
    assert scores == {10: (1, 1), 11: (1, 0), 12: (0, 0)}
    live.card_windows(spark, source, f"{out}/cards", f"{out}/ck2", files_per_batch=1)
    cards = {r["window_start"]: (r["yellow"], r["red"])
             for r in live.window_table(spark, f"{out}/cards").collect()}
    assert cards == {T0: (2, 0), T0 + dt.timedelta(minutes=30): (0, 1)}


def test_live_jobs_read_csv_feeds_and_rewritten_files(spark):
    # Made-up events for the test.
    events = [e for rows in _live_batches() for e in rows]
    for kind in ("csv", "parquet"):
        root = _fresh(f"live-{kind}-")
        spark.createDataFrame([(*_match(10, "Live", 1, 0)[:4], 1, 2, *_match(10, "Live", 1, 0)[6:])], FEED_SCHEMAS["cur_matches"]).write.parquet(f"{root}/cur_matches.parquet")

        def deliver(rows):
            if kind == "parquet":
                return _write_batch(spark, root, "cur_match_events", rows)
            with open(f"{root}/cur_match_events.csv", "w", encoding="utf-8") as f:
                f.write(",".join(FEED_SCHEMAS["cur_match_events"].names) + "\n")
                f.writelines(",".join(map(str, r)) + "\n" for r in rows)

        deliver(events[:4])
        assert live.live_event_ingest(spark, root).count() == 3
        assert {tuple(r) for r in live.live_match_scores(spark, root).collect()} == {(10, 1, 0), (11, 0, 0)}
        assert [tuple(r)[2:] for r in live.live_card_windows(spark, root).collect()] == [(1, 0)]
        deliver(events)
        for _ in range(2):
            assert live.live_event_ingest(spark, root).count() == 7
        assert {tuple(r) for r in live.live_match_scores(spark, root).collect()} == {(10, 1, 1), (11, 0, 0), (12, 0, 0)}
        assert sorted(tuple(r)[2:] for r in live.live_card_windows(spark, root).collect()) == [(0, 1), (2, 0)]


# ------------------------------------------------------------------- upsert
def _match(mid, status, minutes, home_score):
    return (mid, "2026-06-12", 1, 1, 1, 2, home_score, 0, None, None, 1.0, 0.5, status, "Regular",
            None, None, T0 + dt.timedelta(minutes=minutes))


def test_match_upsert_is_order_free_idempotent_and_resumable(spark):
    schema = FEED_SCHEMAS["cur_matches"]
    b1 = spark.createDataFrame([_match(1, "Live", 10, 1), _match(2, "Scheduled", 5, None)], schema)
    b2 = spark.createDataFrame([_match(1, "Completed", 100, 2)], schema)
    b3 = spark.createDataFrame([_match(1, "Live", 50, 1), _match(3, "Postponed", 1, None)], schema)
    table = MatchTable(spark, _fresh("matches-"))
    assert table.merge_all([("b2", b2), ("b1", b1)]) == ["b2", "b1"]
    # A stop after two batches, then a resume that replays them and adds the third.
    resumed = MatchTable(spark, table.path)
    assert resumed.merge_all([("b1", b1), ("b2", b2), ("b3", b3)]) == ["b3"]
    got = {r["match_id"]: (r["status"], r["home_score"]) for r in resumed.read().collect()}
    assert got == {1: ("Completed", 2), 2: ("Scheduled", None), 3: ("Postponed", None)}


def test_a_merge_rewrites_only_the_ranges_it_touches(spark):
    schema = FEED_SCHEMAS["cur_matches"]
    table = MatchTable(spark, _fresh("matches-ranges-"), range_ids=10)
    table.merge("all", spark.createDataFrame([_match(i, "Live", 1, 0) for i in range(40)], schema))
    before = set(table.read().inputFiles())
    table.merge("late", spark.createDataFrame([_match(12, "Completed", 9, 3), _match(41, "Live", 9, 0)], schema))
    after = table.read()
    assert {f.rpartition("span=")[2][0] for f in before & set(after.inputFiles())} == {"0", "2", "3"}
    assert {r["match_id"]: r["home_score"] for r in after.collect()} == {i: 3 if i == 12 else 0 for i in [*range(40), 41]}


def test_of_two_merges_at_once_none_is_lost(spark):
    schema = FEED_SCHEMAS["cur_matches"]
    table = MatchTable(spark, _fresh("matches-race-"))
    inner = spark.createDataFrame([_match(2, "Live", 5, 0)], schema)
    outer = spark.createDataFrame([_match(1, "Live", 10, 1)], schema)
    read, raced = table._read, []

    def read_then_lose(version):
        rows = read(version)
        if not raced:
            raced.append(MatchTable(spark, table.path).merge("inner", inner))
        return rows

    table._read = read_then_lose
    assert table.merge("outer", outer) and raced == [True]
    assert table.committed() == {"inner", "outer"} and {r["match_id"] for r in table.read().collect()} == {1, 2}


def test_form_in_chunks_equals_a_running_sum(spark):
    points = [3, 0, 1, 1, 3, 3, 0, 0, 3, 1, 1, 3, 0]
    rows = spark.createDataFrame([("A", i, p) for i, p in enumerate(points, 1)] + [("B", 1, 1)], "team_name string, seq long, points int")
    found = {(r.team_name, r.seq): (r.form_points, r.matches_in_window) for r in analytics.rolling_form(rows, chunk_rows=5).collect()}
    assert found == {("A", i): (sum(points[max(0, i - 5):i]), min(i, 5)) for i in range(1, 14)} | {("B", 1): (1, 1)}


def test_approximate_queries_are_within_bounds(spark):
    root = data_root("sf0.01")
    con = duck(root)
    exact = dict(con.execute("""
        SELECT m.tournament_id, count(DISTINCT g.player_id) FROM hist_goals g
        JOIN hist_matches m ON m.match_id = g.match_id JOIN hist_tournaments t ON t.tournament_id = m.tournament_id
        WHERE t.tournament_name ILIKE '%men%' AND NOT t.tournament_name ILIKE '%women%'
          AND g.own_goal IS DISTINCT FROM 1 AND g.player_id IS NOT NULL GROUP BY 1""").fetchall())
    approx = {r[0]: r[1] for r in analytics.approx_distinct_scorers(spark, root).collect()}
    assert set(approx) == set(exact)
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.05 * n
    goals = StarModel.open(spark, root).fact_goals.where("not own_goal and minute is not null")
    for r in analytics.approx_goal_minute_quantiles(spark, root).collect():
        minutes = sorted(x[0] for x in goals.where(F.col("source") == r["source"]).select("minute").collect())
        n = len(minutes)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            v = r[col]
            lo = next(i for i, x in enumerate(minutes) if x == v)
            hi = max(i for i, x in enumerate(minutes) if x == v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_outcome_model_beats_label_frequencies(spark):
    root = data_root("sf0.01")
    frame = outcome.outcome_frame(duck_free_read(spark, root, "cur_matches"),
                                  duck_free_read(spark, root, "cur_teams"))
    scored = outcome.fit_and_score(frame)
    labels = {r["match_id"]: int(r["label"]) for r in
              frame.where(F.col("match_date") >= F.lit(outcome.CUTOFF)).collect()}
    train = [int(r["label"]) for r in frame.where(F.col("match_date") < F.lit(outcome.CUTOFF)).collect()]
    freq = [train.count(k) / len(train) for k in range(3)]
    rows = scored.collect()
    assert {r["match_id"] for r in rows} == set(labels)
    loss = base = 0.0
    for r in rows:
        p = [r["p_home"], r["p_draw"], r["p_away"]]
        assert all(0 <= x <= 1 for x in p) and abs(sum(p) - 1) < 1e-6
        y = labels[r["match_id"]]
        loss -= math.log(max(p[y], 1e-15))
        base -= math.log(max(freq[y], 1e-15))
    assert loss <= base


def test_outcome_model_learns_planted_strength_and_else_keeps_frequencies(spark):
    # Made-up matches: the stronger side always wins, or the result is independent of strength.
    day = dt.date(2026, 6, 12)
    schema = "match_id long, match_date date, home_elo double, away_elo double, home_rank double, away_rank double, label double"

    def scored(label):
        rows = [(i, day + dt.timedelta(days=i % 36), 1500.0 + 37 * i % 400, 1500.0 + 91 * i % 400, 1.0, 2.0, label(i)) for i in range(720)]
        out = outcome.fit_and_score(spark.createDataFrame(rows, schema)).collect()
        return {r["match_id"]: (r["p_home"], r["p_draw"], r["p_away"]) for r in out}, {r[0]: int(r[-1]) for r in rows}

    learned, truth = scored(lambda i: 0.0 if 37 * i % 400 > 91 * i % 400 else 2.0)
    assert sum(p[truth[i]] > 0.5 for i, p in learned.items()) > 0.9 * len(learned)
    assert len(set(scored(lambda i: float(i // 36 % 3))[0].values())) == 1


def duck_free_read(spark, root, name):
    from starforge.sources.feeds import read_feed
    return read_feed(spark, root, name)


def test_measures_follow_their_laws(spark):
    root = data_root("sf0.01")
    wdl = measures.wins_draws_losses(spark, root).agg(F.sum("wins"), F.sum("losses")).first()
    assert wdl[0] == wdl[1]
    filtered = measures.measure_filter_context(spark, root)
    assert filtered.where("matches_played < 0").count() == 0
