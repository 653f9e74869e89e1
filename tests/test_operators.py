"""Edge cases of the scalar expressions and operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions.exprs import (collapse_flags, flag_to_bool, full_name,
                                       parse_stoppage_minute, presence_flag, score_text)
from starforge.operators.checks import check_counts, constraint_report
from starforge.operators.conform import (first_wins, latest_version, new_members, one_per_key, resolve_alias,
                                         scope_filter)
from starforge.operators.keys import positions_within, rank_key


def _values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_stoppage_minutes(spark):
    df = spark.createDataFrame([("12",), ("90+3",), ("45+",), ("90+3+1",), (None,), ("",), ("HT",),
                                ("+3",), ("90+x",)], "m string")
    got = _values(df.select(parse_stoppage_minute("m").alias("v")), "v")
    assert got == [12, 93, 45, 93, None, None, None, None, None]


def test_names_flags_and_presence(spark):
    df = spark.createDataFrame([("A", "B", 1, "P"), (None, "B", 0, ""), ("A", None, None, None)],
                               "g string, f string, flag int, p string")
    out = df.select(full_name("g", "f").alias("n"), flag_to_bool("flag").alias("b"),
                    presence_flag("p").alias("present")).collect()
    assert [tuple(r) for r in out] == [("A B", True, True), (None, False, False), (None, None, False)]


def test_card_rules_first_match_wins(spark):
    rows = [(1, 0, 0, 0), (0, 1, 0, 0), (0, 1, 0, 1), (0, 0, 1, 1), (0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "y int, second int, red int, off int")
    rules = [(F.col("off") == 1, "Red"), (F.col("red") == 1, "Red"),
             (F.col("second") == 1, "Second Yellow"), (F.col("y") == 1, "Yellow")]
    assert _values(df.select(collapse_flags(rules).alias("c")), "c") == [
        "Yellow", "Second Yellow", "Red", "Red", None]


def test_scope_excludes_women(spark):
    df = spark.createDataFrame([("Men's Cup",), ("Women's Cup",), ("Tournament",), ("2026 Cup",), (None,)],
                               "n string")
    kept = _values(df.where(scope_filter("n", "%men%", "%women%")), "n")
    assert kept == ["Men's Cup", "Tournament"]


def test_alias_is_one_hop_and_exact(spark):
    df = spark.createDataFrame([("A",), ("B",), ("a",), (None,)], "n string")
    got = _values(df.select(resolve_alias("n", [("A", "B"), ("B", "C")]).alias("c")), "c")
    assert got == ["B", "C", "a", None]


def test_new_members_drops_null_candidates(spark):
    cand = spark.createDataFrame([("A",), ("Z",), (None,)], "team_name string")
    dim = spark.createDataFrame([("A",)], "team_name string")
    assert _values(new_members(cand, dim, "team_name"), "team_name") == ["Z"]


def test_first_wins_source_order_and_null_keys(spark):
    df = spark.createDataFrame([
        ("S", "C", "Y", 0), ("S", "C", "X", 1),      # earlier source wins
        ("T", "C", "Y", 0), ("T", "C", "X", 0),      # same source: smallest country
        ("S", None, "X", 0), ("S", None, "X", 1),    # NULL city never conflicts
    ], "stadium string, city string, country string, src int")
    got = sorted(tuple(r) for r in first_wins(df, ["stadium", "city"], ["src", "country"]).collect()
                 if r["city"] is not None)
    assert got == [("S", "C", "Y", 0), ("T", "C", "X", 0)]
    assert first_wins(df, ["stadium", "city"], ["src", "country"]).where("city is null").count() == 2


def test_latest_version_keeps_newest(spark):
    t = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([(1, "Live", t), (1, "Completed", t + dt.timedelta(hours=2)),
                                (2, "Scheduled", t)], "id long, status string, ts timestamp")
    got = sorted(tuple(r)[:2] for r in latest_version(df, ["id"], "ts").collect())
    assert got == [(1, "Completed"), (2, "Scheduled")]


def test_rank_key_equals_row_number_with_duplicates(spark):
    rows = [(i % 7, f"k{i % 13:03d}") for i in range(500)] + [(None, "z")] * 3
    df = spark.createDataFrame(rows, "a int, b string")
    keyed, n = rank_key(df, [F.col("a").asc_nulls_last(), F.col("b")], "key", partitions=6)
    got = [(r["key"], r["a"], r["b"]) for r in keyed.orderBy("key").collect()]
    assert n == len(rows)
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [(a, b) for _, a, b in got] == expected


def test_positions_within_spreads_hot_group(spark):
    # One group holds most rows, so it spans several range partitions.
    rows = [("hot", i) for i in range(400)] + [(f"g{i % 5}", i) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = positions_within(df, ["g"], [F.col("v")], "seq", partitions=8)
    for g in {"hot", "g0", "g3"}:
        vals = [(r["v"], r["seq"]) for r in out.where(F.col("g") == g).orderBy("v").collect()]
        assert [s for _, s in vals] == list(range(1, len(vals) + 1))


def test_constraint_report_counts_violations(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, name string")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "id long, k long")
    report = constraint_report({"parent": parent, "child": child},
                               unique=[("parent", ["k"])], not_null=[("parent", "k"), ("child", "id")],
                               foreign=[("child", "k", "parent", "k")])
    got = {(r["table_name"], r["check_type"], r["column_name"]): r["violations"] for r in report.collect()}
    assert got == {("parent", "unique", "k"): 2, ("parent", "not_null", "k"): 1,
                   ("child", "not_null", "id"): 0, ("child", "foreign_key", "k"): 1}


@pytest.mark.parametrize("parents, children, copies, orphans", [
    (range(1, 101), [0, 1, 100, 101, 101, None], 0, 3),
    ([-70, -1, 5, 200], [-70, 0, 5, 5, 201], 0, 2),
    ([-1, 0, 1, 1, 1, 2, 2], [-2, 1, 3], 5, 2),
    ([], [7, 7], 0, 2),
])
@pytest.mark.parametrize("child_type", ["long", "string"])
def test_constraint_report_is_exact_with_and_without_gaps(spark, parents, children, copies, orphans, child_type):
    parent = spark.createDataFrame([(k,) for k in parents], "k int")
    child = spark.createDataFrame([(k,) for k in children], "k long").select(F.col("k").cast(child_type))
    report = constraint_report({"parent": parent, "child": child}, unique=[("parent", ["k"])], not_null=[("child", "k")],
                               foreign=[("child", "k", "parent", "k")])
    got = {r["check_type"]: r["violations"] for r in report.collect()}
    assert got == {"unique": copies, "not_null": children.count(None), "foreign_key": orphans}


def test_sound_number_keys_are_not_compared_one_by_one(spark):
    parent = spark.range(1, 1001).withColumnRenamed("id", "k")
    child = spark.range(5000).select(F.col("id"), (F.col("id") % 1000 + 1).alias("k"))
    report = constraint_report({"parent": parent, "child": child}, unique=[("parent", ["k"]), ("child", ["id"])],
                               not_null=[("parent", "k")], foreign=[("child", "k", "parent", "k")])
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan and "as string) AS k" not in plan
    assert report.count() == 4 and report.where("violations > 0").isEmpty()


def test_score_text(spark):
    df = spark.createDataFrame([(2, 1), (None, 1)], "h int, a int")
    assert _values(df.select(score_text("h", "a").alias("s")), "s") == ["2 - 1", None]


def test_check_counts_reports_missing_groups(spark):
    actual = spark.createDataFrame([("Goal", 3), ("Assist", 2)], "event_type string, actual long")
    expected = spark.createDataFrame([("Goal", 3), ("Red Card", 1)], "event_type string, expected long")
    got = {r["event_type"]: (r["actual"], r["expected"], r["matches"])
           for r in check_counts(actual, expected, ["event_type"]).collect()}
    assert got == {"Goal": (3, 3, True), "Assist": (2, 0, False), "Red Card": (0, 1, False)}


@pytest.mark.parametrize("merge", [lambda df: first_wins(df, ["id"], ["ts"]), lambda df: latest_version(df, ["id"], "ts"),
                                   lambda df: one_per_key(df, ["id"])])
def test_merges_sort_rows_only_after_dealing_them_out(spark, merge):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "id long, ts long, name string")
    merged = merge(df)
    above, _, below = merged._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    assert "Aggregate" in above
    assert "Aggregate" not in below and "Sort" not in below
    assert merged.count() == 2
