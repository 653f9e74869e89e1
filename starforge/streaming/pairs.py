"""Streaming jobs that relate events of one match: reviewed goals, and silences of the feed.

Both read the live event feed as a stream and write into batch folders that a
repeated batch overwrites.  What they remember is in the checkpoint or in earlier
batch folders, so a stop and restart at any point neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.conform import dealt
from starforge.sources.feeds import staged_feed
from starforge.streaming.events import BATCH_COL, event_stream, job_folders, run_to_end, stored_batches


def _run_batches(rows: DataFrame, store: Callable[[DataFrame, str, int], None], table: str, checkpoint: str) -> None:
    """Run ``rows`` until the feed is drained; ``store`` writes each batch to ``table``."""
    run_to_end(rows.writeStream.foreachBatch(lambda batch, batch_id: store(batch, table, batch_id))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _store_batch(batch: DataFrame, table: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")


# --------------------------------------------------------------- reviewed goals
REVIEWED_GOALS = ("goal_event_id bigint, review_event_id bigint, match_id bigint, team_id bigint, "
                  "goal_ts timestamp, review_ts timestamp")


def review_pairs(spark: SparkSession, source: str, table: str, checkpoint: str, lateness: str = "4 days",
                 files_per_batch: int | None = None) -> None:
    """Add to ``table`` each goal with each video review of its match within five minutes after it.

    Goals and reviews are two streams with a watermark each, joined on the match
    and on the interval between them, so either may arrive first.  An event is
    forgotten once the watermarks rule out a partner; ``lateness`` must exceed
    the feed's worst delay.  Of an event's copies the first to arrive counts.
    """
    def once(event_type: str) -> DataFrame:
        return (event_stream(spark, source, files_per_batch).where(F.col("event_type") == event_type)
                .withWatermark("event_ts", lateness).dropDuplicatesWithinWatermark(["event_id"]))

    goals = once("Goal").select(F.col("event_id").alias("goal_event_id"), "match_id", "team_id", F.col("event_ts").alias("goal_ts"))
    reviews = once("VAR Review").select(F.col("event_id").alias("review_event_id"), F.col("match_id").alias("reviewed"),
                                        F.col("event_ts").alias("review_ts"))
    pairs = goals.join(reviews, F.expr("match_id = reviewed AND review_ts >= goal_ts AND review_ts <= goal_ts + INTERVAL 5 MINUTES"))
    _run_batches(pairs.select("goal_event_id", "review_event_id", "match_id", "team_id", "goal_ts", "review_ts"), _store_batch, table, checkpoint)


def review_table(spark: SparkSession, table: str) -> DataFrame:
    """All pairs found so far."""
    rows = stored_batches(spark, table, REVIEWED_GOALS)
    return spark.createDataFrame([], REVIEWED_GOALS) if rows is None else rows.drop(BATCH_COL)


def reviewed_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals of the streamed event feed that were followed by a video review within five minutes."""
    table, checkpoint = job_folders(spark, "reviewed-goals", root)
    review_pairs(spark, staged_feed(spark, root, "cur_match_events"), table, checkpoint)
    return review_table(spark, table)


# --------------------------------------------------------------- silent matches
SILENCE_MICROS = 30 * 60 * 1_000_000
SILENCES = "match_id bigint, runs array<bigint>, silences array<bigint>"


def merge_runs(runs: list[int], times: Iterable[int], longest: int = SILENCE_MICROS) -> list[int]:
    """``runs`` after the events at ``times``: starts and ends of stretches without a pause over ``longest``, in order.

    A late event can only extend a run, join two runs or start a new one, so the
    events inside a run need not be remembered.
    """
    spans = sorted([*zip(runs[::2], runs[1::2]), *((t, t) for t in times)])
    merged: list[int] = []
    for start, end in spans:
        if merged and start - merged[-1] <= longest:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def store_silences(times: DataFrame, table: str, batch_id: int) -> None:
    """Write the runs and pauses of each match whose runs the events at ``times`` (match_id, at) change.

    The runs known so far are the newest ones that earlier batches stored.
    Times are gathered and matched to them for all matches at once; only the
    merge of one match's few runs and times is left to a function per row.
    """
    merged = F.udf(lambda runs, new: merge_runs([int(t) for t in runs], [int(t) for t in new]), "array<bigint>", useArrow=True)
    # Otherwise the optimizer copies the function into the filter below, and each match is merged twice.
    merged = merged.asNondeterministic()
    new = dealt(times, times.count(), "match_id").groupBy("match_id").agg(F.collect_set("at").alias("new"))
    seen = stored_batches(times.sparkSession, table, SILENCES, below=batch_id)
    if seen is None:
        known = new.withColumn("before", F.array().cast("array<bigint>"))
    else:
        newest = seen.groupBy("match_id").agg(F.max_by("runs", BATCH_COL).alias("before"))
        known = new.join(newest, "match_id", "left").withColumn("before", F.coalesce("before", F.array().cast("array<bigint>")))
    runs = known.select("match_id", "before", merged("before", "new").alias("runs")).where("runs != before")
    _store_batch(runs.select("match_id", "runs", F.expr("slice(runs, 2, size(runs) - 2)").alias("silences")), table, batch_id)


def track_silences(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep in ``table`` the pauses of over 30 minutes between a match's events.

    What is remembered of a match is where its runs of events start and end: two
    times, and two more per pause.
    """
    times = event_stream(spark, source, files_per_batch).where("match_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "match_id", F.unix_micros("event_ts").alias("at"))
    _run_batches(times, store_silences, table, checkpoint)


def silence_table(spark: SparkSession, table: str) -> DataFrame:
    """The pauses as the newest batch of each match has them: match_id, silent_from, silent_until, silent_minutes."""
    rows = stored_batches(spark, table, SILENCES)
    if rows is None:
        rows = spark.createDataFrame([], f"{SILENCES}, {BATCH_COL} bigint")
    newest = rows.groupBy("match_id").agg(F.max_by("silences", BATCH_COL).alias("s"))
    pause = F.expr("transform(sequence(0, size(s) - 2, 2), i -> struct(s[i] AS a, s[i + 1] AS b))")
    return newest.where("size(s) > 0").select("match_id", F.inline(pause)).select(
        "match_id", F.timestamp_micros("a").alias("silent_from"), F.timestamp_micros("b").alias("silent_until"),
        F.expr("(b - a) DIV 60000000").alias("silent_minutes"))


def silent_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pauses of over 30 minutes in the streamed event feed of each match."""
    table, checkpoint = job_folders(spark, "match-silences", root)
    track_silences(spark, staged_feed(spark, root, "cur_match_events"), table, checkpoint)
    return silence_table(spark, table)


# Reference SQL (DuckDB, raw feeds as views) of both final tables.
REVIEWED_GOALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, match_id, team_id, event_type, event_ts FROM cur_match_events)
SELECT g.event_id AS goal_event_id, r.event_id AS review_event_id, g.match_id, g.team_id, g.event_ts AS goal_ts, r.event_ts AS review_ts
FROM e g JOIN e r ON r.match_id = g.match_id AND r.event_ts BETWEEN g.event_ts AND g.event_ts + INTERVAL 5 MINUTE
WHERE g.event_type = 'Goal' AND r.event_type = 'VAR Review'
"""

SILENT_MATCHES_SQL = """
SELECT match_id, silent_from, silent_until, CAST(floor((epoch_us(silent_until) - epoch_us(silent_from)) / 60000000) AS BIGINT) AS silent_minutes
FROM (SELECT match_id, event_ts AS silent_from, lead(event_ts) OVER (PARTITION BY match_id ORDER BY event_ts) AS silent_until
      FROM cur_match_events) n WHERE silent_until - silent_from > INTERVAL 30 MINUTE
"""
