"""Structured Streaming jobs over the live event feed.

The feed grows as the provider delivers events (in ``received_at`` order), by
new files or by rewriting old ones.  Both are staged in a folder of Parquet
files that the stream reads.  Every job keeps a checkpoint folder, so a
stopped job restarts where it left off, and writes through ``foreachBatch``
into folders named by batch id: replaying a batch after a failure overwrites
its own folder instead of adding rows twice.

* ``ingest_events``: one row per event id, the earliest delivered copy.
* ``running_scores``: goals per side of each match, kept up to date.
* ``card_windows``: yellow and red cards per fifteen-minute event-time window,
  with a watermark wide enough to keep events delivered days late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.conform import first_wins, latest_version
from starforge.sources import storage
from starforge.sources.feeds import FEED_SCHEMAS, read_feed, staged_feed

EVENT_SCHEMA = FEED_SCHEMAS["cur_match_events"]
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA]
BATCH_COL = "batch_id"


def event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The event feed folder as a stream, oldest files first."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_batches(spark: SparkSession, table: str, schema: str, below: int | None = None) -> DataFrame | None:
    """Rows of the batch folders of ``table`` with their batch id, optionally only batches before ``below``."""
    batches = [int(n.split("=", 1)[1]) for n in storage.list_names(spark, table) if n.startswith(f"{BATCH_COL}=")]
    paths = [f"{table}/{BATCH_COL}={b}" for b in sorted(batches) if below is None or b < below]
    if not paths:
        return None
    return spark.read.schema(f"{schema}, {BATCH_COL} bigint").option("basePath", table).parquet(*paths)


# ----------------------------------------------------------------- ingest
# The UTC day of an event, whatever the session's time zone.
EVENT_DAY = "coalesce(cast(floor(unix_seconds(event_ts) / 86400) AS int), -1)"
STORED_EVENTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA) + ", event_day int"


def store_new_events(batch: DataFrame, table: str, batch_id: int) -> None:
    """Write the events of a batch that no earlier batch delivered, in folders by event day.

    Copies of an event share its time, so ids are looked up only among stored
    events of the batch's own days, not in the whole history.  Within a batch
    the earliest delivered copy wins.
    """
    spark = batch.sparkSession
    fresh = first_wins(batch.select(*EVENT_COLUMNS), ["event_id"],
                       ["received_at", "match_id", "team_id", "player_id", "minute",
                        "event_type", "event_ts"]).withColumn("event_day", F.expr(EVENT_DAY))
    seen = stored_batches(spark, table, STORED_EVENTS, below=batch_id)
    if seen is not None:
        # As many days as a batch's events span: a few, once the first backlog is in.
        days = [r[0] for r in batch.select(F.expr(EVENT_DAY)).distinct().collect()]
        fresh = fresh.join(seen.where(F.col("event_day").isin(days)).select("event_id"), "event_id", "left_anti")
    fresh.write.mode("overwrite").partitionBy("event_day").parquet(f"{table}/{BATCH_COL}={batch_id}")


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Append each new event id once to ``table``; run until the feed is drained."""
    q = (event_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(lambda batch, batch_id: store_new_events(batch, table, batch_id))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def event_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested event table."""
    df = stored_batches(spark, table, STORED_EVENTS)
    if df is None:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return df.select(*EVENT_COLUMNS)


def job_folders(spark: SparkSession, job: str, root: str) -> tuple[str, str]:
    base = storage.workspace(spark, "live", job, storage.fingerprint(storage.abs_root(root)))
    return f"{base}/table", f"{base}/checkpoint"


def live_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the event feed of ``root`` into a persistent table, each event once."""
    table, checkpoint = job_folders(spark, "staged-events", root)
    source = staged_feed(spark, root, "cur_match_events")
    ingest_events(spark, source, table, checkpoint)
    return event_table(spark, table)


# ----------------------------------------------------------------- scores
SCORE_SCHEMA = "match_id bigint, home_goals bigint, away_goals bigint"
GOAL_COUNTS = "match_id bigint, team_id bigint, goals bigint"


def running_scores(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Count streamed goal events per match and team into ``table``, each event once.

    A batch only adds its own counts, so its cost does not grow with the
    matches played before; ``score_table`` adds them up.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_new_events(batch.where(F.col("event_type") == "Goal"), f"{table}/goals", batch_id)
        new = spark.read.schema(STORED_EVENTS).parquet(f"{table}/goals/{BATCH_COL}={batch_id}")
        (new.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("goals"))
         .write.mode("overwrite").parquet(f"{table}/counts/{BATCH_COL}={batch_id}"))

    q = (event_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def score_table(spark: SparkSession, table: str, matches: DataFrame) -> DataFrame:
    """Goals per side of every match with a goal event.

    ``matches`` has one row per match_id with home_team_id and away_team_id.
    Goals of any other team count for neither side.
    """
    counts = stored_batches(spark, f"{table}/counts", GOAL_COUNTS)
    if counts is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    side = lambda team: F.sum(F.when(F.col("team_id") == F.col(team), F.col("goals")).otherwise(0))
    return (counts.groupBy("match_id", "team_id").agg(F.sum("goals").alias("goals"))
            .join(matches.select("match_id", "home_team_id", "away_team_id"), "match_id", "left")
            .groupBy("match_id").agg(side("home_team_id").alias("home_goals"), side("away_team_id").alias("away_goals")))


def live_match_scores(spark: SparkSession, root: str) -> DataFrame:
    """Running goals per side for every current match with a goal event."""
    table, checkpoint = job_folders(spark, "staged-goal-counts", root)
    matches = latest_version(read_feed(spark, root, "cur_matches"), ["match_id"], "updated_at")
    source = staged_feed(spark, root, "cur_match_events")
    running_scores(spark, source, table, checkpoint)
    return score_table(spark, table, matches)


# ----------------------------------------------------------------- cards
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, yellow bigint, red bigint"


def card_windows(spark: SparkSession, source: str, table: str, checkpoint: str,
                 lateness: str = "4 days", files_per_batch: int | None = None) -> None:
    """Yellow and red cards per fifteen-minute event-time window, updated in ``table``.

    The watermark trails the latest event time by ``lateness``; it must exceed
    the feed's worst delivery delay so that late cards still count.  Each batch
    appends the windows it changed.
    """
    cards = (event_stream(spark, source, files_per_batch)
             .where(F.col("event_type").isin("Yellow Card", "Red Card"))
             .withWatermark("event_ts", lateness)
             .dropDuplicatesWithinWatermark(["event_id"]))
    counts = (cards.groupBy(F.window("event_ts", "15 minutes"))
              .agg(F.count_if(F.col("event_type") == "Yellow Card").cast("long").alias("yellow"),
                   F.count_if(F.col("event_type") == "Red Card").cast("long").alias("red"))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "yellow", "red"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")

    q = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def window_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest counts of every window."""
    rows = stored_batches(spark, table, WINDOW_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return (rows.groupBy("window_start", "window_end")
            .agg(*[F.max_by(c, BATCH_COL).alias(c) for c in ("yellow", "red")]))


def live_card_windows(spark: SparkSession, root: str) -> DataFrame:
    """Cards per fifteen-minute window of event time from the streamed feed."""
    table, checkpoint = job_folders(spark, "staged-card-counts", root)
    source = staged_feed(spark, root, "cur_match_events")
    card_windows(spark, source, table, checkpoint)
    return window_table(spark, table)


# Reference SQL (DuckDB, raw feeds as views) of the final tables of the three jobs.
_FIRST_COPY = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id
    ORDER BY received_at, match_id NULLS LAST, team_id NULLS LAST, player_id NULLS LAST, minute NULLS LAST,
    event_type NULLS LAST, event_ts NULLS LAST) AS rn FROM cur_match_events) r WHERE rn = 1)"""

INGESTED_EVENTS_SQL = f"""
SELECT event_id, match_id, team_id, player_id, minute, event_type, event_ts, received_at FROM {_FIRST_COPY} e
"""

RUNNING_SCORES_SQL = f"""
SELECT e.match_id, count(*) FILTER (WHERE e.team_id = m.home_team_id) AS home_goals,
       count(*) FILTER (WHERE e.team_id = m.away_team_id) AS away_goals
FROM (SELECT * FROM {_FIRST_COPY} f WHERE event_type = 'Goal') e
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn
           FROM cur_matches) x WHERE rn = 1) m ON m.match_id = e.match_id
GROUP BY e.match_id
"""

CARD_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_ts) / 900) * 900) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 900) * 900 + 900) AS window_end,
       count(*) FILTER (WHERE event_type = 'Yellow Card') AS yellow,
       count(*) FILTER (WHERE event_type = 'Red Card') AS red
FROM {_FIRST_COPY} e WHERE event_type IN ('Yellow Card', 'Red Card')
GROUP BY 1, 2
"""
