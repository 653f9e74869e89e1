"""Bring a published star model up to date with newly delivered matches and events.

A full build reads every feed.  A refresh reads only what was delivered and
touches only what that changes:

* The stored tables keep the native id beside each surrogate key.  They are the
  registry of keys: a known match keeps its key, a new one gets the next number.
* Events, goals, cards and team statistics never change once they are in the
  model, so new ones are stored beside the old.  Matches do change; the current
  edition's are stored again, the historical ones are not.
* An event that arrives before its match waits until the match is there.

Each state of the model is a list of stored parts per table.  One small file
names all parts and is created last, so readers move from one whole model to the
next, and a refresh that stops part-way has changed nothing.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.config import CURRENT, HISTORICAL, ModelConfig
from starforge.operators.conform import first_wins, latest_version
from starforge.operators.keys import pin, rank_key
from starforge.plans.model import StarModel
from starforge.plans.ops import MODEL_TABLES, run_checks
from starforge.sources import storage
from starforge.sources.feeds import RawFeeds
from starforge.streaming.events import EVENT_COLUMNS, EVENT_DAY
from starforge.streaming.upsert import MATCH_COLUMNS

# Stored tables that grow with deliveries, with their surrogate key.
GROWING = {"event_log": "event_key", "goal_log": "goal_key", "booking_log": "booking_key",
           "fact_match_team_stats_current": "stat_key", "dim_referee_current": "referee_key"}
# Stored tables that a delivery of matches and events leaves as they are.
FIXED = ("dim_confederation", "dim_tournament", "dim_team", "team_id_crosswalk", "dim_venue", "dim_stage",
         "dim_team_current_attributes", "dim_venue_current_attributes", "dim_player_current", "fact_awards")
# What a refresh reports on, and the stored table behind it.
REPORTED = {"fact_matches": "match_log", "fact_matches_current_detail": "details",
            "fact_match_team_stats_current": "fact_match_team_stats_current",
            "fact_match_events_current": "event_log", "fact_goals": "goal_log", "fact_bookings": "booking_log"}
MATCH_VALUES = ("tournament_id", "match_date", "stage_key", "venue_key", "home_team_key", "away_team_key",
                "home_score", "away_score", "extra_time", "penalty_shootout")
DETAIL_VALUES = ("home_xg", "away_xg", "home_penalty_score", "away_penalty_score", "status", "result_type",
                 "referee_id", "player_of_the_match_id")


class LiveModel:
    """A star model in ``folder`` that grows by deliveries.

    ``feeds`` are the raw feeds of the first build.  Later deliveries bring rows
    of cur_matches and cur_match_events; the other feeds stay as they are.
    """

    def __init__(self, spark: SparkSession, feeds: RawFeeds, folder: str, config: ModelConfig | None = None):
        self.spark = spark
        self.feeds = feeds
        self.folder = folder
        self.config = config or ModelConfig()

    # ------------------------------------------------------------------ state
    def _newest(self) -> tuple[int, dict | None]:
        names = storage.list_names(self.spark, f"{self.folder}/states")
        if not names:
            return -1, None
        return int(names[-1]), json.loads(storage.read_text(self.spark, f"{self.folder}/states/{names[-1]}"))

    def _commit(self, after: int, state: dict) -> None:
        if not storage.write_text(self.spark, f"{self.folder}/states/{after + 1:09d}", json.dumps(state)):
            raise RuntimeError("another refresh was published meanwhile; run this one again")

    def _store(self, df: DataFrame) -> tuple[str, int]:
        """Write a part; returns its folder and number of rows."""
        path, seen = f"{self.folder}/parts/{uuid.uuid4().hex}", Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return path, int(seen.get["rows"])

    def _store_all(self, frames: dict[str, DataFrame]) -> dict[str, tuple[str, int]]:
        with ThreadPoolExecutor(max_workers=8) as pool:
            return dict(zip(frames, pool.map(self._store, frames.values())))

    def _read(self, state: dict, table: str) -> DataFrame:
        """A stored table: all of its parts, or the slice of a part that still counts."""
        parts = [self.spark.read.parquet(path).where(rows) if rows else self.spark.read.parquet(path)
                 for path, rows in state["parts"][table]]
        return reduce(DataFrame.unionByName, parts)

    def _model(self, state: dict) -> StarModel:
        tables = {name: self._read(state, name) for name in ("match_log", "latest_cur_matches", "events_once", *GROWING, *FIXED)}
        return StarModel.from_published(self.spark, self.feeds.root, tables, self.config, self.feeds)

    def open(self) -> StarModel:
        """The newest published model; every report can read it."""
        return self._model(self._newest()[1])

    # ------------------------------------------------------------------ build
    def build(self) -> None:
        """Build the model from the feeds in full, check it and publish it."""
        number, _ = self._newest()
        model = StarModel(self.spark, self.feeds.root, self.config, self.feeds)
        model.build_all()
        run_checks(self.spark, {name: getattr(model, name) for name, _ in MODEL_TABLES})
        events = model.events_once
        known = model.match_log.where(F.col("source") == CURRENT).select(F.col("source_match_id").cast("long").alias("match_id"))
        frames = {name: getattr(model, name) for name in ("match_log", *GROWING, *FIXED)}
        frames |= {"latest_cur_matches": model.latest_cur_matches.select(*MATCH_COLUMNS),
                   "events_once": self._by_day(events).sortWithinPartitions("event_day"),
                   "waiting_events": events.join(known, "match_id", "left_anti").select(*EVENT_COLUMNS)}
        stored = self._store_all(frames)
        rows = {name: n for name, (_, n) in stored.items()}
        rows["details"] = model.match_log.where(F.col("source") == CURRENT).count()
        self._commit(number, {"parts": {name: [[path, ""]] for name, (path, _) in stored.items()}, "rows": rows})

    # ---------------------------------------------------------------- refresh
    def refresh(self, matches: DataFrame, events: DataFrame) -> DataFrame:
        """Add a delivery of ``matches`` and ``events`` to the model and publish the result.

        Returns a row per changing fact: table_name, rows_before, inserted_rows,
        updated_rows and rows_after.  Of a match the latest version counts, of an
        event the first delivered copy, so a delivery that comes again changes nothing.
        """
        number, state = self._newest()
        if state is None:
            raise RuntimeError("build the model before refreshing it")
        model, rows, parts = self._model(state), dict(state["rows"]), dict(state["parts"])
        changed, fresh = self._changed_matches(state, matches), self._new_events(state, events)
        if changed.isEmpty() and fresh.isEmpty():
            return self._report(rows, {}, {})

        old = model.match_log.where(F.col("source") == CURRENT)
        resolved = pin(model.current_matches(changed))
        keys = old.select("source_match_id", "match_key")
        added, n_added = self._numbered(resolved.join(keys, "source_match_id", "left_anti"), ["source_match_id"], "match_key", rows["match_log"])
        again = resolved.join(keys, "source_match_id")
        new_keys = pin(added.select("source_match_id", "match_key"))
        now = old.join(resolved.select("source_match_id"), "source_match_id", "left_anti").unionByName(again).unionByName(added)
        updated = self._updated(old, again)

        # Every event of a match that is new to the model has been waiting for it.
        waiting = self._read(state, "waiting_events")
        arrived = waiting.join(new_keys.select(F.col("source_match_id").cast("long").alias("match_id")), "match_id", "left_semi")
        all_keys = keys.unionByName(new_keys)
        event_rows = model.current_events(fresh.unionByName(arrived.select(*EVENT_COLUMNS)), all_keys, fresh.count())
        new_events, n_events = self._numbered(event_rows, ["event_id"], "event_key", rows["event_log"])
        new_events = pin(new_events)
        referees = model.referee_rows(changed).join(model.dim_referee_current, "raw_referee_id", "left_anti")
        grown = {"event_log": new_events}
        for table, found, order in (("goal_log", model.current_goals(new_events, n_events), ["native_id"]),
                                    ("booking_log", model.current_bookings(new_events, n_events), ["native_id"]),
                                    ("fact_match_team_stats_current", model.current_team_stats(new_keys), ["match_key", "team_key"]),
                                    ("dim_referee_current", referees, ["raw_referee_id"])):
            grown[table], _ = self._numbered(found, order, GROWING[table], rows[table])
        known = all_keys.select(F.col("source_match_id").cast("long").alias("match_id"))
        seen = self._read(state, "latest_cur_matches")
        stored = self._store_all(grown | {
            "match_log": now,
            "latest_cur_matches": seen.join(changed.select("match_id"), "match_id", "left_anti").unionByName(changed).select(*MATCH_COLUMNS),
            "events_once": self._by_day(fresh),
            "waiting_events": waiting.unionByName(fresh).join(known, "match_id", "left_anti").select(*EVENT_COLUMNS)})

        inserted = {table: stored[table][1] for table in grown} | {"match_log": n_added, "details": n_added}
        historical = [[path, f"source = '{HISTORICAL}'"] for path, _ in parts["match_log"][:1]]
        parts["match_log"] = [*historical, [stored["match_log"][0], ""]]
        for table in ("latest_cur_matches", "waiting_events"):
            parts[table] = [[stored[table][0], ""]]
        for table in (*grown, "events_once"):
            if stored[table][1]:
                parts[table] = [*parts[table], [stored[table][0], ""]]
        after = {table: n + inserted.get(table, 0) for table, n in rows.items()}
        self._commit(number, {"parts": parts, "rows": after})
        return self._report(rows, inserted, updated)

    def _changed_matches(self, state: dict, matches: DataFrame) -> DataFrame:
        """The delivered matches that are new or later than what the model holds."""
        seen = self._read(state, "latest_cur_matches").select("match_id", F.col("updated_at").alias("_seen"))
        return pin(latest_version(matches, ["match_id"], "updated_at").join(seen, "match_id", "left")
                   .where("_seen IS NULL OR updated_at > _seen").drop("_seen"))

    def _new_events(self, state: dict, events: DataFrame) -> DataFrame:
        """The first copy of each delivered event that was never delivered before.

        Copies of an event share its time, so only ids of the delivery's own days are looked up.
        """
        once = first_wins(events.select(*EVENT_COLUMNS), ["event_id"], ["received_at", *(c for c in EVENT_COLUMNS if c not in ("event_id", "received_at"))])
        first, last = events.agg(F.min(F.expr(EVENT_DAY)), F.max(F.expr(EVENT_DAY))).first()
        known = self._read(state, "events_once").where(F.col("event_day").between(first, last)).select("event_id")
        return pin(once.join(known, "event_id", "left_anti").select(*EVENT_COLUMNS))

    def _by_day(self, events: DataFrame) -> DataFrame:
        return events.select(*EVENT_COLUMNS, F.expr(EVENT_DAY).alias("event_day"))

    def _numbered(self, df: DataFrame, order: list[str], key: str, taken: int) -> tuple[DataFrame, int]:
        """``df`` with keys that go on after the ``taken`` ones, and its number of rows."""
        keyed, n = rank_key(df, order, key)
        return keyed.withColumn(key, F.col(key) + taken), n

    def _updated(self, old: DataFrame, again: DataFrame) -> dict[str, int]:
        """How many known matches and match details hold another value than before."""
        def differ(names):
            return F.count_if(~F.struct(*[F.col(f"o.{c}") for c in names]).eqNullSafe(F.struct(*[F.col(f"a.{c}") for c in names])))

        found = old.alias("o").join(again.alias("a"), "match_key").agg(differ(MATCH_VALUES), differ(DETAIL_VALUES)).first()
        return {"match_log": found[0], "details": found[1]}

    def _report(self, before: dict[str, int], inserted: dict[str, int], updated: dict[str, int]) -> DataFrame:
        return self.spark.createDataFrame(
            [(name, before[t], inserted.get(t, 0), updated.get(t, 0), before[t] + inserted.get(t, 0)) for name, t in REPORTED.items()],
            "table_name string, rows_before bigint, inserted_rows bigint, updated_rows bigint, rows_after bigint")
