"""The conformed star model, built lazily from the raw feeds.

``StarModel`` exposes every modelled table as a DataFrame.  Small dimensions
are plain plans; tables that need a surrogate key are keyed over a reliable
checkpoint, written once as Parquet in the shared workspace and reused by
every query of the session, so a report never rebuilds the facts it reads and
scans only the columns it needs.

Build order follows the table dependencies:

    team_name_overrides, dim_confederation, dim_tournament, dim_team,
    team_id_crosswalk, dim_venue, dim_stage -> fact_matches (+ current detail)
    -> dim_player_current -> fact_match_events_current -> fact_goals,
    fact_bookings, fact_match_team_stats_current, fact_awards
"""

from __future__ import annotations

import functools
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.config import CURRENT, HISTORICAL, MANUAL, ModelConfig
from starforge.functions.exprs import (cast_date, collapse_flags, flag_to_bool, full_name,
                                       parse_stoppage_minute, presence_flag)
from starforge.operators.conform import (broadcast_if_small, dealt_if_large, first_wins, latest_version, lookup_spread,
                                         new_members, one_per_key, resolve_alias, scope_filter)
from starforge.operators.keys import rank_key, small_rank_key
from starforge.sources import storage
from starforge.sources.feeds import RawFeeds, feed_state

DEC = T.DecimalType(18, 6)

# Source order of the conformed facts: historical rows sort (and win) first.
SOURCE_RANK = {HISTORICAL: 0, CURRENT: 1, MANUAL: 2}


def source_rank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == HISTORICAL, 0).when(c == CURRENT, 1).otherwise(2)


# Card type of a historical booking: the first flag rule that holds wins, so
# a second yellow that also sent the player off is a red card.
CARD_RULES = (
    ("sending_off", "Red"),
    ("red_card", "Red"),
    ("second_yellow_card", "Second Yellow"),
    ("yellow_card", "Yellow"),
)

# Tables whose size is fixed by their source feeds (teams, stages, editions,
# venues of the current edition, awards); each is cached once per session.
SMALL_TABLES = frozenset({
    "team_name_overrides", "dim_confederation", "dim_tournament", "dim_team", "team_id_crosswalk",
    "dim_stage", "dim_team_current_attributes", "dim_venue_current_attributes", "manual_awards",
    "fact_awards",
})

# Event types of the live feed that the facts select.
GOAL_EVENTS = ("Goal", "Penalty Shootout Goal")
SHOOTOUT_GOAL = "Penalty Shootout Goal"
CARD_EVENTS = ("Yellow Card", "Red Card")
# Of the copies of an event the first in this order counts.
EVENT_ORDER = ("received_at", "match_id", "team_id", "player_id", "minute", "event_type")


class StarModel:
    """Every modelled table of one raw-feed folder, built on first use."""

    _registry: dict[tuple, tuple[str, "StarModel"]] = {}
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, root: str, config: ModelConfig | None = None, feeds: RawFeeds | None = None):
        self.spark = spark
        self.root = root
        self.config = config or ModelConfig()
        self.raw = feeds or RawFeeds(spark, root)
        self.row_counts: dict[str, int] = {}
        self._memo: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.RLock] = {}
        self._folder: str | None = None

    # ------------------------------------------------------------------ cache
    @classmethod
    def open(cls, spark: SparkSession, root: str, config: ModelConfig | None = None) -> "StarModel":
        """The session's model of ``root``, shared by all queries until a feed's files change."""
        config = config or ModelConfig()
        key = (spark.sparkContext.applicationId, id(spark), storage.abs_root(root), config.cache_key())
        state = feed_state(spark, root)
        with cls._lock:
            known, model = cls._registry.get(key, ("", None))
            if model is None or known != state:
                model = cls(spark, root, config)
                cls._registry[key] = state, model
            return model

    @classmethod
    def from_published(cls, spark: SparkSession, root: str, tables: dict[str, DataFrame],
                       config: ModelConfig | None = None, feeds: RawFeeds | None = None) -> "StarModel":
        """A model whose tables are read from a published build, not rebuilt.

        ``tables`` maps table names to frames, as ``ops.published_tables``
        returns them.  Queries on this model scan the published Parquet
        tables; only tables missing from ``tables`` are built from ``root``.
        """
        model = cls(spark, root, config, feeds)
        model._memo.update(tables)
        return model

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._lock_for(name):
            if name not in self._memo:
                df = build()
                if name in SMALL_TABLES:
                    # Fixed-size and deterministic: cached so that every query of
                    # the session reads it once; a lost block is simply recomputed.
                    df = df.cache()
                self._memo[name] = df
            return self._memo[name]

    def _lock_for(self, name: str) -> threading.RLock:
        with self._lock:
            return self._locks.setdefault(name, threading.RLock())

    def build_all(self, threads: int = 8, names=None) -> None:
        """Materialise every table, independent ones concurrently.

        Spark runs jobs submitted from several threads side by side, so small
        dimension jobs no longer leave the cluster idle while they wait in
        line.  A table's lock makes a dependency build exactly once, whichever
        thread reaches it first.
        """
        from concurrent.futures import ThreadPoolExecutor

        def touch(name: str) -> None:
            getattr(self, name).write.format("noop").mode("overwrite").save()

        with ThreadPoolExecutor(max_workers=threads) as pool:
            list(pool.map(touch, names or TABLE_NAMES))

    def size_of(self, name: str) -> int:
        """Rows of a modelled table or raw feed, counted once per session."""
        if name not in self.row_counts:
            df = getattr(self, name) if hasattr(type(self), name) else self.raw[name]
            self.row_counts[name] = df.count()
        return self.row_counts[name]

    def bounded(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, a projection of table or feed ``name``, hinted for broadcast when small."""
        return broadcast_if_small(df, rows=self.size_of(name))

    def _keyed(self, name: str, df: DataFrame, order, key: str) -> DataFrame:
        keyed, rows = rank_key(df, order, key)
        self.row_counts[name] = rows
        return self._stored(name, keyed)

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written once as Parquet in the shared workspace and read back.

        Queries then scan a columnar table: they read only the columns they
        use, filters reach the scan, and the rows sorted by key give tight
        row-group statistics for key lookups.  The written table also
        survives the loss of any executor.
        """
        with self._lock:
            if self._folder is None:
                self._folder = storage.workspace(self.spark, "model", uuid.uuid4().hex)
        path = f"{self._folder}/{name}"
        # The folder belongs to this model alone; overwriting lets a failed
        # build of the table be retried.
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ name rules
    def canonical(self, c: Column | str) -> Column:
        """Canonical team name: alias target when the name is an alias source."""
        return resolve_alias(c, self.config.aliases)

    def hist_team_name(self, c: Column | str) -> Column:
        """Historical team names are aliased unless the model keeps them as written."""
        if self.config.alias_scope == "all":
            return self.canonical(c)
        return F.col(c) if isinstance(c, str) else c

    # ------------------------------------------------------------- dimensions
    @property
    def team_name_overrides(self) -> DataFrame:
        schema = "source_name string, canonical_name string"
        return self._get("team_name_overrides", lambda: self.spark.createDataFrame(
            [tuple(a) for a in self.config.aliases], schema))

    @property
    def dim_confederation(self) -> DataFrame:
        def build():
            t = self.raw["hist_teams"]
            return (t.select("confederation_id", "confederation_name", "confederation_code")
                    .where(F.col("confederation_id").isNotNull()).distinct())
        return self._get("dim_confederation", build)

    @property
    def dim_tournament(self) -> DataFrame:
        def build():
            cfg = self.config
            t = self.raw["hist_tournaments"]
            hist = (t.where(scope_filter("tournament_name", cfg.include_pattern, cfg.exclude_pattern))
                    .select("tournament_id", "tournament_name", "year",
                            cast_date("start_date").alias("start_date"),
                            cast_date("end_date").alias("end_date"),
                            "host_country", "winner", "count_teams"))
            e = cfg.current_edition
            literal = self.spark.createDataFrame(
                [(e["tournament_id"], e["tournament_name"], e["year"], e["start_date"],
                  e["end_date"], e["host_country"], e["winner"], e["count_teams"])],
                "tournament_id string, tournament_name string, year int, start_date date, "
                "end_date date, host_country string, winner string, count_teams int")
            both = hist.unionByName(literal)
            return both.select("tournament_id", "tournament_name", "year", "start_date",
                               "end_date", "host_country",
                               self.canonical("winner").alias("winner"), "count_teams",
                               F.lit(cfg.competition_type).alias("competition_type"))
        return self._get("dim_tournament", build)

    @property
    def dim_team(self) -> DataFrame:
        def build():
            hist = (self.raw["hist_teams"].where(F.col("mens_team") == 1)
                    .select(self.hist_team_name("team_name").alias("team_name"),
                            F.col("team_name").alias("raw_name"), "team_id",
                            "confederation_name"))
            # Attributes of a merged team: the row already bearing the canonical
            # name if there is one, else the smallest team id mapping to it.
            hist = (hist.groupBy("team_name")
                    .agg(F.min_by("confederation_name",
                                  F.struct(F.col("raw_name") != F.col("team_name"),
                                           F.col("team_id"))).alias("confederation_name"))
                    .withColumn("_src", F.lit(0)))
            cur = self.raw["cur_teams"].select(self.canonical("team_name").alias("team_name"),
                                               "team_id", "confederation")
            cur = (new_members(cur, hist, "team_name").groupBy("team_name")
                   .agg(F.min_by("confederation", "team_id").alias("confederation_name"))
                   .withColumn("_src", F.lit(1)))
            both = hist.unionByName(cur)
            keyed = small_rank_key(both, ["_src", "team_name"], "team_key")
            return keyed.select("team_key", "team_name", "confederation_name")
        return self._get("dim_team", build)

    @property
    def team_id_crosswalk(self) -> DataFrame:
        """Current-source team id -> canonical name -> conformed team key."""
        def build():
            t = self.raw["cur_teams"].select(
                "team_id", "team_name", self.canonical("team_name").alias("canonical_name"))
            dim = self.bounded("dim_team", self.dim_team.select(F.col("team_name").alias("canonical_name"),
                                                   "team_key"))
            return t.join(dim, "canonical_name", "left").select(
                "team_id", "team_name", "canonical_name", "team_key")
        return self._get("team_id_crosswalk", build)

    @property
    def dim_venue(self) -> DataFrame:
        def build():
            hist = (self.raw["hist_matches"].where(F.col("stadium_name").isNotNull())
                    .select("stadium_name", F.col("city_name").alias("city"),
                            F.col("country_name").alias("country"), F.lit(0).alias("_src")))
            cur = self.raw["cur_venues"].select("stadium_name", "city", "country",
                                                F.lit(1).alias("_src"))
            cand = hist.unionByName(cur).distinct()
            merged = first_wins(cand, ["stadium_name", "city"], ["_src", "country"])
            keyed = self._keyed("dim_venue", merged, [
                F.col("_src").asc(), F.col("stadium_name").asc_nulls_last(),
                F.col("city").asc_nulls_last(), F.col("country").asc_nulls_last()], "venue_key")
            return keyed.select("venue_key", "stadium_name", "city", "country")
        return self._get("dim_venue", build)

    @property
    def dim_stage(self) -> DataFrame:
        def build():
            hist = self.raw["hist_matches"].select(
                "stage_name", flag_to_bool("knockout_stage").alias("is_knockout"),
                F.lit(0).alias("_src"))
            cur = self.raw["cur_stages"].select("stage_name", "is_knockout", F.lit(1).alias("_src"))
            cand = hist.unionByName(cur).distinct()
            merged = first_wins(cand, ["stage_name"], ["_src", "is_knockout"])
            keyed = small_rank_key(merged, [
                F.col("_src").asc(), F.col("stage_name").asc_nulls_last(),
                F.col("is_knockout").asc_nulls_last()], "stage_key")
            return keyed.select("stage_key", "stage_name", "is_knockout")
        return self._get("dim_stage", build)

    @property
    def dim_team_current_attributes(self) -> DataFrame:
        def build():
            t = self.raw["cur_teams"].select("team_id", "fifa_code", "group_letter",
                                             "fifa_ranking_pre_tournament", "elo_rating",
                                             "manager_name")
            xw = self.bounded("team_id_crosswalk", self.team_id_crosswalk.where(F.col("team_key").isNotNull())
                             .select("team_id", "team_key"))
            return t.join(xw, "team_id", "inner").select(
                "team_key", "fifa_code", "group_letter", "fifa_ranking_pre_tournament",
                "elo_rating", "manager_name")
        return self._get("dim_team_current_attributes", build)

    @property
    def dim_venue_current_attributes(self) -> DataFrame:
        def build():
            v = self.raw["cur_venues"]
            dim = self.dim_venue.select("venue_key", "stadium_name", "city")
            return v.join(dim, ["stadium_name", "city"], "inner").select(
                "venue_key", "capacity", F.col("latitude").cast(DEC).alias("latitude"),
                F.col("longitude").cast(DEC).alias("longitude"), "elevation_meters")
        return self._get("dim_venue_current_attributes", build)

    @property
    def latest_cur_matches(self) -> DataFrame:
        """One row per current match id: the version with the latest ``updated_at``."""
        return self._get("latest_cur_matches", lambda: latest_version(
            self.raw["cur_matches"], ["match_id"], "updated_at", self.size_of("cur_matches")))

    @property
    def dim_referee_current(self) -> DataFrame:
        """Referees named by current matches, keyed by native id.

        Names, countries and stored cards per game come from a ``cur_referees``
        feed when one is present; without it they are NULL.
        """
        def build():
            referees = self.referee_rows(self.latest_cur_matches)
            if self.raw.has("cur_referees"):
                unseen = self.raw["cur_referees"].select(F.col("referee_id").alias("raw_referee_id"))
                referees = self._described_referees(referees.select("raw_referee_id").union(unseen).distinct())
            return self._keyed("dim_referee_current", referees, ["raw_referee_id"], "referee_key")
        return self._get("dim_referee_current", build)

    def referee_rows(self, matches: DataFrame) -> DataFrame:
        """The referees that rows of the current match feed name, without keys."""
        return self._described_referees(matches.where("referee_id IS NOT NULL").select(
            F.col("referee_id").alias("raw_referee_id")).distinct())

    def _described_referees(self, ids: DataFrame) -> DataFrame:
        if not self.raw.has("cur_referees"):
            return ids.select("raw_referee_id", F.lit(None).cast("string").alias("referee_name"),
                              F.lit(None).cast("string").alias("country"), F.lit(None).cast(DEC).alias("avg_cards_per_game"))
        known = self.raw["cur_referees"].select(F.col("referee_id").alias("raw_referee_id"), F.col("name").alias("referee_name"),
                                                "country", F.col("avg_cards_per_game").cast(DEC).alias("avg_cards_per_game"))
        return ids.join(known, "raw_referee_id", "left")

    @property
    def dim_player_current(self) -> DataFrame:
        def build():
            p = one_per_key(self.raw["cur_squads_and_players"], ["player_id"], self.size_of("cur_squads_and_players"))
            xw = self.bounded("team_id_crosswalk", self.team_id_crosswalk.where(F.col("team_key").isNotNull())
                             .select("team_id", "team_key"))
            p = p.join(xw, "team_id", "inner").select(
                F.col("player_id").alias("raw_player_id"), "team_key", "player_name", "position",
                "club_team", "market_value_eur", "caps",
                cast_date("date_of_birth").alias("date_of_birth"), "height_cm",
                F.col("goals").alias("career_goals"))
            return self._keyed("dim_player_current", p, ["raw_player_id"], "player_key")
        return self._get("dim_player_current", build)

    # ------------------------------------------------------------------ facts
    @property
    def match_log(self) -> DataFrame:
        """Both sources' matches with resolved keys and the current-only detail columns."""
        def build():
            rows = self._historical_match_rows().unionByName(self._current_match_rows(self.latest_cur_matches))
            return self._keyed("fact_matches", self._with_match_dimensions(rows),
                               [source_rank("source"), F.col("source_match_id")], "match_key")
        return self._get("match_log", build)

    def _historical_match_rows(self) -> DataFrame:
        tourn = self.dim_tournament.select("tournament_id")
        h = (self.raw["hist_matches"].join(self.bounded("dim_tournament", tourn), "tournament_id", "left_semi")
             .select(F.lit(HISTORICAL).alias("source"),
                     F.col("match_id").alias("source_match_id"), "tournament_id",
                     cast_date("match_date").alias("match_date"), "stage_name",
                     "stadium_name", F.col("city_name").alias("city"),
                     self.hist_team_name("home_team_name").alias("home_name"),
                     self.hist_team_name("away_team_name").alias("away_name"),
                     F.col("home_team_score").alias("home_score"),
                     F.col("away_team_score").alias("away_score"),
                     flag_to_bool("extra_time").alias("extra_time"),
                     flag_to_bool("penalty_shootout").alias("penalty_shootout")))
        for c, t in (("home_xg", DEC), ("away_xg", DEC), ("home_penalty_score", "int"),
                     ("away_penalty_score", "int"), ("status", "string"),
                     ("result_type", "string"), ("referee_id", "long"),
                     ("player_of_the_match_id", "long")):
            h = h.withColumn(c, F.lit(None).cast(t))
        return h

    def _current_match_rows(self, matches: DataFrame) -> DataFrame:
        stages = self.bounded("cur_stages", self.raw["cur_stages"].select("stage_id", "stage_name"))
        venues = self.bounded("cur_venues", self.raw["cur_venues"].select("venue_id", "stadium_name", "city"))
        xw = self.team_id_crosswalk
        home = self.bounded("team_id_crosswalk", xw.select(F.col("team_id").alias("home_team_id"),
                                     F.col("canonical_name").alias("home_name")))
        away = self.bounded("team_id_crosswalk", xw.select(F.col("team_id").alias("away_team_id"),
                                     F.col("canonical_name").alias("away_name")))
        return (matches
             .join(stages, "stage_id", "left").join(venues, "venue_id", "left")
             .join(home, "home_team_id", "left").join(away, "away_team_id", "left")
             .select(F.lit(CURRENT).alias("source"),
                     F.col("match_id").cast("string").alias("source_match_id"),
                     F.lit(self.config.current_edition["tournament_id"]).alias("tournament_id"),
                     cast_date("date").alias("match_date"), "stage_name", "stadium_name",
                     "city", "home_name", "away_name", "home_score", "away_score",
                     F.lit(None).cast("boolean").alias("extra_time"),
                     F.col("home_penalty_score").isNotNull().alias("penalty_shootout"),
                     F.col("home_xg").cast(DEC).alias("home_xg"),
                     F.col("away_xg").cast(DEC).alias("away_xg"),
                     "home_penalty_score", "away_penalty_score", "status", "result_type",
                     "referee_id", "player_of_the_match_id"))

    def _with_match_dimensions(self, matches: DataFrame) -> DataFrame:
        stage = self.bounded("dim_stage", self.dim_stage.where(F.col("stage_name").isNotNull())
                            .select("stage_name", "stage_key"))
        venue = self.dim_venue.where(F.col("city").isNotNull()).select(
            "stadium_name", "city", "venue_key")
        venue = self.bounded("dim_venue", venue)
        teams = self.dim_team.select("team_name", "team_key")
        return (matches.join(stage, "stage_name", "left")
                .join(venue, ["stadium_name", "city"], "left")
                .join(self.bounded("dim_team", teams.select(F.col("team_name").alias("home_name"),
                                               F.col("team_key").alias("home_team_key"))),
                      "home_name", "left")
                .join(self.bounded("dim_team", teams.select(F.col("team_name").alias("away_name"),
                                               F.col("team_key").alias("away_team_key"))),
                      "away_name", "left")
                .drop("stage_name", "stadium_name", "city", "home_name", "away_name"))

    def current_matches(self, matches: DataFrame) -> DataFrame:
        """Rows of the current match feed, one per match, as ``match_log`` holds them but without a key."""
        return self._with_match_dimensions(self._current_match_rows(matches))

    @property
    def fact_matches(self) -> DataFrame:
        if "fact_matches" in self._memo:
            return self._memo["fact_matches"]
        return self.match_log.select(
            "match_key", "source", "source_match_id", "tournament_id", "match_date",
            "stage_key", "venue_key", "home_team_key", "away_team_key", "home_score",
            "away_score", "extra_time", "penalty_shootout")

    def _match_keys(self, source: str) -> DataFrame:
        return self.fact_matches.where(F.col("source") == source).select(
            "source_match_id", "match_key")

    @property
    def fact_matches_current_detail(self) -> DataFrame:
        def build():
            d = self.match_log.where(F.col("source") == CURRENT)
            potm = self.dim_player_current.select(
                F.col("raw_player_id").alias("player_of_the_match_id"),
                F.col("player_key").alias("player_of_the_match_key"))
            return lookup_spread(d, potm, "player_of_the_match_id", "match_key", self.size_of("cur_matches")).select(
                "match_key", "home_xg", "away_xg", "home_penalty_score", "away_penalty_score",
                "status", "result_type", "referee_id", "player_of_the_match_key")
        return self._get("fact_matches_current_detail", build)

    @property
    def events_once(self) -> DataFrame:
        """The live event feed with one row per event id.

        Re-sends of an event differ only in ``received_at``; should two copies
        ever disagree, the earliest delivered copy wins.
        """
        def build():
            return first_wins(self.raw["cur_match_events"], ["event_id"], [*EVENT_ORDER, "event_ts"], self.size_of("cur_match_events"))
        return self._get("events_once", build)

    @property
    def event_log(self) -> DataFrame:
        """Current events, one per event id, with native ids and with match, team and player keys."""
        def build():
            rows = self.size_of("cur_match_events")
            # As ``events_once``, without the event's time, which no table of the model holds.
            once = first_wins(self.raw["cur_match_events"].drop("event_ts"), ["event_id"], EVENT_ORDER, rows)
            return self._keyed("fact_match_events_current", self.current_events(once, self._match_keys(CURRENT), rows), ["event_id"], "event_key")
        return self._get("event_log", build)

    def _current_team_keys(self) -> DataFrame:
        return self.bounded("team_id_crosswalk", self.team_id_crosswalk.where(F.col("team_key").isNotNull()).select("team_id", "team_key"))

    def _with_match_key(self, df: DataFrame, match_keys: DataFrame, rows: int = 0) -> DataFrame:
        """The rows of ``df`` whose ``match_id`` is in ``match_keys``, with its key.

        ``rows`` is about their number, or 0 if they are dealt out by match already.
        """
        ids = match_keys.select(F.col("source_match_id").try_cast(df.schema["match_id"].dataType).alias("match_id"), "match_key")
        return dealt_if_large(df, rows, "match_id").join(ids, "match_id", "inner")

    def current_events(self, events: DataFrame, match_keys: DataFrame, rows: int) -> DataFrame:
        """Rows of the event feed, about ``rows`` and one per event id, whose match is in ``match_keys``, without a key."""
        players = self.dim_player_current.select(F.col("raw_player_id").alias("player_id"), "player_key")
        # Teams are few: found first, their keys are all that the shuffles below need to carry.
        e = (events.join(self._current_team_keys(), "team_id", "inner")
             .select("event_id", "match_id", "team_key", "player_id", parse_stoppage_minute("minute").alias("minute"), "event_type"))
        return lookup_spread(self._with_match_key(e, match_keys, rows), players, "player_id", "event_id", rows).select(
            "event_id", "player_id", "match_key", "team_key", "player_key", "minute", "event_type")

    @property
    def fact_match_events_current(self) -> DataFrame:
        if "fact_match_events_current" in self._memo:
            return self._memo["fact_match_events_current"]
        return self.event_log.select("event_key", "match_key", "team_key", "player_key",
                                            "minute", "event_type")

    @property
    def goal_log(self) -> DataFrame:
        """All goals with their native id and their scorer's native id."""
        def build():
            rows = self.size_of("hist_goals")
            g = one_per_key(self.raw["hist_goals"], ["match_id", "goal_id"], rows, deal=["match_id"])
            teams = self.bounded("dim_team", self.dim_team.select("team_name", "team_key"))
            g = g.select("goal_id", "match_id", F.col("player_id").alias("scorer_id"),
                         self.hist_team_name("team_name").alias("team_name"),
                         full_name("given_name", "family_name").alias("player_name"),
                         F.col("minute_regulation").alias("minute"),
                         flag_to_bool("own_goal").alias("own_goal"),
                         flag_to_bool("penalty").alias("penalty"))
            hist = (self._with_match_key(g, self._match_keys(HISTORICAL))
                    .join(teams, "team_name", "inner")
                    .select(F.lit(HISTORICAL).alias("source"), F.col("goal_id").alias("native_id"), "scorer_id",
                            "match_key", "team_key", "player_name", "minute", "own_goal", "penalty"))
            return self._keyed("fact_goals", hist.unionByName(self.current_goals(self.event_log, self.size_of("cur_match_events"))),
                               [source_rank("source"), F.col("native_id")], "goal_key")
        return self._get("goal_log", build)

    def current_goals(self, events: DataFrame, rows: int) -> DataFrame:
        """The goals among ``events``, at most ``rows`` rows of ``event_log``, without a key."""
        names = one_per_key(self.raw["cur_squads_and_players"].select("player_id", "player_name"), ["player_id"],
                            self.size_of("cur_squads_and_players"))
        return lookup_spread(events.where(F.col("event_type").isin(*GOAL_EVENTS)), names, "player_id", "event_id", rows).select(
            F.lit(CURRENT).alias("source"), F.col("event_id").cast("string").alias("native_id"),
            F.col("player_id").cast("string").alias("scorer_id"), "match_key", "team_key", "player_name", "minute",
            F.lit(False).alias("own_goal"), (F.col("event_type") == SHOOTOUT_GOAL).alias("penalty"))

    @property
    def fact_goals(self) -> DataFrame:
        if "fact_goals" in self._memo:
            return self._memo["fact_goals"]
        return self.goal_log.select("goal_key", "source", "match_key", "team_key", "player_name",
                                    "minute", "own_goal", "penalty")

    @property
    def booking_log(self) -> DataFrame:
        """All cards with their native id."""
        def build():
            rows = self.size_of("hist_bookings")
            b = one_per_key(self.raw["hist_bookings"], ["match_id", "booking_id"], rows, deal=["match_id"])
            teams = self.bounded("dim_team", self.dim_team.select("team_name", "team_key"))
            card = collapse_flags([(F.col(c) == 1, label) for c, label in CARD_RULES])
            b = b.select("booking_id", "match_id",
                         self.canonical("team_name").alias("team_name"),
                         full_name("given_name", "family_name").alias("player_name"),
                         F.col("minute_regulation").alias("minute"), card.alias("card_type"))
            hist = (self._with_match_key(b, self._match_keys(HISTORICAL))
                    .join(teams, "team_name", "inner")
                    .select(F.lit(HISTORICAL).alias("source"), F.col("booking_id").alias("native_id"),
                            "match_key", "team_key", "player_name", "minute", "card_type"))
            return self._keyed("fact_bookings", hist.unionByName(self.current_bookings(self.event_log, self.size_of("cur_match_events"))),
                               [source_rank("source"), F.col("native_id")], "booking_key")
        return self._get("booking_log", build)

    def current_bookings(self, events: DataFrame, rows: int) -> DataFrame:
        """The cards among ``events``, at most ``rows`` rows of ``event_log``, without a key."""
        names = self.dim_player_current.select("player_key", "player_name")
        card = F.when(F.col("event_type") == "Red Card", "Red").otherwise("Yellow")
        return lookup_spread(events.where(F.col("event_type").isin(*CARD_EVENTS)), names, "player_key", "event_id", rows).select(
            F.lit(CURRENT).alias("source"), F.col("event_id").cast("string").alias("native_id"), "match_key",
            "team_key", "player_name", "minute", card.alias("card_type"))

    @property
    def fact_bookings(self) -> DataFrame:
        if "fact_bookings" in self._memo:
            return self._memo["fact_bookings"]
        return self.booking_log.select("booking_key", "source", "match_key", "team_key", "player_name",
                                       "minute", "card_type")

    @property
    def fact_match_team_stats_current(self) -> DataFrame:
        return self._get("fact_match_team_stats_current", lambda: self._keyed(
            "fact_match_team_stats_current", self.current_team_stats(self._match_keys(CURRENT)), ["match_key", "team_key"], "stat_key"))

    def current_team_stats(self, match_keys: DataFrame) -> DataFrame:
        """Team statistics of the matches in ``match_keys``, without a key."""
        rows = self.size_of("cur_match_team_stats")
        s = one_per_key(self.raw["cur_match_team_stats"], ["match_id", "team_id"], rows, deal=["match_id"])
        return (self._with_match_key(s, match_keys)
                .join(self._current_team_keys(), "team_id", "inner")
                .select("match_key", "team_key", F.col("possession_pct").cast(DEC).alias("possession_pct"),
                        "total_shots", "shots_on_target", "corners", "fouls", "offsides", "saves",
                        presence_flag("player_of_the_match").alias("was_player_of_the_match"),
                        "data_source"))

    @property
    def manual_awards(self) -> DataFrame:
        """The hand-entered award rows: the ``manual_awards`` feed, else the configured ones."""
        def build():
            if self.raw.has("manual_awards"):
                return self.raw["manual_awards"].select("award_name", "player_name", "team_name", "tournament_id")
            df = self.spark.createDataFrame(list(self.config.manual_awards),
                                            "award_name string, player_name string, team_name string")
            return df.withColumn("tournament_id", F.lit(self.config.current_edition["tournament_id"]))
        return self._get("manual_awards", build)

    @property
    def fact_awards(self) -> DataFrame:
        def build():
            teams = self.bounded("dim_team", self.dim_team.select("team_name", "team_key"))
            tourn = self.bounded("dim_tournament", self.dim_tournament.select("tournament_id"))
            manual_team = (self.canonical("team_name") if self.config.alias_scope == "all"
                           else F.col("team_name"))
            awards = self.manual_awards.select(F.lit(MANUAL).alias("source"), F.col("award_name").alias("_native"),
                                               "tournament_id", "award_name", "player_name",
                                               manual_team.alias("team_name"))
            # Only recorded awards count: without the historical feed there are none.
            if self.raw.has("hist_award_winners"):
                awards = awards.unionByName(
                    self.raw["hist_award_winners"].join(tourn, "tournament_id", "left_semi").select(
                        F.lit(HISTORICAL).alias("source"), F.col("award_winner_id").alias("_native"), "tournament_id",
                        "award_name", full_name("given_name", "family_name").alias("player_name"),
                        self.canonical("team_name").alias("team_name")))
            keyed = small_rank_key(awards.join(teams, "team_name", "inner"),
                                   [source_rank("source"), "_native", F.col("player_name").asc_nulls_last()], "award_key")
            return keyed.select("award_key", "source", "tournament_id", "award_name",
                                "player_name", "team_key")
        return self._get("fact_awards", build)

    # ---------------------------------------------------------------- derived
    @property
    def sides(self) -> DataFrame:
        """Each match as two side rows, so one team filter covers both roles."""
        def build():
            m = self.fact_matches
            names = self.bounded("dim_team", self.dim_team.select("team_key", "team_name"))
            m = (m.join(names.select(F.col("team_key").alias("home_team_key"),
                                     F.col("team_name").alias("home_name")), "home_team_key", "left")
                 .join(names.select(F.col("team_key").alias("away_team_key"),
                                    F.col("team_name").alias("away_name")), "away_team_key", "left"))
            home = F.struct(F.lit("home").alias("side"), F.col("home_team_key").alias("team_key"),
                            F.col("home_name").alias("team_name"),
                            F.col("away_team_key").alias("opponent_key"),
                            F.col("away_name").alias("opponent_name"),
                            F.col("home_score").alias("goals_for"),
                            F.col("away_score").alias("goals_against"))
            away = F.struct(F.lit("away").alias("side"), F.col("away_team_key").alias("team_key"),
                            F.col("away_name").alias("team_name"),
                            F.col("home_team_key").alias("opponent_key"),
                            F.col("home_name").alias("opponent_name"),
                            F.col("away_score").alias("goals_for"),
                            F.col("home_score").alias("goals_against"))
            return m.select("match_key", "source", "source_match_id", "tournament_id",
                            "match_date", "penalty_shootout",
                            F.inline(F.array(home, away)))
        return self._get("sides", build)


def model_job(fn: Callable[[StarModel], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a query over a model into a job of (spark, raw-feed folder).

    The pure form stays reachable as ``job.on_model(model)``.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(StarModel.open(spark, root))
    run.on_model = fn
    return run


TABLE_NAMES = (
    "team_name_overrides", "dim_confederation", "dim_tournament", "dim_team",
    "team_id_crosswalk", "dim_venue", "dim_stage", "fact_matches", "dim_team_current_attributes",
    "dim_venue_current_attributes", "dim_referee_current", "dim_player_current",
    "fact_matches_current_detail", "fact_match_team_stats_current", "fact_match_events_current",
    "fact_goals", "fact_awards", "fact_bookings",
)


def _table_job(name: str):
    def fn(model: StarModel) -> DataFrame:
        return getattr(model, name)
    fn.__name__ = name
    fn.__qualname__ = name
    fn.__doc__ = f"The modelled table ``{name}``."
    return model_job(fn)


team_name_overrides = _table_job("team_name_overrides")
dim_confederation = _table_job("dim_confederation")
dim_tournament = _table_job("dim_tournament")
dim_team = _table_job("dim_team")
team_id_crosswalk = _table_job("team_id_crosswalk")
dim_venue = _table_job("dim_venue")
dim_stage = _table_job("dim_stage")
fact_matches = _table_job("fact_matches")
dim_team_current_attributes = _table_job("dim_team_current_attributes")
dim_venue_current_attributes = _table_job("dim_venue_current_attributes")
dim_referee_current = _table_job("dim_referee_current")
dim_player_current = _table_job("dim_player_current")
fact_matches_current_detail = _table_job("fact_matches_current_detail")
fact_match_team_stats_current = _table_job("fact_match_team_stats_current")
fact_match_events_current = _table_job("fact_match_events_current")
fact_goals = _table_job("fact_goals")
fact_awards = _table_job("fact_awards")
fact_bookings = _table_job("fact_bookings")
