"""Build, check and publish the star model; resume a build that stopped part-way.

A build writes every modelled table as Parquet into a staging folder named
after its inputs, reads the staged tables back, checks keys, required columns
and foreign keys, and only then publishes: it adds a new, atomically renamed
pointer file naming the staged folder, and readers follow the newest pointer,
so a half-written table is never visible.  Keys are deterministic for equal input,
so a resumed build keeps every table that finished (its folder carries
Spark's _SUCCESS marker) and rebuilds only the rest.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.config import ModelConfig
from starforge.operators.checks import CHECK_COLUMNS, IntegrityError, constraint_report
from starforge.plans.model import StarModel
from starforge.sources import storage
from starforge.sources.feeds import feed_state

# Tables in dependency order, each with its key column.
MODEL_TABLES: tuple[tuple[str, str], ...] = (
    ("team_name_overrides", "source_name"),
    ("dim_confederation", "confederation_id"),
    ("dim_tournament", "tournament_id"),
    ("dim_team", "team_key"),
    ("team_id_crosswalk", "team_id"),
    ("dim_venue", "venue_key"),
    ("dim_stage", "stage_key"),
    ("fact_matches", "match_key"),
    ("dim_team_current_attributes", "team_key"),
    ("dim_venue_current_attributes", "venue_key"),
    ("dim_referee_current", "referee_key"),
    ("dim_player_current", "player_key"),
    ("fact_matches_current_detail", "match_key"),
    ("fact_match_team_stats_current", "stat_key"),
    ("fact_match_events_current", "event_key"),
    ("fact_goals", "goal_key"),
    ("fact_awards", "award_key"),
    ("fact_bookings", "booking_key"),
)

# Tables whose constraints the integrity report covers: every built table
# except the literal alias list, which is configuration.
CHECKED_TABLES = tuple(t for t in MODEL_TABLES if t[0] != "team_name_overrides")

# Foreign keys: (table, column) -> (parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("team_id_crosswalk", "team_key", "dim_team", "team_key"),
    ("dim_player_current", "team_key", "dim_team", "team_key"),
    ("fact_matches", "stage_key", "dim_stage", "stage_key"),
    ("fact_matches", "venue_key", "dim_venue", "venue_key"),
    ("fact_matches", "home_team_key", "dim_team", "team_key"),
    ("fact_matches", "away_team_key", "dim_team", "team_key"),
    ("fact_matches_current_detail", "player_of_the_match_key", "dim_player_current", "player_key"),
    ("fact_match_team_stats_current", "match_key", "fact_matches", "match_key"),
    ("fact_match_team_stats_current", "team_key", "dim_team", "team_key"),
    ("fact_match_events_current", "match_key", "fact_matches", "match_key"),
    ("fact_match_events_current", "team_key", "dim_team", "team_key"),
    ("fact_match_events_current", "player_key", "dim_player_current", "player_key"),
    ("fact_goals", "match_key", "fact_matches", "match_key"),
    ("fact_goals", "team_key", "dim_team", "team_key"),
    ("fact_awards", "team_key", "dim_team", "team_key"),
    ("fact_bookings", "match_key", "fact_matches", "match_key"),
    ("fact_bookings", "team_key", "dim_team", "team_key"),
)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every key, required-column and foreign-key constraint."""
    unique, not_null = [], []
    for name, key in CHECKED_TABLES:
        unique.append((name, [key]))
        not_null.append((name, key))
        not_null += [(name, c) for c in tables[name].columns if c == "source"]
    unique += [("dim_team", ["team_name"]), ("dim_venue", ["stadium_name", "city"])]
    not_null.append(("dim_team", "team_name"))
    return constraint_report(tables, unique, not_null, FOREIGN_KEYS)


def _report_frame(spark: SparkSession, rows: Sequence) -> DataFrame:
    schema = "table_name string, check_type string, column_name string, violations bigint"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def run_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate the report once and fail on any violation."""
    rows = integrity_report(tables).select(*CHECK_COLUMNS).collect()
    bad = [tuple(r) for r in rows if r["violations"] > 0]
    if bad:
        raise IntegrityError(f"model integrity checks failed: {bad}")
    return _report_frame(spark, rows)


def model_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Check the modelled tables built from ``root``; fails on any violation."""
    model = StarModel.open(spark, root)
    return run_checks(spark, {name: getattr(model, name) for name, _ in MODEL_TABLES})


class BuildInterrupted(RuntimeError):
    """Raised when a build is told to stop after a number of tables."""


class ModelBuild:
    """One build of the model from a raw-feed folder into a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None,
                 config: ModelConfig | None = None, threads: int = 8):
        self.spark = spark
        self.threads = threads
        self.root = root
        self.config = config or ModelConfig()
        self.warehouse = warehouse or storage.workspace(spark, "warehouse")
        self.build_id = storage.fingerprint(storage.abs_root(root), repr(self.config.cache_key()), feed_state(spark, root))
        self.staging = f"{self.warehouse}/builds/{self.build_id}"
        self.pointers = f"{self.warehouse}/published"

    def table_path(self, name: str) -> str:
        return f"{self.staging}/{name}"

    def run(self, stop_after: int | None = None) -> DataFrame:
        """Stage every table (reusing finished ones), check, publish; returns the manifest."""
        model = StarModel.open(self.spark, self.root, self.config)
        names = [name for name, _ in MODEL_TABLES]
        todo = names if stop_after is None else names[:stop_after]
        with ThreadPoolExecutor(max_workers=self.threads) as pool:
            statuses = list(pool.map(lambda n: (n, self._stage(model, n)), todo))
        if stop_after is not None and stop_after < len(names):
            raise BuildInterrupted(f"stopped before {names[stop_after]}")
        staged = {name: self.spark.read.parquet(self.table_path(name)) for name, _ in MODEL_TABLES}
        run_checks(self.spark, staged)
        self.publish()
        counts = {name: int(storage.read_text(self.spark, f"{self.table_path(name)}/_rows") or -1)
                  for name, _ in MODEL_TABLES}
        rows = [(name, status, counts[name], self.table_path(name)) for name, status in statuses]
        return self.spark.createDataFrame(
            rows, "table_name string, status string, row_count bigint, path string")

    def _stage(self, model: StarModel, name: str) -> str:
        """Write one table unless a finished copy is staged already."""
        path = self.table_path(name)
        if storage.is_complete(self.spark, path):
            return "reused"
        obs = Observation(f"stage_{name}")
        (getattr(model, name).observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(path))
        storage.write_text(self.spark, f"{path}/_rows", str(obs.get["rows"]))
        return "built"

    def publish(self) -> None:
        doc = {"build_id": self.build_id, "staging": self.staging, "published_at": time.time(),
               "tables": {name: self.table_path(name) for name, _ in MODEL_TABLES}}
        storage.write_text(self.spark, f"{self.pointers}/{time.time_ns():020d}.json", json.dumps(doc))


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The tables of the newest published build of ``warehouse``."""
    names = [n for n in storage.list_names(spark, f"{warehouse}/published") if n.endswith(".json")]
    if not names:
        return {}
    doc = storage.read_text(spark, f"{warehouse}/published/{max(names)}")
    return {name: spark.read.parquet(path) for name, path in json.loads(doc)["tables"].items()}


def build_star_model(spark: SparkSession, root: str) -> DataFrame:
    """Build, check and publish the whole model; one manifest row per table."""
    return ModelBuild(spark, root).run()


def restart_model_build(spark: SparkSession, root: str) -> DataFrame:
    """Stop a build half-way, then resume it; the manifest shows reused and rebuilt tables.

    The stopped build publishes nothing; the resumed build stages only the
    tables that had not finished, checks the whole model and publishes it.
    """
    warehouse = storage.workspace(spark, "warehouse-restart", storage.fingerprint(
        storage.abs_root(root), str(time.time_ns())))
    build = ModelBuild(spark, root, warehouse)
    try:
        build.run(stop_after=len(MODEL_TABLES) // 2)
    except BuildInterrupted:
        pass
    if published_tables(spark, build.warehouse):
        raise RuntimeError("a stopped build must not publish")
    return build.run().withColumn("published", F.lit(True))
