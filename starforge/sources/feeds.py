"""Declared schemas of the raw feeds and a reader for a folder of feeds.

Each feed is ``<root>/<name>.parquet`` or ``<root>/<name>.csv`` (a file or a
folder of files), or a folder of Parquet files ``<root>/<name>/``.  Reading with a declared schema keeps types stable across
files and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources import storage

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "hist_tournaments": _schema(
        ("tournament_id", S), ("tournament_name", S), ("year", I), ("start_date", S),
        ("end_date", S), ("host_country", S), ("winner", S), ("host_won", I),
        ("count_teams", I), ("group_stage", I), ("second_group_stage", I),
        ("final_round", I), ("round_of_16", I), ("quarter_finals", I),
        ("semi_finals", I), ("third_place_match", I), ("final", I)),
    "hist_teams": _schema(
        ("team_id", S), ("team_name", S), ("team_code", S), ("federation_name", S),
        ("region_name", S), ("confederation_id", S), ("confederation_name", S),
        ("confederation_code", S), ("mens_team", I), ("womens_team", I)),
    "cur_teams": _schema(
        ("team_id", L), ("team_name", S), ("confederation", S), ("fifa_code", S),
        ("group_letter", S), ("fifa_ranking_pre_tournament", I), ("elo_rating", I),
        ("manager_name", S)),
    "cur_venues": _schema(
        ("venue_id", L), ("stadium_name", S), ("city", S), ("country", S),
        ("capacity", I), ("latitude", D), ("longitude", D), ("elevation_meters", I)),
    "cur_stages": _schema(("stage_id", L), ("stage_name", S), ("is_knockout", B)),
    "hist_matches": _schema(
        ("match_id", S), ("tournament_id", S), ("tournament_name", S), ("match_name", S),
        ("stage_name", S), ("group_name", S), ("group_stage", I), ("knockout_stage", I),
        ("replayed", I), ("replay", I), ("match_date", S), ("match_time", S),
        ("stadium_id", S), ("stadium_name", S), ("city_name", S), ("country_name", S),
        ("home_team_id", S), ("home_team_name", S), ("home_team_code", S),
        ("away_team_id", S), ("away_team_name", S), ("away_team_code", S), ("score", S),
        ("home_team_score", I), ("away_team_score", I), ("extra_time", I),
        ("penalty_shootout", I), ("score_penalties", S), ("home_team_score_penalties", I),
        ("away_team_score_penalties", I), ("result", S), ("home_team_win", I),
        ("away_team_win", I), ("draw", I)),
    "hist_goals": _schema(
        ("goal_id", S), ("tournament_id", S), ("match_id", S), ("match_date", S),
        ("team_id", S), ("team_name", S), ("team_code", S), ("home_team", I),
        ("away_team", I), ("player_id", S), ("family_name", S), ("given_name", S),
        ("shirt_number", I), ("minute_label", S), ("minute_regulation", I),
        ("minute_stoppage", I), ("match_period", S), ("own_goal", I), ("penalty", I)),
    "hist_bookings": _schema(
        ("booking_id", S), ("tournament_id", S), ("match_id", S), ("match_date", S),
        ("team_id", S), ("team_name", S), ("team_code", S), ("home_team", I),
        ("away_team", I), ("player_id", S), ("family_name", S), ("given_name", S),
        ("shirt_number", I), ("minute_label", S), ("minute_regulation", I),
        ("minute_stoppage", I), ("match_period", S), ("yellow_card", I), ("red_card", I),
        ("second_yellow_card", I), ("sending_off", I)),
    "cur_squads_and_players": _schema(
        ("player_id", L), ("team_id", L), ("player_name", S), ("position", S),
        ("club_team", S), ("market_value_eur", L), ("caps", I), ("date_of_birth", S),
        ("height_cm", I), ("goals", I)),
    "cur_matches": _schema(
        ("match_id", L), ("date", S), ("stage_id", L), ("venue_id", L),
        ("home_team_id", L), ("away_team_id", L), ("home_score", I), ("away_score", I),
        ("home_penalty_score", I), ("away_penalty_score", I), ("home_xg", D),
        ("away_xg", D), ("status", S), ("result_type", S), ("referee_id", L),
        ("player_of_the_match_id", L), ("updated_at", TS)),
    "cur_match_events": _schema(
        ("event_id", L), ("match_id", L), ("team_id", L), ("player_id", L),
        ("minute", S), ("event_type", S), ("event_ts", TS), ("received_at", TS)),
    "cur_match_team_stats": _schema(
        ("match_id", L), ("team_id", L), ("possession_pct", D), ("total_shots", I),
        ("shots_on_target", I), ("corners", I), ("fouls", I), ("offsides", I),
        ("saves", I), ("player_of_the_match", S), ("data_source", S)),
}

FEED_NAMES: tuple[str, ...] = tuple(FEED_SCHEMAS)


# Feeds that a folder may lack; the model then goes without them.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "hist_award_winners": _schema(
        ("award_winner_id", S), ("tournament_id", S), ("award_name", S), ("shared", I), ("player_id", S),
        ("family_name", S), ("given_name", S), ("team_id", S), ("team_name", S), ("team_code", S)),
    "cur_referees": _schema(("referee_id", L), ("name", S), ("country", S), ("avg_cards_per_game", D)),
    "manual_awards": _schema(("award_name", S), ("player_name", S), ("team_name", S), ("tournament_id", S)),
}
OPTIONAL_FEEDS: tuple[str, ...] = tuple(OPTIONAL_SCHEMAS)

# Texts that mean "no value" in CSV feeds; case counts.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def feed_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of a feed under ``root``: ``<name>.parquet`` or ``<name>.csv`` (files or folders), or the folder ``<name>``."""
    base = f"{root.rstrip('/')}/{name}"
    return next((path for path in (f"{base}.parquet", f"{base}.csv", base) if storage.exists(spark, path)), f"{base}.parquet")


def feed_state(spark: SparkSession, root: str) -> str:
    """A short id of the feeds' files; it changes whenever a file is added, removed or rewritten."""
    return storage.fingerprint(*[str(f) for name in (*FEED_NAMES, *OPTIONAL_FEEDS)
                                 for f in storage.list_files(spark, feed_path(spark, root, name))])


class MissingColumns(ValueError):
    """A CSV file lacks a column that its feed declares."""


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read headed CSV files as text, turn null tokens into NULL and cast to ``schema``.

    Columns are found by the header name of each file, in any order; others are
    ignored, and of two with one name the first counts.  ``multiline`` keeps
    quoted line breaks intact but reads each file in one task, so large feeds
    should come as many files; without it Spark splits them.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for one in [path] if isinstance(path, str) else path:
        for file, length, _ in storage.list_files(spark, one):
            if length:
                header = next(csv.reader([storage.first_line(spark, file).lstrip("\ufeff")]), [])
                layouts.setdefault(tuple(header), []).append(file)
    frames = []
    for header, files in layouts.items():
        if missing := [f.name for f in schema if f.name not in header]:
            raise MissingColumns(f"{files[0]} has no column {', '.join(missing)}")
        names = [c if c in schema.names and header.index(c) == i else f"_other{i}" for i, c in enumerate(header)]
        text = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
                .option("multiLine", multiline).option("mode", "FAILFAST")
                .schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).csv(files))
        frames.append(text.select(*[_typed(f) for f in schema]))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def _typed(field: T.StructField) -> Column:
    """A column of CSV texts as its declared type."""
    c = F.when(F.col(field.name).isin(*NULL_TOKENS), None).otherwise(F.col(field.name))
    if isinstance(field.dataType, T.BooleanType):
        c = F.lower(c).isin("true", "1", "t", "yes")
    elif not isinstance(field.dataType, T.StringType):
        c = c.cast(field.dataType)
    return c.alias(field.name)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, files: list[str] | None = None) -> DataFrame:
    """A feed, or only some of its files, with its declared schema; CSV when the path says so, else Parquet."""
    if path.lower().endswith(".csv"):
        return csv_scan(spark, files or path, schema)
    reader = spark.read.schema(schema)
    if files and storage.is_folder(spark, path):
        reader = reader.option("basePath", path)
    return reader.parquet(*(files or [path]))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return read_declared(spark, feed_path(spark, root, name), FEED_SCHEMAS.get(name) or OPTIONAL_SCHEMAS[name])


def staged_feed(spark: SparkSession, root: str, name: str) -> str:
    """Copy what is new in a feed to a folder of its own; returns the pattern of all such folders, for a stream to read.

    A stream never reads a path twice and takes one format.  So new and rewritten
    files, known by path, length and modification time, are stored under new
    names as Parquet.  A folder appears at once with the list of its files.
    """
    inbox = storage.workspace(spark, "live", "inbox", name, storage.fingerprint(storage.abs_root(root)))
    folders = storage.list_names(spark, inbox)
    staged = {mark for n in folders for mark in (storage.read_text(spark, f"{inbox}/{n}/_files") or "").split("\n")}
    path, schema = feed_path(spark, root, name), FEED_SCHEMAS[name]
    files = {storage.fingerprint(*map(str, f)): f[0] for f in storage.list_files(spark, path)}
    new = sorted(files.keys() - staged)
    if new or not folders:
        aside = storage.workspace(spark, "live", "staging", uuid.uuid4().hex)
        read_declared(spark, path, schema, [files[m] for m in new]).write.parquet(aside)
        storage.write_text(spark, f"{aside}/_files", "\n".join(new))
        storage.replace_folder(spark, aside, f"{inbox}/{storage.fingerprint(*new)}")
    return f"{inbox}/*"


class RawFeeds:
    """Lazy accessor for the raw feeds under one root folder; ``own`` frames stand in for the feeds they name."""

    def __init__(self, spark: SparkSession, root: str, own: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(own or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.root, name)
        return self._frames[name]

    def has(self, name: str) -> bool:
        return name in self._frames or storage.exists(self.spark, feed_path(self.spark, self.root, name))
