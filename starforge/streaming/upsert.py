"""Merge deliveries of the live match feed into a persistent match table.

The table keeps, per match id, the row with the greatest ``updated_at`` seen so
far.  It is stored in ranges of match ids.  A merge writes new versions of the ranges
that the delivery touches and then commits them by creating
one small file, whose name is the next number, so of two merges at once one has to
start again.  Readers take the newest committed versions, so a stop at any point leaves the last ones whole, and
a delivery that is merged again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.conform import latest_version
from starforge.sources import storage
from starforge.sources.feeds import FEED_SCHEMAS, feed_path, read_declared

MATCH_COLUMNS = [f.name for f in FEED_SCHEMAS["cur_matches"]]
# Match ids rise with time, so a delivery of recent matches touches few ranges.
RANGE_IDS = 1 << 20


class MatchTable:
    """A persistent table of the latest version of every current match."""

    def __init__(self, spark: SparkSession, path: str, range_ids: int = RANGE_IDS):
        """``range_ids`` must stay the same for all merges into one ``path``."""
        self.spark = spark
        self.range_ids = range_ids
        self.path = path
        self.commits = f"{path}/commits"

    def _newest(self) -> tuple[int, dict]:
        """The number and content of the newest commit; -1 before the first."""
        names = storage.list_names(self.spark, self.commits)
        if not names:
            return -1, {"ranges": {}, "deliveries": [], "parts": []}
        return int(names[-1]), json.loads(storage.read_text(self.spark, f"{self.commits}/{names[-1]}"))

    def committed(self) -> set[str]:
        return set(self._newest()[1]["deliveries"])

    def merged_parts(self) -> set[str]:
        """The parts of all committed deliveries."""
        return set(self._newest()[1]["parts"])

    def merge(self, delivery: str, rows: DataFrame, parts: Iterable[str] = ()) -> bool:
        """Merge one delivery, noting its parts; returns False when it was already committed.

        If another merge commits first, this one starts again on the newer table.
        """
        rows = rows.select(*MATCH_COLUMNS)
        span = F.coalesce(F.floor(F.col("match_id") / self.range_ids), F.lit(-1)).alias("span")
        touched = [str(r["span"]) for r in rows.select(span).distinct().collect()]
        while True:
            number, last = self._newest()
            if delivery in last["deliveries"]:
                return False
            version = uuid.uuid4().hex
            both = self._read({s: last["ranges"][s] for s in touched if s in last["ranges"]}).unionByName(rows)
            (latest_version(both, ["match_id"], "updated_at").withColumn("span", span)
             .write.partitionBy("span").parquet(f"{self.path}/versions/{version}"))
            commit = {"ranges": last["ranges"] | dict.fromkeys(touched, version), "deliveries": [*last["deliveries"], delivery], "parts": [*last["parts"], *(parts or [delivery])]}
            if storage.write_text(self.spark, f"{self.commits}/{number + 1:09d}", json.dumps(commit)):
                return True

    def merge_all(self, deliveries: Iterable[tuple[str, DataFrame]]) -> list[str]:
        """Merge deliveries in the given order, skipping committed ones; returns the merged ones."""
        return [name for name, rows in deliveries if self.merge(name, rows)]

    def _read(self, ranges: dict[str, str]) -> DataFrame:
        """The stored rows of some ranges, given with their versions."""
        if not ranges:
            return self.spark.createDataFrame([], FEED_SCHEMAS["cur_matches"])
        return self.spark.read.schema(FEED_SCHEMAS["cur_matches"]).parquet(
            *[f"{self.path}/versions/{version}/span={span}" for span, version in ranges.items()])

    def read(self) -> DataFrame:
        return self._read(self._newest()[1]["ranges"])


def incremental_match_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge what is new in the current-match feed of ``root`` into its persistent match table.

    A file counts as merged with its path, length and modification time, so
    both new and rewritten files are read on the next run, all in one pass.
    """
    table = MatchTable(spark, storage.workspace(spark, "match-ranges", storage.fingerprint(storage.abs_root(root))))
    path = feed_path(spark, root, "cur_matches")
    files = {storage.fingerprint(*map(str, f)): f[0] for f in storage.list_files(spark, path)}
    new = sorted(files.keys() - table.merged_parts())
    if new:
        rows = read_declared(spark, path, FEED_SCHEMAS["cur_matches"], [files[m] for m in new])
        table.merge(storage.fingerprint(*new), rows, new)
    return table.read()


# Reference SQL (DuckDB, raw feeds as views): the table after the whole feed is merged.
LATEST_MATCHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) AS rn FROM cur_matches) x
WHERE rn = 1
"""
