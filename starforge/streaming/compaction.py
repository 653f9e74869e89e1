"""A live table that takes many small deliveries and is compacted now and then.

Each delivery is stored as one more part, as it came, and a small numbered file
lists the parts that make up the table.  Reading keeps one row per key.
Compaction writes those rows to a few files and switches readers over by the next
such list, so they see the full table at any time, and a stop loses nothing.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.operators.conform import first_wins, latest_version
from starforge.sources import storage
from starforge.sources.feeds import FEED_SCHEMAS

FILE_ROWS = 5_000_000


def first_events(events: DataFrame) -> DataFrame:
    """One row per event id: the first that was received."""
    return first_wins(events, ["event_id"], ["received_at"])


def newest_matches(matches: DataFrame) -> DataFrame:
    """One row per match id: the one that was updated last."""
    return latest_version(matches, ["match_id"], "updated_at")


class LiveTable:
    """A table under ``path`` with the given schema, of which ``resolve`` keeps one row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, resolve: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.resolve = spark, path, schema, resolve
        # What this object wrote itself; nothing else is ever removed.
        self._made: set[str] = set()

    @classmethod
    def of_events(cls, spark: SparkSession, path: str) -> LiveTable:
        return cls(spark, path, FEED_SCHEMAS["cur_match_events"], first_events)

    @classmethod
    def of_matches(cls, spark: SparkSession, path: str) -> LiveTable:
        return cls(spark, path, FEED_SCHEMAS["cur_matches"], newest_matches)

    def _state(self) -> tuple[int, list[str], list[str]]:
        """Number of the newest list of parts (-1 before the first), its parts, and which of them are compacted."""
        while names := storage.list_names(self.spark, f"{self.path}/states"):
            # A list may be superseded and removed between the two calls.
            if text := storage.read_text(self.spark, f"{self.path}/states/{names[-1]}"):
                state = json.loads(text)
                return int(names[-1]), state["parts"], state["compacted"]
        return -1, [], []

    def _publish(self, number: int, parts: list[str], compacted: list[str]) -> bool:
        """Make ``parts`` the table; returns False if another writer took the number first."""
        name = f"states/{number:09d}"
        done = storage.write_text(self.spark, f"{self.path}/{name}", json.dumps({"parts": parts, "compacted": compacted}))
        if done:
            self._made.add(name)
        return done

    def _write(self, rows: DataFrame) -> str:
        name = f"parts/{uuid.uuid4().hex}"
        self._made.add(name)
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def append(self, rows: DataFrame) -> None:
        """Store one delivery; one that comes again changes nothing that readers see."""
        part = self._write(rows.select(*self.schema.names))
        while True:
            number, parts, compacted = self._state()
            if self._publish(number + 1, [*parts, part], compacted):
                return

    def _rows(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in parts])
        return self.resolve(stored).select(*self.schema.names)

    def read(self) -> DataFrame:
        """The table as it is now, one row per key."""
        return self._rows(self._state()[1])

    def file_count(self) -> int:
        """Data files of the table as it is now."""
        return sum(len(storage.list_files(self.spark, f"{self.path}/{p}")) for p in self._state()[1])

    def compact(self, file_rows: int = FILE_ROWS) -> bool:
        """Rewrite the table in files of about ``file_rows`` rows; returns False if there was nothing to do.

        Deliveries that arrive meanwhile stay as they are.  The old parts remain
        for readers that still use them, until ``remove_superseded``.
        """
        _, old, compacted = self._state()
        if old == compacted:
            return False
        rows = self._rows(old)
        part = self._write(rows.repartition(max(1, math.ceil(rows.count() / file_rows))))
        while True:
            number, parts, _ = self._state()
            if not set(old) <= set(parts):
                return False  # another compaction came first
            if self._publish(number + 1, [part, *(p for p in parts if p not in old)], [part]):
                return True

    def superseded(self) -> list[str]:
        """Parts and lists that the table no longer uses, whoever wrote them; a running writer's part is among them."""
        number, parts, _ = self._state()
        stored = [f"{kind}/{n}" for kind in ("parts", "states") for n in storage.list_names(self.spark, f"{self.path}/{kind}")]
        return [n for n in stored if n not in parts and n != f"states/{number:09d}"]

    def remove_superseded(self) -> list[str]:
        """Remove what the table no longer uses and this object wrote; returns what others left, for an operator to remove.

        Call it when no reader uses an older state any more.
        """
        for name in self._made.intersection(self.superseded()):
            storage.remove_own(self.spark, f"{self.path}/{name}")
            self._made.discard(name)
        return self.superseded()
