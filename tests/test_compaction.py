"""Compaction keeps every row, leaves fewer files and survives a stop at any point."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.sources import storage
from starforge.sources.feeds import read_feed
from starforge.streaming.compaction import LiveTable, first_events, newest_matches
from tests.helpers import data_root, rows_of_spark


@pytest.mark.parametrize("feed,time,make,resolve", [
    ("cur_match_events", "received_at", LiveTable.of_events, first_events),
    ("cur_matches", "updated_at", LiveTable.of_matches, newest_matches)])
def test_compacted_table_equals_all_deliveries(spark, monkeypatch, feed, time, make, resolve):
    rows = read_feed(spark, data_root("odd"), feed)
    want = rows_of_spark(resolve(rows).select(*rows.columns))
    path = tempfile.mkdtemp(prefix="live-table-")
    table = make(spark, path)
    assert table.read().count() == 0 and not table.compact()
    cuts = ["2000-01-01", "2026-06-20", "2026-07-01", "2100-01-01"]
    late_first = list(zip(cuts, cuts[1:]))[::-1]
    for since, until in [*late_first, late_first[0]]:
        table.append(rows.where((F.col(time) >= since) & (F.col(time) < until)))
    reader, files = table.read(), table.file_count()
    assert rows_of_spark(reader) == want

    # The run stops after it wrote the new files, before it switches readers over.
    stopped = make(spark, path)
    with monkeypatch.context() as m:
        m.setattr(storage, "write_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            stopped.compact()
    assert rows_of_spark(table.read()) == want

    # A delivery that arrives during compaction stays.
    other, publish = make(spark, path), table._publish
    with monkeypatch.context() as m:
        def late(*state):
            m.setattr(table, "_publish", publish)
            other.append(rows.limit(1))
            return publish(*state)
        m.setattr(table, "_publish", late)
        assert table.compact()
    assert rows_of_spark(reader) == rows_of_spark(table.read()) == want
    assert table.compact() and not table.compact()
    assert table.file_count() < files

    left = table.remove_superseded()
    assert rows_of_spark(table.read()) == want
    # Only what the other writers made is left, and each removes its own.
    assert {n for n in left if n.startswith("parts/")} == {n for t in (stopped, other) for n in t._made if n.startswith("parts/")}
    stopped.remove_superseded()
    assert other.remove_superseded() == [] and rows_of_spark(table.read()) == want
