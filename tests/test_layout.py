"""Goals stored in tiles can be read in part; references between feeds equal a plain join of all columns."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starforge.plans import clustered
from starforge.plans.measures import with_attributes
from starforge.plans.model import StarModel
from starforge.sources import references
from tests.helpers import assert_same, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_both_slicers_skip_files(spark, scale):
    model = StarModel.open(spark, data_root(scale))
    goals = with_attributes(model, model.fact_goals, clustered.SLICERS)
    found = clustered.clustered_facts.on_model(model).collect()
    for slicer in clustered.SLICERS:
        rows = [r for r in found if r.slicer == slicer]
        want = {str(r[0]): r[1] for r in goals.groupBy(slicer).count().collect()}
        assert {r.value: r.goals for r in rows} == want
        assert sum(r.files_read / r.files for r in rows) / len(rows) <= 0.4


def test_files_read_are_those_whose_range_holds_the_value(spark):
    # A third of the rows share one year and one team.
    rows = spark.range(3000).select(F.col("id").alias("goal_key"), F.when(F.col("id") % 3 == 0, 1990).otherwise(1930 + F.col("id") % 89).alias("year"),
                                    F.when(F.col("id") % 3 == 0, "Überland").otherwise(F.concat(F.lit("team "), F.col("id") % 53)).alias("team_name"))
    path = tempfile.mkdtemp(prefix="tiles-") + "/goals"
    clustered.store_tiled(rows, path, clustered.SLICERS, "goal_key")
    stored = spark.read.parquet(path)
    assert sorted(stored.select(*rows.columns).collect()) == sorted(rows.collect())
    files = {}
    for r in stored.select("_metadata.file_path", "year", "team_name").collect():
        files.setdefault(r.file_path, []).append((str(r.year), r.team_name))
    assert len(files) >= 16 and max(map(len, files.values())) <= 3000 / 32
    for r in clustered.slicer_reads(stored).collect():
        at = clustered.SLICERS.index(r.slicer)
        ranges = [(min(x[at] for x in f), max(x[at] for x in f)) for f in files.values()]
        assert (r.files, r.files_read) == (len(files), sum(a <= r.value <= b for a, b in ranges))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_references_equal_a_join_of_all_columns(spark, scale):
    assert_same(references.feed_references(spark, data_root(scale)), duck(data_root(scale)), references.FEED_REFERENCES_SQL)


def test_references_of_small_tables(spark):
    tables = {"a": spark.createDataFrame([("x", None), ("x", None), ("", None), (None, None)], "t string, empty string"),
              "b": spark.createDataFrame([("x", None, 1), ("x", 1, None), ("", 2, 2), ("É", 3, 3)], "u string, n bigint, m bigint")}
    found = {tuple(r) for r in references.column_references(tables).collect()}
    # The two rows with "x" in b differ only in where their null stands.
    assert found == {("a", "t", "b", "u", 3, 3, False)}
