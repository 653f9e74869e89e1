"""Measures, report and analytics queries equal their reference SQL."""

import pytest

from starforge.plans import analytics, measures, model, reports
from starforge.plans.report_sql import REPORT_SQL, query_sql
from tests.helpers import assert_same, data_root, duck


def job(name):
    for mod in (measures, reports, analytics, model):
        fn = getattr(mod, name, None)
        if fn is not None and hasattr(fn, "on_model"):
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_query_matches_reference_sql(spark, scale, name):
    root = data_root(scale)
    assert_same(job(name)(spark, root), duck(root, model.StarModel.open(spark, root)), query_sql(name))


def test_awards_of_other_editions_are_left_out(spark):
    from starforge.plans.model import StarModel
    # Made-up awards for the test.
    tables = {"manual_awards": spark.createDataFrame([("Golden Ball", "Ann", "Rep. of Kestria", "GC-2026"), ("Golden Boot", "Bo", "Kestria Republic", "GC-2022"),
                                                      ("Golden Glove", "Cy", "Nowhere", "GC-2026")], "award_name string, player_name string, team_name string, tournament_id string"),
              "dim_team": spark.createDataFrame([(1, "Kestria Republic")], "team_key long, team_name string")}
    model = StarModel.from_published(spark, data_root("sf0.001"), tables)
    assert [tuple(r) for r in reports.edition_awards.on_model(model).collect()] == [("Golden Ball", "Ann", "Kestria Republic", "GC-2026")]
