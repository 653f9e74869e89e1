"""Every feed row of a build is accounted for."""

import pytest

from starforge.plans import reconcile
from starforge.plans.model import StarModel
from tests.helpers import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expected_rows_are_loaded(spark, scale):
    model = StarModel.open(spark, data_root(scale))
    found = {(r.table_name, r.source): r for r in reconcile.load_reconciliation.on_model(model).collect()}
    assert set(found) == set(reconcile.LOADS)
    for load, r in found.items():
        assert r.expected_rows == r.loaded_rows, r
        assert r.raw_rows == r.repeated_rows + r.out_of_scope_rows + r.unresolved_rows + r.expected_rows, r
    feed = model.raw["hist_goals"]
    goals = found["fact_goals", "historical"]
    assert (goals.raw_rows, goals.repeated_rows) == (feed.count(), feed.count() - feed.select("goal_id").distinct().count())
