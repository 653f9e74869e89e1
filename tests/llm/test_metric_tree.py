"""Searches over many small trees equal all products, and leave out trees that can't hold a result."""

import numpy as np

from starforge.llm import metric_tree


def _groups(spark):
    """Vectors around a few distant centres; a third are equal, and some are shorter than the rest."""
    rng = np.random.default_rng(4)
    centres = 1000 * np.vstack([np.eye(6), -np.eye(6)]).astype(int)
    rows = {i: (centres[i % 12] + rng.integers(-9, 10, 6)).tolist() for i in range(400)}
    rows |= {i: rows[0] for i in range(400, 600)}
    rows |= {600: [5], 601: [1000, 3, 1], 602: [0] * 6}
    return rows, spark.createDataFrame([*rows.items(), (7, rows[7])], "vec_id long, vector array<long>")


def test_many_trees_equal_all_products(spark):
    rows, table = _groups(spark)
    whole = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows.items()}
    found = metric_tree.nearest_vectors(table, table.where("vec_id % 20 = 0 OR vec_id > 599"), top=5, tree_components=6 * 30).collect()
    assert {r.query_id for r in found} == {q for q in rows if q % 20 == 0 or q > 599}
    for q in {r.query_id for r in found}:
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [(k, i, -s) for k, (s, i) in enumerate(best, 1)]


def test_whole_trees_are_left_out(spark):
    rows, table = _groups(spark)
    stored = table.where("vec_id < 600").distinct()
    longest = max(float(np.square(rows[i]).sum()) for i in range(600))
    layout, dealt = metric_tree._lay_out(stored, 600, 6, longest, 30)
    placed = {r.vec_id: r.tree for r in dealt.collect()}
    assert len(placed) == dealt.count() == 600 and len(set(placed.values())) == len(layout.trees) >= 20
    assert max(list(placed.values()).count(t) for t in set(placed.values())) <= 30
    queries = np.array([rows[i] for i in range(1, 12)], dtype=float)
    products = queries @ np.array([rows[i] for i in range(600)]).T
    least = np.sort(products, axis=1)[:, -5]
    opened = layout.others(queries, least, layout.home(queries))
    assert sum(map(len, opened)) < 0.5 * len(queries) * len(layout.trees)
    for q, trees in enumerate(opened):
        assert {placed[i] for i in np.flatnonzero(products[q] >= least[q])} <= {*trees, layout.home(queries)[q]}
