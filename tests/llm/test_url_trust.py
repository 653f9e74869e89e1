"""Trust and distrust spread until they have settled, however far the links go."""

import numpy as np

from starforge.llm import url_trust


def test_distrust_runs_along_a_long_chain_of_links(spark):
    # Made up: each host links to the next one, and the last one to a blocked host.
    hosts = [*(f"h{i}.net" for i in range(12)), "bad.com"]
    pages = [(i, f"http://{h}/", f'<a href="http://{n}/">x</a>') for i, (h, n) in enumerate(zip(hosts, hosts[1:]))]
    df = spark.createDataFrame([*pages, (99, "http://bad.com/de/", "")], "page_id long, url string, html string")
    assert {r.verdict for r in url_trust.judge(df).collect()} == {"block"}


def test_spread_equals_the_solved_equations(spark):
    links = {("a", "b"): 1, ("b", "c"): 2, ("b", "a"): 1, ("c", "a"): 1, ("c", "d"): 3, ("e", "a"): 1}
    names = "abcde"
    m = np.zeros((5, 5))
    for (s, t), w in links.items():
        m[names.index(s), names.index(t)] = w
    rows = lambda x: x / np.maximum(x.sum(axis=1, keepdims=True), 1)
    solve = lambda x, seed: np.linalg.solve(np.eye(5) - 0.85 * rows(x).T, 0.15 * np.eye(5)[names.index(seed)])
    want = np.stack([solve(m, "a"), solve(m.T, "d")], axis=1)
    found = url_trust.spread(spark.createDataFrame([(*k, w) for k, w in links.items()], "source string, target string, weight long"),
                             spark.createDataFrame([("a", 2.0, 0.0), ("d", 0.0, 1.0)], "host string, trust double, distrust double"))
    got = {r.host: (r.trust, r.distrust) for r in found.collect()}
    assert np.allclose([got.get(h, (0, 0)) for h in names], want, rtol=2e-3)
