"""Exact top-k inner products by best-first search in M-trees.

Every vector lies in one tree of bounded size.  Trees are cut by the distance to a
few shared pivots, and each is built once.  A query first searches the tree where
it would lie itself; what it finds there rules out most of the others.

A tree's pages hold a pivot, the
radius that covers all vectors below it, and its distance to the pivot above.
Giving every vector one more component, so that all have the same length, turns
the highest inner product into the nearest neighbour, where the triangle
inequality holds.  Pages are opened nearest first, and the search ends when no
page can hold a better vector.  Stored parent distances rule out pivots and
vectors before their own distance is computed.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.operators.keys import pin, positions_within

# Components in a tree, which bounds the memory that it takes: 8,192 vectors of 64.
TREE_COMPONENTS = 1 << 19
PAGE_VECTORS = 2048
FANOUT = 8
PIVOTS = 256
QUERIES_AT_ONCE = 1 << 16
TOP = 20
_SEARCHED_TOGETHER = 64
QUERY_STEP = 20
SCALE = 64
_SLACK = 1e-6


@dataclass
class Page:
    """A node: a leaf's vectors in order of their distance to the pivot, else the pages below it."""

    pivot: np.ndarray
    radius: float
    to_parent: float
    distances: np.ndarray | None = None
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None
    below: list[Page] | None = None


class MetricTree:
    """An M-tree over integer vectors, searched for the highest inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_vectors: int = PAGE_VECTORS):
        self._ids, self._vectors = ids, vectors.astype(np.float64)
        squares = (self._vectors ** 2).sum(axis=1)
        self.longest = float(squares.max())
        self._points = np.column_stack([self._vectors, np.sqrt(self.longest - squares)])
        self._page_vectors = page_vectors
        self.root = self._page(np.arange(len(ids)), self._points[0], self._points[0])

    def _page(self, rows: np.ndarray, pivot: np.ndarray, parent: np.ndarray) -> Page:
        distances = np.linalg.norm(self._points[rows] - pivot, axis=1)
        page = Page(pivot, float(distances.max()), float(np.linalg.norm(pivot - parent)))
        if len(rows) <= self._page_vectors:
            order = np.argsort(distances, kind="stable")
            page.distances, page.ids, page.vectors = distances[order], self._ids[rows[order]], self._vectors[rows[order]]
            return page
        pivots = self._points[rows[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
        nearest = np.argmin([np.linalg.norm(self._points[rows] - p, axis=1) for p in pivots], axis=0)
        groups = [rows[nearest == g] for g in range(FANOUT)]
        if max(map(len, groups)) == len(rows):  # equal vectors can't be told apart by distance
            groups = np.array_split(rows, FANOUT)
        page.below = [self._page(g, p, pivot) for g, p in zip(groups, pivots) if len(g)]
        return page

    def search(self, query_ids: np.ndarray, queries: np.ndarray, top: int,
               least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers (from 0), vector ids and scores of each query's ``top`` highest inner products.

        Ties go to smaller vector ids, and no query finds its own id.  With
        ``least``, scores below a query's own value there are of no interest.  The
        queries share one best-first order, each dropping out of pages beyond
        its own reach, so a page is multiplied with all queries that need it.
        """
        queries = queries.astype(np.float64)
        points = np.column_stack([queries, np.zeros(len(queries))])
        lengths = (queries ** 2).sum(axis=1) + self.longest
        least = np.full(len(queries), -np.inf) if least is None else least.copy()
        reach = np.sqrt(np.maximum(lengths - 2 * least, 0.0)) + _SLACK
        best = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        away = np.linalg.norm(points - self.root.pivot, axis=1)
        pages = [(0.0, 0, np.zeros(len(queries)), away, self.root)]
        opened = 1
        while pages:
            _, _, bounds, away, page = heapq.heappop(pages)
            near = np.flatnonzero(bounds <= reach)
            if not len(near):
                continue
            if page.below is None:
                # Only vectors about as far from the pivot as a query can be in its reach.
                first = np.searchsorted(page.distances, (away[near] - reach[near]).min())
                last = np.searchsorted(page.distances, (away[near] + reach[near]).max(), side="right")
                scores = page.vectors[first:last] @ queries[near].T
                ids = page.ids[first:last]
                scores[ids[:, None] == query_ids[near]] = -np.inf
                enough = least[near]
                if len(scores) > top:
                    enough = np.maximum(enough, np.partition(scores, -top, axis=0)[-top])
                row, column = np.nonzero((scores >= enough) & (scores > -np.inf))
                found = (near[column], ids[row], scores[row, column])
                best = tuple(map(np.concatenate, zip(best, found)))
                order = np.lexsort((best[1], -best[2], best[0]))
                best = tuple(x[order] for x in best)
                rank = np.arange(len(order)) - np.searchsorted(best[0], best[0])
                full = best[0][rank == top - 1]
                least[full] = best[2][rank == top - 1]
                reach[full] = np.sqrt(np.maximum(lengths[full] - 2 * least[full], 0.0)) + _SLACK
                best = tuple(x[rank < top] for x in best)
                continue
            for child in page.below:
                if (np.abs(away[near] - child.to_parent) - child.radius > reach[near]).all():
                    continue
                child_away = np.linalg.norm(points - child.pivot, axis=1)
                child_bounds = np.where(bounds <= reach, np.maximum(child_away - child.radius, 0.0), np.inf)
                heapq.heappush(pages, (float(child_bounds.min()), opened, child_bounds, child_away, child))
                opened += 1
        return best


@dataclass
class Layout:
    """Where all trees lie: shared pivots, and each tree's range of distances to its own pivot."""

    longest: float
    pivots: np.ndarray
    trees: pd.DataFrame | None = None

    def away(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Distance of each vector, stored or asked for, to each pivot."""
        rest = self.longest - (vectors ** 2).sum(axis=1) if stored else np.zeros(len(vectors))
        points = np.column_stack([vectors, np.sqrt(np.maximum(rest, 0.0))])
        return np.column_stack([np.linalg.norm(points - p, axis=1) for p in self.pivots])

    def gaps(self, away: np.ndarray) -> np.ndarray:
        """The least distance that a vector of each tree can have to each query."""
        own = away[:, self.trees["pivot"]]
        return np.maximum(np.maximum(own - self.trees["most"].to_numpy(), self.trees["least"].to_numpy() - own), 0.0)

    def home(self, queries: np.ndarray) -> np.ndarray:
        """The tree of each query's nearest pivot in which the query would lie, or nearly."""
        away = self.away(queries, stored=False)
        elsewhere = self.trees["pivot"].to_numpy() != away.argmin(axis=1)[:, None]
        return self.trees["tree"].to_numpy()[np.where(elsewhere, np.inf, self.gaps(away)).argmin(axis=1)]

    def others(self, queries: np.ndarray, least: np.ndarray, home: np.ndarray) -> list[np.ndarray]:
        """The trees but ``home`` that may hold a score of at least ``least`` for each query."""
        reach = np.sqrt(np.maximum((queries ** 2).sum(axis=1) + self.longest - 2 * least, 0.0)) + _SLACK
        trees = self.trees["tree"].to_numpy()
        open_to = (self.gaps(self.away(queries, stored=False)) <= reach[:, None]) & (trees != home[:, None])
        return [trees[row] for row in open_to]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array, the shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors):
        row[:len(v)] = v
    return rows


def _lay_out(vectors: DataFrame, rows: int, width: int, longest: float, tree_vectors: int) -> tuple[Layout, DataFrame]:
    """The layout of all trees, and the vectors with the number of their tree."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, -(-rows // tree_vectors))).toPandas()
    some = np.unique(_matrix(sample["vector"], width), axis=0)
    layout = Layout(longest, np.column_stack([some, np.sqrt(longest - (some ** 2).sum(axis=1))]))

    @F.pandas_udf("pivot int, away double")
    def place(own: pd.Series) -> pd.DataFrame:
        away = layout.away(_matrix(own, width), stored=True)
        return pd.DataFrame({"pivot": away.argmin(axis=1).astype(np.int32), "away": away.min(axis=1)})

    placed = positions_within(vectors.withColumn("place", place("vector")).select("vec_id", "vector", "place.*"), ["pivot"], ["away", "vec_id"], "at")
    ring = F.floor((F.col("at") - 1) / tree_vectors)
    dealt = placed.select("vec_id", "vector", "pivot", "away", (ring * PIVOTS + F.col("pivot")).cast("long").alias("tree"))
    trees = dealt.groupBy("tree").agg(F.first("pivot").alias("pivot"), F.min("away").alias("least"), F.max("away").alias("most"))
    return Layout(longest, layout.pivots, trees.toPandas()), dealt


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = TOP, tree_components: int = TREE_COMPONENTS) -> DataFrame:
    """The ``top`` highest inner products of each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and vector (array of long); of vectors of unequal
    length, the shorter count as filled up with zeros.  Ties go to the smaller
    vec_id; a query never finds its own vec_id.  Rows
    repeated in full count once; fewer candidates give fewer rows.  Scores are
    exact while they stay under 2^53.

    A task holds one tree and at most about ``QUERIES_AT_ONCE`` queries.  The driver
    keeps up to ``PIVOTS`` vectors and three numbers for each tree.
    """
    stored, asked = vectors.select("vec_id", "vector").distinct(), queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows, width, longest = stored.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    asks, widest = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not rows or not asks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, widest, 1)
    layout, dealt = _lay_out(stored, rows, width, longest, max(top + 1, tree_components // width))
    parts = -(-asks // QUERIES_AT_ONCE)

    def build(own: pd.DataFrame) -> pd.DataFrame:
        tree = MetricTree(own["vec_id"].to_numpy(), _matrix(own["vector"], width))
        return pd.DataFrame({"tree": own["tree"].iloc[:1], "pages": [pickle.dumps(tree)]})

    trees = pin(dealt.select("tree", "vec_id", "vector").groupBy("tree").applyInPandas(build, "tree long, pages binary"))
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    @F.pandas_udf("long")
    def home(vector: pd.Series) -> pd.Series:
        return pd.Series(layout.home(_matrix(vector, width)))

    @F.pandas_udf("array<long>")
    def others(vector: pd.Series, least: pd.Series, searched: pd.Series) -> pd.Series:
        return pd.Series(layout.others(_matrix(vector, width), least.to_numpy(), searched.to_numpy()))

    def search(tree: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"row": [], "query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        pages = pickle.loads(tree["pages"].iloc[0]) if len(asking) else None
        for at in range(0, len(asking), _SEARCHED_TOGETHER):
            some = asking.iloc[at:at + _SEARCHED_TOGETHER]
            numbers, ids, scores = pages.search(some["query_id"].to_numpy(), _matrix(some["vector"], width), top, some["least"].to_numpy())
            found.append(pd.DataFrame({"row": some["row"].to_numpy()[numbers], "query_id": some["query_id"].to_numpy()[numbers],
                                       "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found)

    def searched(asking: DataFrame) -> DataFrame:
        return (trees.groupBy("tree", "part").cogroup(asking.groupBy("tree", "part"))
                .applyInPandas(search, "row long, query_id long, vec_id long, score long"))

    nothing = F.lit(float("-inf"))
    asked = pin(asked.select(F.monotonically_increasing_id().alias("row"), "query_id", "vector", home("vector").alias("home"))
                .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")))
    first = pin(searched(asked.select("row", "query_id", "vector", "part", F.col("home").alias("tree"), nothing.alias("least"))))
    known = first.groupBy("row").agg(F.when(F.count(F.lit(1)) >= top, F.min("score").cast("double")).alias("least"))
    rest = asked.join(known, "row", "left").withColumn("least", F.coalesce("least", nothing))
    second = searched(rest.select("row", "query_id", "vector", "part", F.explode(others("vector", "least", "home")).alias("tree"), "least"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(second).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with each component x as floor(scale * x).

    Vectors that are null, without components or with a null or non-finite
    component are left out, and so are rows without a vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select("vec_id", scaled.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most similar embeddings of every twentieth vec_id, searched among all."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
