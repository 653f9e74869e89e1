"""Languages, spelling variants and clusters against brute force and held-out accuracy."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from starforge.llm import centroids, language, spelling
from starforge.llm.metric_tree import whole_vectors
from starforge.llm.tables import read_table


def _table(spark, scale, name):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), name)


# ---------------------------------------------------------------- languages
# Made-up texts for the test.
KNOWN = [("the house and the garden", "en"), ("the cat and a dog", "en"), ("das haus und der garten", "de"),
         ("die katze und ein hund", "de"), ("lost", None), (None, "en"), ("", "de")]
ODD = [(1, "THE dog, the House!", "en"), (2, "ein Haus und Garten", "de"), (3, None, "und"), (4, "12 + ½ %", "und"), (5, "", "und"),
       (6, "gartenhaus", "de"), (7, "漢字", "en"), (8, "the " * 100_000, "en"), (None, "und", "de"), (1, "THE dog, the House!", "en")]


def test_languages_of_odd_texts(spark):
    model = language.fit_language_model(spark.createDataFrame(KNOWN, "text string, lang string"))
    docs = spark.createDataFrame([(*r[:2], "clash", 0.5) for r in ODD], "doc_id long, text string, lang_pred string, score double")
    found = language.identify_languages(docs, model).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.lang_pred) for r in found), key=key) == sorted(((r[0], r[2]) for r in ODD), key=key)
    assert all((r.score == 0) if r.lang_pred == "und" else 0.5 <= r.score <= 1 for r in found)
    assert language.identify_languages(docs.limit(0), model).count() == 0
    none = language.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(docs, none).collect()} == {"und"}


def test_languages_of_held_out_documents(spark):
    docs = _table(spark, "sf0.01", "documents")
    aside = language.held_out(docs["doc_id"])
    model = language.fit_language_model(docs.where(~aside))
    told = language.identify_languages(docs.where(aside), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL").collect()
    assert len(told) > 200 and sum(r.lang == r.lang_pred for r in told) >= 0.98 * len(told)


# ---------------------------------------------------------- spelling variants
def _one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def _variants(counts, ratio=10):
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if _one_apart(w, v)]
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        rows[w] = (n, len(near), form if form and counts[form] >= ratio * n else None)
    def root(w):
        return root(rows[w][2]) if rows[w][2] else w
    return {(w, form, root(w), n, near, counts[form] if form else None) for w, (n, near, form) in rows.items()}


def test_spelling_variants_equal_all_pairs(spark):
    texts = _table(spark, "sf0.001", "documents").limit(60)
    uses = spelling.letter_runs(texts, 5)
    counts = {w: n for w, n in Counter(r.word for r in uses.collect()).items() if n >= 2}
    found = spelling.spelling_variants(uses, 5).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(counts) > 300 and {tuple(r) for r in found} == _variants(counts) and len(found) == len(counts)


def test_spelling_variants_of_odd_words(spark):
    # Made up: doubled letters, a chain of forms, ties, a very long word, letters outside the basic plane.
    uses = {"aaaaaaa": 3, "aaaaaaaa": 40, "aaaaaaab": 400, "aaaaaabb": 5000, "bookkeeper": 50, "bokkeeper": 2, "bookeeper": 2,
            "xyzxyzx": 20, "xyzxyzy": 20, "xyzxyzz": 2, "é" * 9: 2, "é" * 8 + "e": 30, "ab" * 3000: 3, "ab" * 3000 + "c": 30,
            "🎉🎊" * 4: 2, "🎉🎊" * 3 + "🎉x": 25, "short": 90, "singular": 1}
    rows = spark.createDataFrame([(w, n) for w, n in uses.items()], "word string, n int")
    each = rows.selectExpr("word", "explode(sequence(1, n)) AS id").unionByName(spark.sql("SELECT CAST(NULL AS string) AS word, 1 AS id"))
    found = spelling.spelling_variants(each).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert {tuple(r) for r in found} == _variants({w: n for w, n in uses.items() if len(w) >= 7 and n >= 2})
    assert {r.word: r.root for r in found}["aaaaaaa"] == "aaaaaabb"
    assert spelling.spelling_variants(each.limit(0)).count() == 0


def test_letter_runs_are_maximal_and_lower_only_ascii(spark):
    docs = spark.createDataFrame([(1, "Überfluß ÀBCDEFG_hijklmn 1abcdefg2 abc"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Überfluß", "Àbcdefg", "hijklmn", "abcdefg"]


# ------------------------------------------------------------------- clusters
def _clusters(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [list(map(int, vectors[i])) for i in order]
    def assign():
        out = {}
        for i, v in vectors.items():
            out[i] = min((sum((int(a) - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centres))
        return out
    for _ in range(rounds):
        members = {}
        for i, (_, k) in assign().items():
            members.setdefault(k, []).append(vectors[i])
        for k, own in members.items():
            centres[k] = [int(sum(map(int, column))) // len(own) for column in zip(*own)]
    return assign(), centres


@pytest.mark.parametrize("clusters", [5, 16, 400])
def test_clusters_equal_plain_search(spark, clusters):
    table = whole_vectors(_table(spark, "sf0.01", "embeddings").limit(300))
    vectors = {r.vec_id: r.vector for r in table.collect()}
    wanted, centres = _clusters(vectors, clusters, 2)
    inertia = Counter()
    for distance, k in wanted.values():
        inertia[k] += distance
    found = centroids.cluster_vectors(table, clusters, 2).collect()
    assert len(found) == len(vectors)
    for r in found:
        assert (r.distance, r.cluster) == wanted[r.vec_id]
        assert (r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_centroids_are_skipped_and_ties_go_to_the_smaller_number(spark):
    rng = np.random.default_rng(3)
    centres = np.vstack([rng.integers(-50, 50, (200, 8)) + rng.integers(-200, 200, (200, 1)), np.zeros((2, 8), dtype=np.int64)])
    vectors = np.vstack([centres[::-1] + rng.integers(-3, 4, centres.shape), np.zeros((1, 8), dtype=np.int64)])
    search = centroids.CentroidSearch(centres)
    number, distance = search.nearest(vectors)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert search.compared < every.size / 5
    same = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert {(r.cluster, r.distance) for r in centroids.cluster_vectors(same, 2).collect()} == {(0, 0)}
    assert centroids.cluster_vectors(same.limit(0)).count() == 0
