"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from starforge.llm import decontaminate, metric_tree, packing, sharding, simhash, token_counts, toxicity, url_trust, warc
from starforge.llm.tables import read_table, tokenizer_file
from starforge.sources.storage import workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tile string, _number long"

# Made up: nulls, empty and blank texts, copies, control strings, odd white space and a very long word.
ODD_TEXTS = [None, "", " \t\n", "one", "One two three four five six.", "One two three four five six.", "Straße ÉTÉ ΣΑΣ 漢字 🎉",
             "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy\x85z\u00a0w", "abc" * 5000, "it's 12,5 % — they're", "the the the the"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None if i % 4 == 0 else "web", 0, "clash", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[4]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _encoded():
    from tokenizers import Tokenizer
    return [t.ids for t in Tokenizer.from_file(tokenizer_file(packing.VOCABULARY)).encode_batch(
        [t or "" for t in ODD_TEXTS], add_special_tokens=False)]


def test_token_counts_equal_the_tokenizer(docs, empty):
    found = token_counts.count_tokens(docs, tokenizer_file(token_counts.VOCABULARY)).collect()
    want = _encoded()
    assert len(found) == len(ODD_TEXTS) + 1
    for r in found:
        assert (r.n_tokens, r.n_bytes) == (len(want[r.doc_id]), len((ODD_TEXTS[r.doc_id] or "").encode()))
        assert r.over_limit == (r.n_tokens > 2048)
    assert token_counts.count_tokens(empty, tokenizer_file(token_counts.VOCABULARY)).count() == 0


def test_packing_round_trip(docs, empty):
    rows = packing.pack(docs, tokenizer_file(packing.VOCABULARY), capacity=64).collect()
    want = [ids + [1] for ids in _encoded()]
    pieces = [(i, k // 64, k, len(w[k:k + 64]), zlib.crc32(np.array(w[k:k + 64], dtype="<u4").tobytes()))
              for i, w in [*enumerate(want), (4, want[4])] for k in range(0, len(w), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(pieces)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(empty, tokenizer_file(packing.VOCABULARY)).count() == 0


def test_packing_plan_finds_exact_complements():
    plan = packing.PackingPlan({10: 2, 7: 1, 3: 1, 5: 1, 4: 1, 1: 1, 6: 1, 2: 2}, 10)
    assert plan.sequences == 5 and sum(len(r) for r in plan.runs.values()) >= 8


def test_shards_are_even_and_stratified(spark, docs, empty):
    rows = sharding.shard_documents(docs, shards=4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        text = (ODD_TEXTS[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    many = spark.range(1600).selectExpr("id AS doc_id", "'x' AS text", "if(id % 4 = 0, 'b', 'a') AS source")
    mixed = sharding.shard_documents(many).join(many.select("doc_id", "source"), "doc_id").groupBy("shard", "source").count()
    assert {(r.source, r["count"]) for r in mixed.collect()} == {("a", 75), ("b", 25)}
    assert sharding.shard_documents(empty).count() == 0


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    sample = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("doc_id", "text")
    texts = sample.union(docs.selectExpr("doc_id + 100000", "text")).distinct()
    marks = {r.doc_id: _simhash(r.text) for r in texts.collect()}
    group = {i: i for i in marks}
    for i in sorted(marks):
        for j in sorted(marks):
            if i < j and (marks[i] ^ marks[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = simhash.near_duplicates(texts, tile_rows=16).collect()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found} == {(i, marks[i], group[i]) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_first_of_group(docs).columns == docs.columns


def test_contamination_equals_sliding_windows(spark, docs, empty):
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (2, passage), (3, "One TWO"), (4, None), (5, "..."), (None, "the the"), (10, "two three")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {100: f"start {passage} end", 101: " ".join(passage.split()[:12]), 102: passage[5:], 103: "w1 " * 30}
    texts |= {i: t for i, t in enumerate(ODD_TEXTS)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in decontaminate.contamination(rows, benchmark).collect():
        own, hit, ids = words(texts[r.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            for j in range(len(w) - n + 1 if n else 0):
                for k in range(len(own) - n + 1):
                    if own[k:k + n] == w[j:j + n]:
                        hit.update(range(k, k + n))
                        ids.add(item)
        ids = sorted(str(i) for i in ids - {None})
        assert (r.n_words, r.n_hit, r.n_items) == (len(own), len(hit), len(ids)), texts[r.doc_id]
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_nearest_vectors_equal_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(0, 0.2, 8)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}  # ties
    odd = [(899, []), (900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, vectors[0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    whole = metric_tree.whole_vectors(df)
    stored = {r.vec_id: np.array(r.vector) for r in whole.collect()}
    assert stored.keys() == vectors.keys()
    found = metric_tree.nearest_vectors(whole, whole.where("vec_id % 20 = 0")).collect()
    for q in range(0, 330, 20):
        best = sorted((-int(v @ stored[q]), i) for i, v in stored.items() if i != q)[:20]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [
            (k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert metric_tree.nearest_vectors(whole.limit(0), whole.limit(0)).count() == 0


def test_small_metric_tree_pages_stay_exact():
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.integers(-40, 40, (500, 6)), np.ones((100, 6), dtype=int)])
    tree = metric_tree.MetricTree(np.arange(600), vectors, page_vectors=16)
    queries, ids, scores = tree.search(np.arange(50), vectors[:50], 10)
    for q in range(50):
        best = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:10]
        assert sorted(zip(-scores[queries == q], ids[queries == q])) == best


def test_archives_round_trip(spark):
    big, other = "é<p>" * 60, "b" * 120
    pages = {5: big, 2: big, 9: big, 3: "short", 4: "short", 6: None, 7: "", 8: other}
    rows = [(k, "http://a.example/x y\n" if k == 5 else None, t, "clash") for k, t in pages.items()]
    df = spark.createDataFrame(rows, "key long, url string, payload string, digest string")
    out = workspace(spark, "archive-test", os.urandom(8).hex())
    manifest = warc.write_archives(df, out, file_bytes=600)
    assert manifest.count() > 1
    found = {r.key: tuple(r)[1:] for r in warc.read_archives(manifest, out).collect()}
    for key, text in pages.items():
        data = (text or "").encode()
        first = min(k for k, t in pages.items() if (t or "") == (text or ""))
        revisit = len(data) >= 100 and first != key
        assert found[key] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None)
    out = workspace(spark, "archive-test", os.urandom(8).hex())
    assert warc.read_archives(warc.write_archives(df.limit(0), out), out).count() == 0


def test_equal_pages_give_equal_archives(spark):
    rows = [(i, f"http://a.example/{i}", f"page {i % 40} " * 30) for i in range(400)] + [(7, "http://a.example/7", "again")] * 2 + [(None, None, "x")]
    names = {}
    for width, order in (("3", rows), ("11", rows[::-1])):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", width)
        out = workspace(spark, "archive-twice", os.urandom(8).hex())
        manifest = warc.write_archives(spark.createDataFrame(order, "key long, url string, payload string").repartition(int(width)), out,
                                       file_bytes=4000, part_bytes=20_000)
        spark.conf.set("spark.sql.shuffle.partitions", before)
        store, base = warc._file_system(f"{out}/archives")
        names[width] = {r.file: store.open_input_stream(f"{base}/{r.file}", compression=None).read() for r in manifest.collect()}
    assert len(names["3"]) > 4 and names["3"] == names["11"]


def test_url_rules_and_spreading_trust(spark):
    link = '<a href="http://{}/">x</a>'.format
    pages = [(1, "http://A.org/x", link("friend.net")), (2, "http://bad.com/de/1", None), (3, "http://friend.net/", ""),
             (4, "http://fan.net/q?x#y", link("bad.com") * 2), (5, None, None), (6, "no scheme", "x"), (7, "x://s.example.org/es/?q", ""),
             (8, "http://example.org/en/12", ""), (9, "http://notorg/", ""), (1, "http://A.org/x", link("friend.net"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(df).collect()}
    assert found == {1: ("a.org", "/x", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"),
                     3: ("friend.net", "/", None, "allow"), 4: ("fan.net", "/q", None, "block"), 5: ("", "", None, "allow"),
                     6: ("", "", None, "allow"), 7: ("s.example.org", "/es/", "example.org/es/", "block"),
                     8: ("example.org", "/en/12", "example.org/en/1", "block"), 9: ("notorg", "/", None, "allow")}
    assert url_trust.judge(df.limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, docs, empty):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score_documents(table, labels).select("doc.doc_id", "toxicity").join(labels, "doc_id")
    rows = scored.where(toxicity.held_out(scored["doc_id"]) & scored["toxic"].isNotNull()).select("toxicity", "toxic").collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) >= 0.95 * len(rows)
    assert toxicity.score_documents(docs, labels).where("toxicity BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.score_documents(docs, labels.limit(0)).where("rejected").count() == 0
    assert toxicity.drop_toxic(empty, labels).columns == empty.columns
    clashing = docs.selectExpr("*", "doc_id AS toxic", "'mine' AS toxicity", "7 AS rejected", "1 AS id", "2 AS doc", "3 AS fitted")
    kept = toxicity.drop_toxic(clashing, labels)
    assert kept.columns == clashing.columns
    assert {(r.toxicity, r.rejected, r.toxic == r.doc_id) for r in kept.collect()} == {("mine", 7, True)}


def test_toxicity_equals_a_plain_convolution():
    # Made-up texts for the test.
    texts = ["you vile toad", "a calm day", "vile vile words", "the calm sea and sky", "toad", "", None, "unseen things only"]
    model = toxicity.ConvClassifier(epochs=2).fit([t or "" for t in texts[:4]] * 4, np.array([1, 0, 1, 0] * 4))
    def plain(text):
        vectors = [sum((model.table[p] for p in toxicity.word_pieces(w)), np.zeros(model.dim)) for w in (text or "").lower().split()]
        vectors += [np.zeros(model.dim)] * 3
        tops = []
        for width, kernel in enumerate(model.kernels, 1):
            spans = [np.concatenate(vectors[i:i + width]) for i in range(len(vectors) - 2)]
            tops += list(np.max([s @ kernel for s in spans], axis=0))
        return 1 / (1 + np.exp(-(np.tanh(np.array(tops) + model.shift) @ model.out + model.bias[0])))
    assert np.allclose(model.scores(texts), [plain(t) for t in texts], atol=1e-5)
