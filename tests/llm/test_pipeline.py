"""The corpus pipeline on a small corpus: what must go goes, clean documents stay, odd rows do no harm."""

import os

import pytest

import corpus_pipeline
from starforge.llm import decontaminate, simhash
from starforge.llm.tables import read_table
from starforge.sources.storage import workspace

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark):
    """A sample of documents with planted copies, a planted passage and odd rows, beside its labels and benchmark."""
    given = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = workspace(spark, "pipeline-test", os.urandom(8).hex())
    benchmark = read_table(spark, given, "benchmark")
    passage = benchmark.where("size(split(text, ' ')) >= 20").orderBy("item_id").first()["text"]
    # Made up for the test: a text and its copy, a benchmark passage, and empty, null and blank texts.
    tale = " ".join(f"harbour{i} lantern{i % 7} meadow{i % 11}" for i in range(80))
    planted = [(900001, tale, "en", "web", 1), (900002, tale, None, None, None), (900003, passage, "en", "web", 1),
               (900004, None, "en", "web", 0), (900005, "", "en", "web", 0), (900006, " \n", "en", "web", 2)]
    docs = read_table(spark, given, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    docs.unionByName(spark.createDataFrame(planted, DOCS)).write.parquet(f"{folder}/documents.parquet")
    read_table(spark, given, "labels").write.parquet(f"{folder}/labels.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_drops_copies_and_passages_and_packs_the_rest(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    kept = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert 900001 in kept and 900002 not in kept and 900003 not in kept
    assert len(kept & {900004, 900005, 900006}) <= 1  # texts without words are copies of each other
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, corpus, "labels").collect()}
    assert sum(labels.get(i) == 1 for i in kept) <= 0.02 * len(kept)
    full = packed.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in full) <= 4096


def test_every_stage_but_the_last_keeps_the_columns_and_takes_an_empty_table(spark, corpus):
    docs = read_table(spark, corpus, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, corpus)
        assert out.count() == 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns


def test_rows_without_an_id_and_equal_rows_are_documents_of_their_own(spark):
    # Made up for the test: unrelated texts, an exact copy under the same id, and a benchmark passage without an id.
    one, two, passage = (" ".join(f"{w}{i}" for i in range(60)) for w in ("oak", "elm", "fir"))
    docs = spark.createDataFrame([(None, one), (1, two), (1, two), (None, two), (None, passage), (1, passage)], "doc_id long, text string")
    kept = simhash.keep_first_of_group(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, one), (1, two), (1, passage)], key=str)
    clean = decontaminate.drop_contaminated(docs, spark.createDataFrame([(7, passage)], "item_id long, text string"))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(None, one), (1, two), (1, two), (None, two)], key=str)
