"""Cut-offs per language follow all labelled documents, not the sample that the classifier is fitted on."""

import numpy as np

from starforge.llm import toxicity


def test_thresholds_follow_the_true_mix_of_each_language(spark):
    # Made up: scores of labelled documents; most toxic ones were fitted, and clean ones outnumber them.
    rows = [("en", 1, True, 0.99)] * 90 + [("en", 1, False, 0.6)] * 5 + [("en", 1, False, 0.9)] * 5
    rows += [("en", 0, False, 0.6)] * 400 + [("en", 0, False, 0.1)] * 400
    rows += [("is", 1, True, 0.4)] * 3 + [("is", 0, False, 0.2)] * 9 + [(None, 0, False, 0.7)]
    cuts = toxicity.language_thresholds(spark.createDataFrame(rows, "lang string, toxic int, fitted boolean, toxicity double"))
    assert 0.6 < cuts["en"] <= 0.9 and 0.2 < cuts["is"] <= 0.4 and cuts["None"] == 0.5


def test_a_language_outside_the_fitting_sample_gets_its_own_threshold(spark):
    # Made up: the word "vex" marks toxic texts.
    rng = np.random.default_rng(3)
    noise = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 50, n))
    rows = [(i, f"{noise(10)} {'vex' if i % 2 else 'tea'}", "is" if i >= 400 else "en", i % 2) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    _, threshold, scored = toxicity.calibrate(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_label=20)
    cuts = {r.lang: r.cut for r in scored.select("lang", threshold.alias("cut")).distinct().collect()}
    assert cuts.keys() == {"en", "is"}
    scored = toxicity.score_documents(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert scored.where("rejected != (doc.doc_id % 2 = 1)").count() <= 8


def test_best_threshold_equals_trying_every_cut():
    rng = np.random.default_rng(4)
    for _ in range(20):
        scores, labels = rng.integers(0, 64, 50) / 64, rng.integers(0, 2, 50)
        toxic, clean = (np.bincount((scores[labels == c] * toxicity.SCORE_BINS).astype(int), minlength=toxicity.SCORE_BINS) for c in (1, 0))
        f1 = lambda c: 2 * labels[scores >= c].sum() / ((scores >= c).sum() + labels.sum())
        assert f1(toxicity.best_threshold(toxic, clean)) == max(f1(c) for c in [0.5, *np.unique(scores)[1:]])
