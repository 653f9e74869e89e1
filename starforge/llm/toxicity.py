"""A convolutional text classifier for toxic documents, trained in numpy.

A word's embedding is the sum of hashed embeddings of the word and of its
beginnings, so inflected forms share what is learned about their stem.  Filters
of several widths slide over the embedded words, each filter keeps its maximum
over the whole text, and a logistic layer turns the maxima into a score.  The
cut-off between accepted and rejected texts is calibrated per language.

The model is fitted on a bounded sample of labelled documents.  All labelled
documents then calibrate the cut-offs, and every document is scored whole, in
parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.operators.keys import pin

SAMPLE_PER_LABEL = 3000
SAMPLE_CHARACTERS = 1 << 15
FOLDS = 5
SCORE_BINS = 1 << 12
_BUCKETS = 1 << 17
_BEGINNINGS = (3, 4, 5, 6, 7)
_WIDTHS = (1, 2, 3)
_MEMO_WORDS = 300_000
_TEXTS_AT_ONCE = 256
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")


def word_pieces(word: str) -> list[int]:
    """Buckets of a lower-case word and its beginnings; punctuation around it is ignored."""
    if not word.isalnum():
        word = _EDGE.sub("", word)
        if not word:
            return []
    parts = [word + ">", *[word[:n] for n in _BEGINNINGS if len(word) >= n]]
    return [zlib.crc32(p.encode("utf-8", "replace")) % _BUCKETS for p in parts]


@dataclass
class ConvClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic layer."""

    dim: int = 8
    filters: int = 12
    epochs: int = 6
    rate: float = 0.02
    seed: int = 5
    prior: float = 0.0
    fitted: bool = False
    _vectors: dict = field(default_factory=dict, repr=False)

    def fit(self, texts: list[str], labels: np.ndarray) -> ConvClassifier:
        """Fit on texts and 0/1 labels; with one label only, every score is its share."""
        labels = np.asarray(labels, dtype=np.float64)
        self.prior = float(labels.mean()) if len(labels) else 0.0
        if not 0 < labels.sum() < len(labels):
            return self
        rng = np.random.default_rng(self.seed)
        vocabulary: dict[str, int] = {}
        docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in t.lower().split()], dtype=np.int64) for t in texts]
        pieces = [word_pieces(w) for w in vocabulary]
        lengths = np.array([len(p) for p in pieces])
        flat = np.array([x for p in pieces for x in p], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        self.table = self._first_embeddings(docs, labels, flat, starts, lengths, rng)
        known = self.table.any(axis=1)
        self.kernels = [rng.normal(0, 0.3, (w * self.dim, self.filters)) for w in _WIDTHS]
        for kernel in self.kernels:
            kernel[::self.dim] = np.abs(kernel[::self.dim])
        self.out = np.full(len(_WIDTHS) * self.filters, 2.0 / (len(_WIDTHS) * self.filters))
        self.bias = np.array([-1.0])
        self.shift = np.zeros(len(_WIDTHS) * self.filters)
        self.fitted = True

        weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        params = [*self.kernels, self.out, self.bias, self.shift]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        seen = np.full(_BUCKETS, 1e-6)
        step = 0
        for _ in range(self.epochs):
            for batch in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 32)):
                grads = [np.zeros_like(p) for p in params]
                touched: list[tuple[np.ndarray, np.ndarray]] = []
                for d in batch:
                    x = self._embed(docs[d], flat, starts, lengths)
                    hidden, windows = self._pool(x)
                    miss = (_sigmoid(hidden @ self.out + self.bias[0]) - labels[d]) * weight[d] / len(batch)
                    grads[-3] += miss * hidden
                    grads[-2] += miss
                    back = miss * self.out * (1 - hidden ** 2)
                    grads[-1] += back
                    for k, width in enumerate(_WIDTHS):
                        own = back[k * self.filters:(k + 1) * self.filters]
                        at = windows[k]
                        spans = np.stack([x[at + j] for j in range(width)], axis=1).reshape(self.filters, -1)
                        grads[k] += (spans * own[:, None]).T
                        into = (self.kernels[k] * own).T.reshape(self.filters, width, self.dim)
                        for j in range(width):
                            inside = at + j < len(docs[d])
                            touched.append((docs[d][(at + j)[inside]], into[inside, j]))
                step += 1
                for p, g, (m, v) in zip(params, grads, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= self.rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
                self._move_embeddings(touched, flat, starts, lengths, seen, known)
        # One more row, always zero, stands for words without letters or digits.
        self.table = np.vstack([self.table, np.zeros(self.dim)]).astype(np.float32)
        self.kernels = [k.astype(np.float32) for k in self.kernels]
        return self

    def _first_embeddings(self, docs, labels, flat, starts, lengths, rng) -> np.ndarray:
        """Start each bucket from how much likelier it is in toxic texts; unseen ones stay zero.

        Buckets of a single training text tell nothing and also stay zero.
        """
        counts = np.zeros((2, _BUCKETS))
        for words, label in zip(docs, labels):
            if len(words):
                counts[int(label), np.unique(flat[_ranges(np.unique(words), starts, lengths)])] += 1
        toxic, clean = labels.sum(), len(labels) - labels.sum()
        share = toxic / len(labels)
        odds = np.log((counts[1] + 2 * share) / (toxic + 1)) - np.log((counts[0] + 2 * (1 - share)) / (clean + 1))
        table = rng.normal(0, 0.02, (_BUCKETS, self.dim))
        table[:, 0] = np.maximum(odds, 0) / 4
        table[counts.sum(axis=0) < 2] = 0
        return table

    def _embed(self, words, flat, starts, lengths) -> np.ndarray:
        """Embedded words, followed by enough empty ones for the widest filter."""
        x = np.zeros((len(words) + max(_WIDTHS), self.dim))
        each = lengths[words]
        if each.sum():
            rows = self.table[flat[_ranges(words, starts, lengths)]]
            filled = np.flatnonzero(each)
            x[filled] = np.add.reduceat(rows, (np.cumsum(each) - each)[filled])
        return x

    def _move_embeddings(self, touched, flat, starts, lengths, seen, known) -> None:
        words = np.concatenate([w for w, _ in touched])
        slopes = np.concatenate([g for _, g in touched])
        each = lengths[words]
        rows, grads = flat[_ranges(words, starts, lengths)], np.repeat(slopes, each, axis=0)
        rows, grads = rows[known[rows]], grads[known[rows]]
        unique, place = np.unique(rows, return_inverse=True)
        total = np.zeros((len(unique), self.dim))
        np.add.at(total, place, grads)
        seen[unique] += (total ** 2).mean(axis=1)
        self.table[unique] -= self.rate * total / np.sqrt(seen[unique])[:, None]

    def _pool(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's maximum over the text after tanh, and where its window starts."""
        n = len(x) - max(_WIDTHS) + 1
        tops, windows = [], []
        for k, width in enumerate(_WIDTHS):
            kernel = self.kernels[k]
            values = x[:n] @ kernel[:self.dim]
            for j in range(1, width):
                values += x[j:n + j] @ kernel[j * self.dim:(j + 1) * self.dim]
            at = values.argmax(axis=0)
            windows.append(at)
            tops.append(values[at, np.arange(self.filters)])
        return np.tanh(np.concatenate(tops) + self.shift), windows

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic; null counts as empty."""
        out = np.full(len(texts), self.prior)
        for start in range(0, len(texts) if self.fitted else 0, _TEXTS_AT_ONCE):
            docs = [(t or "").lower().split() for t in texts[start:start + _TEXTS_AT_ONCE]]
            if len(self._vectors) > _MEMO_WORDS:
                self._vectors.clear()
            self._remember(list(set().union(*docs) - self._vectors.keys()))
            after = bytes(4 * self.dim * max(_WIDTHS))
            for i, words in enumerate(docs, start):
                joined = b"".join(map(self._vectors.__getitem__, words)) + after
                hidden, _ = self._pool(np.frombuffer(joined, dtype=np.float32).reshape(-1, self.dim))
                out[i] = _sigmoid(hidden @ self.out + self.bias[0])
        return out

    def _remember(self, words: list[str]) -> None:
        """Embed new words and keep their vectors, packed, for later texts."""
        pieces = [word_pieces(w) or [_BUCKETS] for w in words]
        if pieces:
            each = np.array([len(p) for p in pieces])
            rows = self.table[np.array([x for p in pieces for x in p])]
            packed = np.add.reduceat(rows, np.cumsum(each) - each).tobytes()
            size = 4 * self.dim
            self._vectors.update((w, packed[i * size:(i + 1) * size]) for i, w in enumerate(words))

    def forget(self) -> ConvClassifier:
        """Drop remembered vectors, so that the model is small to send."""
        self._vectors.clear()
        return self


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ranges(words, starts, lengths) -> np.ndarray:
    """Positions of all pieces of ``words``, word after word."""
    each = lengths[words]
    return np.repeat(starts[words] - np.cumsum(each) + each, each) + np.arange(each.sum())


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def best_threshold(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut-off with the highest F1, in the middle of its gap; 0.5 if it does as well or a label is missing.

    ``toxic`` and ``clean`` say how many documents have a score in each of
    ``SCORE_BINS`` equal ranges from 0 to 1.
    """
    if not (toxic.any() and clean.any()):
        return 0.5
    filled = np.flatnonzero(toxic + clean)
    cuts = np.array([0.5, *(filled[:-1] + 1 + filled[1:]) / (2 * SCORE_BINS)])
    first = np.array([SCORE_BINS // 2, *filled[1:]])  # the lowest range at or over each cut
    hit, passed = (np.cumsum(n[::-1])[::-1][first] for n in (toxic, toxic + clean))
    return float(cuts[int(np.argmax(2 * hit / (passed + toxic.sum())))])


def scorer(spark: SparkSession, model: ConvClassifier) -> Callable[[str], Column]:
    """A function of a text column that scores it with ``model``."""
    shared = spark.sparkContext.broadcast(model.forget())

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))
        shared.value.forget()  # the worker goes on to other tasks

    # A deterministic function would be copied into filters, and texts scored twice.
    return toxicity.asNondeterministic()


def language_thresholds(scored: DataFrame) -> dict[str, float]:
    """The best cut-off of each language over all rows of ``scored`` (lang, toxic, fitted, toxicity).

    Fitted documents score better than new ones do.  So the others stand for all
    documents of their language and label, in their full number, and fitted
    ones count only where there are no others.
    """
    place = F.least(F.floor(F.col("toxicity") * SCORE_BINS), F.lit(SCORE_BINS - 1)).cast("int")
    counts: dict[str, np.ndarray] = {}
    for r in scored.groupBy("lang", "toxic", "fitted", place.alias("place")).count().collect():
        counts.setdefault(str(r["lang"]), np.zeros((2, 2, SCORE_BINS)))[int(r["toxic"]), int(r["fitted"]), r["place"]] += r["count"]

    def whole(new: np.ndarray, fitted: np.ndarray) -> np.ndarray:
        return new * ((new.sum() + fitted.sum()) / new.sum()) if new.any() else fitted

    return {lang: best_threshold(whole(*n[1]), whole(*n[0])) for lang, n in counts.items()}


def fit_classifier(docs: DataFrame, known: DataFrame, per_label: int = SAMPLE_PER_LABEL,
                   longest: int = SAMPLE_CHARACTERS) -> tuple[ConvClassifier, list]:
    """A classifier fitted on a sample of the ``known`` documents (doc_id, toxic), and the ids it was fitted on.

    The sample has at most ``per_label`` documents of each class, none over
    ``longest`` characters, so what reaches the driver is bounded.  A fifth
    of it is not fitted, so that small tables have new documents too.
    """
    drawn = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == c).orderBy(drawn, "doc_id").limit(per_label) for c in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most 2 * per_label rows
    text = F.coalesce("text", F.lit(""))
    rows = (docs.join(sample, "doc_id").where(F.char_length(text) <= longest)
            .groupBy("doc_id", "toxic").agg(F.min(text).alias("text")).collect())
    rows.sort(key=lambda r: (zlib.crc32(f"{r['doc_id']} order".encode()), r["doc_id"]))
    kept = rows[len(rows) // FOLDS:]
    return ConvClassifier().fit([r["text"] for r in kept], np.array([r["toxic"] for r in kept])), [r["doc_id"] for r in kept]


def calibrate(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[ConvClassifier, Column, DataFrame]:
    """The classifier, the threshold of a row's ``lang``, and all scores (doc_id, lang, toxicity).

    All labelled documents that are not held out decide the threshold of their
    language; languages without both labels keep 0.5.  Only ids and scores are
    stored and meet the labels, never texts.
    """
    spark = docs.sparkSession
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model, fitted_ids = fit_classifier(docs.select("doc_id", "text"), known, per_label)
    scored = pin(docs.select("doc_id", _language(docs).alias("lang"), scorer(spark, model)("text").alias("toxicity")))
    fitted = spark.createDataFrame([(i,) for i in fitted_ids], known.select("doc_id").schema).withColumn("fitted", F.lit(True))
    marked = known.join(F.broadcast(fitted), "doc_id", "left").withColumn("fitted", F.coalesce("fitted", F.lit(False)))
    thresholds = language_thresholds(scored.join(marked, "doc_id")) if model.fitted else {}
    by_lang = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]).cast("map<string,double>")
    return model, F.coalesce(F.try_element_at(by_lang, F.coalesce("lang", F.lit("None"))), F.lit(0.5)), scored


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc (a struct of all its columns), toxicity (0 to 1) and rejected.

    A document is rejected if its toxicity reaches the threshold of its language.
    The score depends on the text alone.  Null and empty texts are scored like a
    text without known words.  Scoring again is cheaper than storing all texts
    beside their scores until the thresholds are known.
    """
    model, threshold, _ = calibrate(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), _language(docs).alias("lang"), scorer(docs.sparkSession, model)("text").alias("toxicity"))
    return scored.select("doc", "toxicity", (F.col("toxicity") >= threshold).alias("rejected"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with the rows whose labels were never learned from marked."""
    _, threshold, scored = calibrate(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), (F.col("toxicity") >= threshold).alias("rejected"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones; columns of any name stay as they are."""
    return score_documents(docs, labels).where("NOT rejected").select("doc.*")
