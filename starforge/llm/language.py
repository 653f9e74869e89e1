"""Tell the language of a text from its words, and from parts of words that are not known.

For each language the relative frequency of its words is counted over all
labelled texts.  A text's words then vote with the logarithm of their frequency
in each language.  A word that no language is known to use backs off to its
longest parts that are known: runs of four letters, then three, and so on down to
single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.operators.keys import pin

LONGEST_PART = 4
LONGEST_WORD = 64  # longer runs of letters are words of no language
LEAST_SHARE = 5e-6
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2
_LETTERS = re.compile(r"[^\W\d_]+")
_MEMO_WORDS = 400_000
_TEXTS_AT_ONCE = 1000


def words_in(text: str | None) -> list[str]:
    """Runs of letters of any script, in lower case; none if no character is a letter."""
    words = _LETTERS.findall((text or "").lower())
    # The pattern also takes numerals such as ½, which are no letters.
    return words if any(c.isalpha() for w in words for c in w) else []


def parts_of(word: str, length: int) -> list[str]:
    """All runs of ``length`` letters of a word, where a space marks its start and end."""
    marked = f" {word} "
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Frequencies of words and of parts of words in each language, as logarithms."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    parts: dict[str, int]
    logs: np.ndarray
    _places: dict[str, int] = field(default_factory=dict, repr=False)
    _votes: np.ndarray | None = field(default=None, repr=False)

    def votes(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word per language; for an unknown one, the mean over its longest known parts.

        Words without any known part don't vote: their row is zero.
        """
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        known = [self.words.get(w, -1) for w in words]
        told = np.array(known, dtype=np.int64)
        out[told >= 0] = self.logs[told[told >= 0]]
        left = [i for i, k in enumerate(known) if k < 0]
        for length in range(LONGEST_PART, 0, -1):
            rows, found, starts, unknown = [], [], [], []
            for i in left:
                start = len(found)
                found += [k for k in map(self.parts.get, parts_of(words[i], length)) if k is not None]
                if len(found) > start:
                    rows.append(i)
                    starts.append(start)
                else:
                    unknown.append(i)
            if rows:
                sizes = np.diff([*starts, len(found)])
                out[rows] = np.add.reduceat(self.logs[found], starts) / sizes[:, None]
            left = unknown
        return out

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 for one without letters."""
        out = []
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            docs = [words_in(t) for t in texts[start:start + _TEXTS_AT_ONCE]]
            if len(self._places) > _MEMO_WORDS:
                self.forget()
            if new := list(set().union(*docs) - self._places.keys()):
                at = len(self._places)
                self._places.update((w, at + i) for i, w in enumerate(new))
                self._votes = np.concatenate([*([] if self._votes is None else [self._votes]), self.votes(new)])
            for words in docs:
                if not words or not self.languages:
                    out.append((UNKNOWN, 0.0))
                    continue
                total = self.prior + self._votes[[self._places[w] for w in words]].sum(axis=0, dtype=np.float64)
                out.append((self.languages[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())))
        return out

    def forget(self) -> LanguageModel:
        """Drop remembered votes, so that the model is small to send."""
        self._places, self._votes = {}, None
        return self


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"], batch["text"]):
            counts[lang].update(words_in(text))
        for lang, found in counts.items():
            if found:
                yield pd.DataFrame({"lang": [lang] * len(found), "piece": list(found), "n": list(found.values())})


def part_counts(words: DataFrame) -> DataFrame:
    """(lang, piece, n): how often each part occurs in ``words`` (lang, piece, n) of at most ``LONGEST_WORD`` letters."""
    every = F.expr(f"""flatten(transform(sequence(1, {LONGEST_PART}), size -> transform(
        sequence(1, greatest(char_length(marked) - size + 1, 1)), i -> substr(marked, i, size))))""")
    marked = words.where(F.char_length("piece") <= LONGEST_WORD).select("lang", F.concat(F.lit(" "), "piece", F.lit(" ")).alias("marked"), "n")
    return marked.select("lang", F.explode(every).alias("piece"), "n").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def frequent_pieces(counts: DataFrame, languages: list[str], least_share: float) -> tuple[list[str], np.ndarray]:
    """The pieces that make up ``least_share`` of some language, and their log frequency in each.

    No language can have more than 1 / ``least_share`` of them, however large the corpus.
    """
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    per_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
    frequent = [F.col("counts")[i] >= least_share * totals.get(lang, 0) for i, lang in enumerate(languages)]
    enough = frequent[0]
    for more in frequent[1:]:
        enough = enough | more
    pieces = counts.groupBy("piece").agg(F.array(*per_language).alias("counts")).where(enough).toPandas()
    n = np.array(pieces["counts"].tolist(), dtype=np.float64).reshape(-1, len(languages))
    # Half a use stands for none, so that a word new to a language doesn't rule it out.
    return pieces["piece"].tolist(), np.log((n + 0.5) / (np.array([totals.get(lang, 0) for lang in languages]) + 1))


def fit_language_model(labelled: DataFrame, least_share: float = LEAST_SHARE) -> LanguageModel:
    """Count the words of all ``labelled`` texts (text, lang); rows with a null lang are left out.

    ``lang`` must have few distinct values, as languages do.
    """
    known = labelled.where("lang IS NOT NULL").select("lang", "text")
    documents = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(documents)
    if not languages:
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0), dtype=np.float32))
    words = pin(known.mapInPandas(_word_counts, "lang string, piece string, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")))
    parts = pin(part_counts(words))
    whole, whole_logs = frequent_pieces(words, languages, least_share)
    part, part_logs = frequent_pieces(parts, languages, least_share)
    prior = np.log(np.array([documents[lang] for lang in languages], dtype=np.float64) / sum(documents.values()))
    places = {w: i for i, w in enumerate(whole)}, {p: i for i, p in enumerate(part, len(whole))}
    return LanguageModel(languages, prior, *places, np.concatenate([whole_logs, part_logs]).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) for every row of ``docs``, from whole texts alone.

    Null texts and texts without a letter are ``und`` with score 0; so is every
    text if the model knows no language.  Letters no language is known to use
    leave the most common language.  Repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.forget())

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.identify(texts.tolist()), columns=["lang_pred", "score"])

    told = docs.select("doc_id", identified.asNondeterministic()("text").alias("told"))
    return told.select("doc_id", "told.lang_pred", "told.score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_language_model(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
