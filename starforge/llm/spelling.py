"""Group spelling variants: words that differ by one letter, each led back to its usual form.

All words are thought of as two tries, one read forwards and one backwards.  A
trie node has a number that follows from its parent's number and the letter
between them, so every task gives equal prefixes, and equal suffixes, equal
numbers without sharing a trie.  A word with one letter skipped is a pair of
numbers: the node before the gap and the node after it.  Two words that share
such a pair differ in the skipped letter alone.  A word that is split without a
gap into the same pair lacks that letter.  One join on the pairs thus finds all
words one letter apart, and no others are ever compared.
"""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import broadcast_if_small, lower_ascii
from starforge.operators.keys import pin

SHORTEST = 7
LEAST_USES = 2
FORM_RATIO = 10
_STEP, _PRIME = 1_000_003, (1 << 61) - 1


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word): every run of at least ``shortest`` Latin letters in the whole texts, A-Z lowered.

    Runs are maximal and may hold A-Z, a-z and the characters from U+00C0 to
    U+00FF.  Null and empty texts have none; a run that occurs again gives
    another row.
    """
    pattern = F.lit(f"[a-zÀ-ÿ]{{{shortest},}}")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), pattern, 0)).alias("word"))


def node_numbers(letters: str) -> list[int]:
    """The numbers of the trie nodes from the root to the end of ``letters``."""
    return list(accumulate(map(ord, letters), lambda node, c: (node * _STEP + c + 1) % _PRIME, initial=1))


def near_pairs(words: DataFrame) -> DataFrame:
    """(id, other): ids of all words exactly one inserted, deleted or replaced letter apart, both ways round.

    ``words`` has id and word, each once.  Numbers of different nodes may
    coincide, so each pair found is checked letter by letter.
    """
    @F.pandas_udf("struct<ahead:array<long>,behind:array<long>>")
    def nodes(texts: pd.Series) -> pd.DataFrame:
        """Numbers of a word's prefixes, and of its suffixes from the whole word down to the empty one."""
        return pd.DataFrame({"ahead": texts.map(node_numbers), "behind": texts.map(lambda w: node_numbers(w[::-1])[::-1])})

    placed = words.select("id", "word", nodes.asNondeterministic()("word").alias("nodes"))
    # A letter equal to the one before it leaves the same word when it is dropped, so only the first of them counts.
    placed = placed.select("id", "nodes", F.expr(
        "transform(sequence(1, char_length(word)), i -> i = 1 OR substr(word, i, 1) != substr(word, i - 1, 1))").alias("fresh"))
    gap = F.posexplode("fresh").alias("at", "fresh")
    skipped = placed.select("id", "nodes", gap).select(
        F.expr("nodes.ahead[at]").alias("before"), F.expr("nodes.behind[at + 1]").alias("after"), "id", "fresh")
    split = placed.select("id", F.inline(F.arrays_zip(F.col("nodes.ahead").alias("before"), F.col("nodes.behind").alias("after"))))
    met = skipped.withColumn("gap", F.lit(True)).unionByName(split.withColumn("gap", F.lit(False)), allowMissingColumns=True)
    one, two = skipped.alias("one"), met.drop("fresh").alias("two")
    pairs = (one.join(two, ["before", "after"])
             .where("(two.gap AND one.id < two.id) OR (NOT two.gap AND one.fresh)")
             .select(F.col("one.id").alias("id"), F.col("two.id").alias("other")).distinct())
    both_ways = F.array(F.struct("id", "other"), F.struct(F.col("other").alias("id"), F.col("id").alias("other")))
    text = words.select("id", "word")
    checked = (pairs.join(text, "id").join(text.select(F.col("id").alias("other"), F.col("word").alias("other_word")), "other")
               .where(F.levenshtein("word", "other_word", 1) == 1))
    return checked.select(F.inline(both_ways))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.

    A form is used far more often than its word, so chains are short and never
    return.  Each round doubles the steps taken.
    """
    state = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        up = broadcast_if_small(state.select(F.col("word").alias("root"), F.col("root").alias("next")))
        state = pin(state.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if state.where("moved").isEmpty():
            return state.select("word", "root")
        state = state.drop("moved")


def spelling_variants(uses: DataFrame, shortest: int = SHORTEST, least_uses: int = LEAST_USES,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """One row per word: word, n (uses), n_near (words one letter apart), form, form_n and root.

    ``uses`` has one row per use of a ``word``; other columns are ignored.
    Words of fewer than ``shortest`` characters or ``least_uses`` uses, and
    null ones, are left out.  A word's form is the most used word one letter
    apart, the first in code-point order among equals, if it has at least
    ``ratio`` (over 1) times the word's own uses; else null, and so is form_n.  root
    is the last form reached from the word, or the word itself.
    """
    counted = uses.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = pin(counted.where(F.col("n") >= least_uses).select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    other = words.select(F.col("id").alias("other"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = near_pairs(words).join(other, "other").groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best)

    def if_usual(c: Column) -> Column:
        return F.when(-F.col("best.less") >= ratio * F.col("n"), c)

    judged = pin(words.join(near, "id", "left").select(
        "word", if_usual(F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        if_usual(-F.col("best.less")).alias("form_n")))
    roots = broadcast_if_small(last_forms(judged.where("form IS NOT NULL")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
