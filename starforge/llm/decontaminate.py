"""Find benchmark passages inside documents with a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words.  A document can
only contain a window if it contains the window's rarest word, so that word
alone, the necessary prefix of the window's words in order of rarity, is
joined with the documents' words.  Windows that share a rarest word are joined
as one run.  Positions and lengths rule out matches that would start before or
end after the document, and the rest are verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import broadcast_if_small, lower_ascii, numbered_rows, read_table
from starforge.operators.keys import pin

WINDOW_WORDS = 13
HIT_SHARE = 20
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOC = ["doc_id", "text_hash"]


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII digits, letters and any non-ASCII characters, A-Z lowered."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BREAK), "")


def window_runs(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Runs of item windows that share their rarest word.

    Columns: word, before (words of the run before that word), after (words from
    it on), width (words per window), last (windows in the run less one), run
    (the run's words) and passage (a key of the item's whole word sequence).
    """
    vocabulary = broadcast_if_small(items.select(F.explode("words").alias("word")).distinct())
    seen = (docs.select(F.explode(words_of(F.col("text"))).alias("word"))
            .join(vocabulary, "word", "left_semi").groupBy("word").count())
    rarity = (items.select("passage", F.posexplode("words").alias("at", "word")).join(seen, "word")
              .groupBy("passage").agg(F.map_from_entries(F.collect_list(F.struct("at", "count"))).alias("seen")))
    ranked = items.join(rarity, "passage").withColumn("width", F.least(F.size("words"), F.lit(window))).withColumn(
        "rarity", F.expr("transform(words, (w, i) -> coalesce(seen[i], 0L))"))
    windows = ranked.select("passage", "words", "width", F.explode(F.expr(
        "transform(sequence(0, size(words) - width), i -> struct(i AS start, cast(i + array_position("
        "slice(rarity, i + 1, width), array_min(slice(rarity, i + 1, width))) - 1 AS int) AS rarest))")).alias("w"))
    runs = windows.groupBy("passage", "words", "width", "w.rarest").agg(
        F.min("w.start").alias("first"), (F.max("w.start") - F.min("w.start")).alias("last"))
    return runs.select(F.expr("words[rarest]").alias("word"), (F.col("rarest") - F.col("first")).alias("before"),
                       (F.col("first") + F.col("last") + F.col("width") - F.col("rarest")).alias("after"),
                       "width", "last", F.expr("slice(words, first + 1, last + width)").alias("run"), "passage")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  share: int = HIT_SHARE) -> DataFrame:
    """How far each document consists of benchmark passages.

    ``benchmark`` has item_id and text.  An item shorter than a window is one
    window; an item without words has none.  Returns doc_id, n_words, n_hit
    (words inside any occurrence of a window), n_items and items_sha256 (over
    the sorted ids of items with an occurring window) and contaminated: at least
    one word in ``share`` is hit.  Null texts have no words.  Rows that repeat
    a doc_id and text are judged once and give one row each; equal items all
    count by their ids, and items without an id are not listed.
    """
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    listed = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    listed = listed.withColumn("passage", F.md5(F.array_join("words", " ")))
    items = pin(listed.select("passage", "words").distinct())
    runs = broadcast_if_small(pin(window_runs(source, items, window)))

    placed = source.withColumn("words", words_of(F.col("text"))).select(
        *_DOC, F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    # The shortest reach of any window in a run: its last start and its first end must lie inside the document.
    inside = (F.col("at") - F.col("before") + F.col("last") >= 0) & (F.col("at") - F.col("before") + F.col("width") <= F.col("n"))
    candidates = (placed.join(runs, "word").where(inside)
                  .select(*_DOC, F.struct((F.col("at") - F.col("before")).alias("at"), "width", "last", "run", "passage").alias("c"))
                  .groupBy(*_DOC).agg(F.collect_list("c").alias("candidates")))

    both = (source.alias("d").join(candidates.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                   & (F.col("d.text_hash") == F.col("c.text_hash")), "left")
            .select("d.doc_id", "d.text_hash", words_of(F.col("d.text")).alias("words"), "c.candidates"))
    hits = F.expr("""
        flatten(transform(coalesce(candidates, array()), c -> transform(
            filter(sequence(0, c.last), i -> c.at + i >= 0 AND c.at + i + c.width <= size(words)
                   AND slice(words, greatest(c.at + i, 0) + 1, c.width) = slice(c.run, i + 1, c.width)),
            i -> struct(c.at + i AS start, c.at + i + c.width AS end, c.passage AS passage))))""")
    covered = F.expr("""
        aggregate(array_sort(hits), struct(0 AS end, 0L AS n), (a, h) -> struct(
            greatest(a.end, h.end) AS end, a.n + greatest(h.end - greatest(a.end, h.start), 0) AS n), a -> a.n)""")
    judged = pin(both.select(*_DOC, F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
                 .select(*_DOC, "n_words", covered.alias("n_hit"), F.expr("array_distinct(hits.passage)").alias("passages")))

    found = (judged.select(*_DOC, F.explode("passages").alias("passage")).distinct()
             .join(listed.select("passage", F.col("item_id").cast("string").alias("item")), "passage")
             .groupBy(*_DOC).agg(F.array_sort(F.collect_set("item")).alias("items")))
    items_found = F.coalesce("f.items", F.array().cast("array<string>"))
    return (judged.alias("j").join(found.alias("f"), F.col("j.doc_id").eqNullSafe(F.col("f.doc_id"))
                                   & (F.col("j.text_hash") == F.col("f.text_hash")), "left")
            .select("j.doc_id", "n_words", "n_hit", F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that consist of benchmark passages to a twentieth or more.

    Each row is judged by its own text, whatever its doc_id.
    """
    rows = numbered_rows(docs)
    bad = contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark).where("contaminated")
    return rows.join(bad.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")
