"""Chat transcripts formatted as training windows within a token budget.

Prefix sums of turn sizes cut a conversation into spans of whole turns.  Each
window shows the system turn, a little history from before its span, and the
span itself.  The system turn's tokens are set aside first; spans and history
share the rest of the budget.  Only assistant turns of the span are targets: those repeated as
history are masked, so each assistant text is learned exactly once.

A turn is written as ``<|im_start|>role``, a line end, its text and
``<|im_end|>`` with a line end.  Inside roles and texts every backslash and the
bar of every ``<|`` get a backslash before them, as do line ends in roles, so
no text can end its turn or open another, and reading back removes exactly the
added backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TURNS = 2
START, END = "<|im_start|>", "<|im_end|>\n"
_TOKEN = r"\p{L}{1,4}|\p{N}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    """``text`` without any control string, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """One row per training window: conv_id, window (from 0), text and spans.

    ``turns`` has conv_id, turn, role and text.  A token is estimated as up to
    four letters, a digit or a symbol.  ``spans`` lists the text's turns: start
    and length of the escaped turn text (in code points, start from 1), whether
    the turn is new in this window, and loss, whether it is a target.  Every
    window has the system turn.  A span of several turns takes up to half of what
    that leaves of the budget, and history as much as then still fits.  No turn
    is ever cut: one that exceeds its half has a span of its own.
    Null texts and roles are empty; repeated turns stay, ordered by role and
    text; rows without a conv_id form one conversation.  One conversation is
    one sequence, so its turns meet in one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turn = F.struct("turn", role.alias("role"), text.alias("plain"), written.alias("head"), escape(text).alias("body"),
                    (F.regexp_count(text, F.lit(_TOKEN)) + 4).cast("long").alias("size"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    system = F.expr("if(turns[0].role = 'system', 1, 0)")
    room = F.expr(f"{budget} - if(system = 1, turns[0].size, 0L)")
    # Each span takes turns while the prefix sum since its start leaves half the room to history.
    # The system turn is set aside already, so it adds nothing and the first span goes on after it.
    starts = F.expr("""
        aggregate(turns, struct(0L AS used, 0 AS n, cast(array() AS array<int>) AS starts), (a, t) -> if(
            a.n = 0 OR (a.used > 0 AND a.used + t.size > room - room div 2),
            struct(if(a.n < system, 0L, t.size) AS used, a.n + 1 AS n, array_append(a.starts, a.n) AS starts),
            struct(a.used + t.size AS used, a.n + 1 AS n, a.starts AS starts)), a -> a.starts)""")
    windows = F.expr(f"""
        transform(starts, (s, w) -> struct(w AS window, s AS first,
            coalesce(get(starts, w + 1), size(turns)) AS stop,
            if(w = 0, 0, system) AS system,
            if(w = 0, array(), filter(sequence(greatest(s - {history_turns}, system), s), i -> i < s
                AND aggregate(slice(turns, i + 1, coalesce(get(starts, w + 1), size(turns)) - i), 0L, (n, t) -> n + t.size) <= room)) AS before))""")
    shown = F.expr("""
        transform(windows, w -> struct(w.window AS window, concat(
            transform(slice(turns, 1, w.system), t -> struct(t.head AS head, t.body AS body, false AS new, false AS loss)),
            transform(w.before, i -> struct(turns[i].head AS head, turns[i].body AS body, false AS new, false AS loss)),
            transform(slice(turns, w.first + 1, w.stop - w.first),
                      t -> struct(t.head AS head, t.body AS body, true AS new, t.role = 'assistant' AS loss))) AS parts))""")
    laid = (talks.withColumn("system", system).withColumn("room", room).withColumn("starts", starts).withColumn("windows", windows)
            .select("conv_id", F.explode(shown).alias("w")).select("conv_id", "w.window", "w.parts"))
    spans = F.expr(f"""
        aggregate(parts, struct(1L AS at, cast(array() AS array<struct<start:bigint,length:bigint,new:boolean,loss:boolean>>) AS spans),
            (a, p) -> struct(a.at + char_length(p.head) + char_length(p.body) + {len(END)} AS at, array_append(a.spans,
                struct(a.at + char_length(p.head) AS start, cast(char_length(p.body) AS bigint) AS length, p.new AS new, p.loss AS loss)) AS spans),
            a -> a.spans)""")
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return laid.select("conv_id", "window", formatted.alias("text"), spans.alias("spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """What the formatted windows say, one row per conversation.

    Turns are parsed from the text itself; spans only tell which are new and
    which are targets.  turns_sha256 covers each turn's role, line end, text and
    line end; loss_chars and loss_sha256 cover all target texts in order; and
    formatted_chars counts all windows' characters, repeated history included.
    """
    pieces = F.slice(F.split("text", r"<\|im_start\|>"), 2, 1 << 30)
    parsed = F.transform(pieces, lambda p: F.struct(
        F.regexp_extract(p, r"(?s)^((?:\\.|[^\\\n])*+)\n", 1).alias("role"),
        F.regexp_extract(p, r"(?s)^(?:\\.|[^\\\n])*+\n(.*)<\|im_end\|>\n$", 1).alias("text")))
    told = F.filter(F.arrays_zip(parsed.alias("turn"), F.col("spans").alias("span")), lambda x: x["span"]["new"])
    plain = F.transform(told, lambda x: F.concat(unescape(x["turn"]["role"]), F.lit("\n"), unescape(x["turn"]["text"]), F.lit("\n")))
    targets = F.transform(F.filter("spans", lambda s: s["loss"]), lambda s: unescape(F.substring(F.col("text"), s["start"], s["length"])))
    each = windows.select("conv_id", F.struct(
        "window", F.size(told).cast("long").alias("turns"), F.array_join(plain, "").alias("plain"),
        F.array_join(targets, "").alias("loss"), F.char_length("text").cast("long").alias("chars")).alias("w"))
    whole = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    loss = F.array_join("w.loss", "")
    return whole.select(
        "conv_id", F.expr("aggregate(w.turns, 0L, (a, n) -> a + n)").alias("n_turns"),
        F.sha2(F.array_join("w.plain", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.expr("aggregate(w.chars, 0L, (a, n) -> a + n)").alias("formatted_chars"))
