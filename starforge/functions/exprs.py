"""Scalar expressions, all built from JVM-side Spark functions.

None of these is a Python UDF, so they stay inside whole-stage code
generation and vectorised Parquet reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date.  Under ANSI mode an unreadable date fails the job."""
    return F.to_date(F.col(c) if isinstance(c, str) else c, fmt)


def flag_to_bool(c: Column | str) -> Column:
    """0/1 flag to boolean; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(1)


def presence_flag(c: Column | str) -> Column:
    """True when a text value is present and not empty; never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isNotNull() & (c != F.lit("")), F.lit(False))


def full_name(given: Column | str, family: Column | str) -> Column:
    """Given and family name joined by a space; NULL if either part is NULL."""
    g = F.col(given) if isinstance(given, str) else given
    f = F.col(family) if isinstance(family, str) else family
    return F.concat(g, F.lit(" "), f)


def parse_stoppage_minute(c: Column | str) -> Column:
    """Match-clock text to an integer minute.

    '12' -> 12, '90+3' -> 93, '45+' -> 45, '90+3+1' -> 93: the digits before
    the first '+' plus the digits between the first and second '+', when
    present and non-empty.  NULL, empty or any other text gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    base = F.split_part(c, F.lit("+"), F.lit(1))
    extra = F.split_part(c, F.lit("+"), F.lit(2))
    base_ok = base.rlike("^[0-9]{1,9}$")
    extra_ok = (extra == F.lit("")) | extra.rlike("^[0-9]{1,9}$")
    extra_val = F.when(extra == F.lit(""), F.lit(0)).otherwise(extra.try_cast("int"))
    return F.when(c.isNotNull() & base_ok & extra_ok,
                  base.try_cast("int") + extra_val).cast("int")


def collapse_flags(rules: Sequence[tuple[Column, str]]) -> Column:
    """Several flags to one label: the first rule that holds wins, none gives NULL."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def score_text(home: Column | str, away: Column | str) -> Column:
    """'2 - 1' from two integer scores; NULL when either is NULL."""
    h = F.col(home) if isinstance(home, str) else home
    a = F.col(away) if isinstance(away, str) else away
    return F.concat(h.cast("string"), F.lit(" - "), a.cast("string"))


def result_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """3 for a win, 1 for a level score, 0 for a loss; NULL without scores."""
    gf = F.col(goals_for) if isinstance(goals_for, str) else goals_for
    ga = F.col(goals_against) if isinstance(goals_against, str) else goals_against
    return F.when(gf > ga, 3).when(gf == ga, 1).when(gf < ga, 0)
