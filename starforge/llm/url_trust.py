"""Judge urls by rules and, where no rule fits, by trust that spreads over the link graph.

Hosts are linked by the hyperlinks of their pages.  A host and the domain above
it are also linked both ways, since whoever runs the domain answers for its
hosts.  Trust starts at hosts with allowed pages and follows links; distrust
starts at hosts with blocked pages and runs against them, so linking to a
blocked host counts against a host.  Both are personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import broadcast_if_small, lower_ascii, read_table
from starforge.operators.keys import pin

# (verdict, host, path): fits the host, all its subdomains, and paths that start with the path.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
DAMPING = 0.85
TOLERANCE = 1e-4
BLOCK_SHARE = 0.5
ROWS_PER_TASK = 200_000
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; empty without one."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules=RULES) -> Column:
    """The longest rule that fits the columns host and path, as a struct of rule and verdict; else null."""
    found = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts: hyperlinks, and one link each way to the domain above."""
    links = (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
             .withColumn("target", lower_ascii(F.col("target"))).groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight")))
    # a.b.example.org is under b.example.org and so on; single labels such as org are nobody's host.
    above = F.expr("""transform(sequence(1, greatest(size(labels) - 1, 1)), i -> struct(
        array_join(slice(labels, i, size(labels)), '.') AS below, array_join(slice(labels, i + 1, size(labels)), '.') AS above))""")
    family = (pages.select("host").distinct().withColumn("labels", F.split("host", r"\.")).where("size(labels) > 2")
              .select(F.inline(above)).where(F.col("above").contains(".")).distinct())
    both = F.array(F.struct(F.col("below").alias("source"), F.col("above").alias("target"), F.lit(1).cast("long").alias("weight")),
                   F.struct(F.col("above").alias("source"), F.col("below").alias("target"), F.lit(1).cast("long").alias("weight")))
    return (links.unionByName(family.select(F.inline(both))).where("source != target AND source != '' AND target != ''")
            .groupBy("source", "target").agg(F.sum("weight").alias("weight")))


def dealt(graph: DataFrame, links: int) -> DataFrame:
    """``graph`` dealt by host into as many parts as ``links`` need, whatever the session's setting.

    Rounds over a small graph then are single tasks, without a shuffle.
    """
    parts = -(-links // ROWS_PER_TASK)
    return graph.coalesce(1) if parts <= 1 else graph.repartition(parts, "host")


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) once propagation from ``seeds`` (host, trust, distrust) has settled.

    Each host passes its trust to the hosts it links to and its distrust to the
    hosts that link to it, in proportion to the links' weights.  Rounds go on
    until the last one added at most the share ``tolerance`` to the trust and to
    the distrust of every host.  A host just reached owes all it has to the last
    round, so no host in reach is left out.  The state is checkpointed every
    other round.
    """
    links = pin(links)
    size = links.count()
    out = links.groupBy(F.col("source").alias("host")).agg(F.sum("weight").alias("total"))
    into = links.groupBy(F.col("target").alias("host")).agg(F.sum("weight").alias("total"))
    forward = links.join(out, links.source == out.host).select(
        F.col("source").alias("host"), F.col("target").alias("to"), (F.col("weight") / F.col("total")).alias("share"), F.lit(True).alias("ahead"))
    backward = links.join(into, links.target == into.host).select(
        F.col("target").alias("host"), F.col("source").alias("to"), (F.col("weight") / F.col("total")).alias("share"), F.lit(False).alias("ahead"))
    edges = pin(dealt(forward.unionByName(backward), size))
    total = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    start = pin(dealt(seeds, size).select("host", (F.col("trust") * (1 - damping) / F.lit(total.t or 1)).alias("trust"),
                             (F.col("distrust") * (1 - damping) / F.lit(total.d or 1)).alias("distrust")))
    # What the last round added spreads by the same rule as the whole, only without the seeds' share.
    restart = start.withColumns({"new_trust": F.lit(0.0), "new_distrust": F.lit(0.0)})
    state = start.withColumns({"new_trust": F.col("trust"), "new_distrust": F.col("distrust")})
    passed = lambda name, ahead: F.when(F.col("ahead") == ahead, damping * F.col("share") * F.col(name)).otherwise(0.0).alias(name)
    kinds = {"trust": True, "distrust": False, "new_trust": True, "new_distrust": False}
    unsettled = F.count_if((F.col("new_trust") > tolerance * F.col("trust")) | (F.col("new_distrust") > tolerance * F.col("distrust")))
    while state.agg(unsettled).first()[0]:
        for _ in range(2):
            moved = edges.join(state, "host").select(F.col("to").alias("host"), *[passed(*k) for k in kinds.items()])
            state = dealt(moved.unionByName(restart), size).groupBy("host").agg(*[F.sum(k).alias(k) for k in kinds])
        state = pin(state)
    return state.select("host", "trust", "distrust")


def judge(pages: DataFrame, rules=RULES, block_share: float = BLOCK_SHARE) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, trust and distrust.

    ``pages`` has page_id, url and html.  A fitting rule decides.  Otherwise the
    page is blocked if distrust makes up more than ``block_share`` of what
    reached its host, and allowed if not, also where nothing did.  Urls that are
    null or lack ``://`` have an empty host and path and are allowed; null html
    has no links.  Repeated rows each get their own result row.
    """
    located = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = located.withColumn("found", fitting_rule(rules))
    count = lambda verdict: F.sum(F.when(F.col("found.verdict") == verdict, 1).otherwise(0)).cast("double")
    seeds = ruled.where("found IS NOT NULL").groupBy("host").agg(count("allow").alias("trust"), count("block").alias("distrust"))
    reached = spread(host_links(located), seeds)
    by_host = F.when(F.col("distrust") > block_share * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return (ruled.drop("html").join(broadcast_if_small(reached), "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the urls of all pages."""
    return judge(read_table(spark, folder, "pages"))
