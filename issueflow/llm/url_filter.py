"""Judge urls by rules, and hosts that no rule names by the company they keep.

Trust starts at hosts whose every page the rules allow and flows along links: who trusted hosts
link to earns trust.  Distrust starts at blocked hosts and flows against links:
who links to blocked hosts earns distrust.  Both are personalised PageRank over
the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.main_text import host_of
from issueflow.llm.tables import stored

DAMPING = 0.85
# Shares of the start weight that travel further than this many links are below 4 per cent.
STEPS = 20
STORE_EVERY = 5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""

Rule = tuple[str, str]


def path_of(url: Column) -> Column:
    """What follows a url's host, up to a query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[Rule, str]) -> Column:
    """The longest rule (host and start of a path) that fits, as text; a rule fits its host and all subdomains."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(h + p))
            for h, p in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links between two hosts: ``source``, ``target``, and the ``share`` each has of its source's links."""
    urls = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    url = F.col("url")
    links = pages.select(F.col("host").alias("source"), F.explode(urls).alias("url"))
    links = links.select("source", host_of(F.when(url.startswith("//"), F.concat(F.lit("http:"), url)).otherwise(url)).alias("target"))
    links = links.where("source <> target AND source <> '' AND target <> ''").distinct()
    out = links.groupBy("source").agg(F.count("*").alias("n"))
    return links.join(out, "source").select("source", "target", (1 / F.col("n")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: the ``score`` of every ``host`` reached from ``seeds`` (``host``, ``start``)."""
    ranks = seeds.select("host", F.col("start").alias("score"))
    for step in range(1, STEPS + 1):
        given = links.join(ranks, links["source"] == ranks["host"]).select(F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        ranks = (given.union(seeds.select("host", (1 - DAMPING) * F.col("start"))).groupBy("host").agg(F.sum("score").alias("score")))
        if step % STORE_EVERY == 0:
            ranks = stored(ranks, "ranks")
    return ranks


def _seeds(hosts: DataFrame, verdict: str) -> DataFrame:
    """Hosts that the rules judge alike.  Each starts with the same weight, so that one bad link doesn't outweigh many good ones."""
    return stored(hosts.where(verdict).select("host", F.lit(1.0).alias("start")), "seeds")


def judged_urls(pages: DataFrame, rules: dict[Rule, str]) -> DataFrame:
    """The verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  ``rules`` maps (host,
    start of path) to ``allow`` or ``block``; it is a list someone wrote, small
    enough for one expression.  Without a rule, a page is blocked if its host's
    distrust exceeds its trust.  Null urls and pages without links are judged by
    the same steps: they have an empty host, and no links.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    said = F.coalesce(*[F.when(F.col("rule") == h + p, F.lit(v)) for (h, p), v in rules.items()], F.lit(None).cast("string"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("said", said)
    hosts = stored(rows.where("host <> ''").groupBy("host").agg(
        F.every(F.coalesce(F.col("said") == "allow", F.lit(False))).alias("allow"),
        F.every(F.coalesce(F.col("said") == "block", F.lit(False))).alias("block")), "hosts")
    links = stored(host_links(pages.select(host.alias("host"), "html")), "links")
    trust, distrust = _seeds(hosts, "allow"), _seeds(hosts, "block")
    if not links.isEmpty():
        back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
        back = back.join(back.groupBy("source").agg((1 / F.count("*")).alias("share")), "source")
        trust, distrust = spread(links, trust), spread(back, distrust)
    else:  # nothing flows: every seed keeps what it started with
        trust, distrust = (s.withColumnRenamed("start", "score") for s in (trust, distrust))
    scores = stored(trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full"), "scores")
    judged = rows.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    own = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("said", own).alias("verdict"), "trust", "distrust")
