"""URL filter: explicit rules first, then the reputation of the host.

A host's reputation is its share of good pages among those with a known
outcome.  Few outcomes say little, so each level leans on the one above it:
the suffix (``net``) on all pages, the registered domain on its suffix, the
host on its domain.  Each level's outcomes update a beta prior whose mean is
the posterior mean above and whose weight is estimated from how much the
children of that level differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

LEVELS = ("suffix", "domain", "host")
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


def host_of(url: Column) -> Column:
    """Text from the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, "host/path") that fits, as struct<rule, verdict>.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column) -> list[Column]:
    """Suffix (last label), registered domain (last two) and host."""
    return [F.substring_index(host, ".", -1).alias("suffix"),
            F.substring_index(host, ".", -2).alias("domain"), host.alias("host")]


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages per host of ``outcomes`` (host, good boolean).

    ``outcomes`` lists every host to judge; a null ``good`` counts for
    nothing, so a host without outcomes gets its domain's share.  Returns
    host, share and upper: the share plus ``z`` posterior deviations.
    Outcomes are summed per host before anything is shuffled, so a host may
    hold any part of the rows.
    """
    good = F.col("good").cast("int")
    per_host = outcomes.groupBy("host").agg(F.coalesce(F.sum(good), F.lit(0)).alias("good"),
                                            F.count("good").alias("n"))
    table = stored(per_host.select(*_levels(F.col("host")), "good", "n"), "reputation-hosts")
    everything = table.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("share")).first()["share"]
    above, parent = None, []
    for level in LEVELS:
        keys = [*parent, level]
        counts = table.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        if above is None:
            counts = counts.withColumn("prior", F.lit(0.5 if everything is None else everything))
        else:
            counts = counts.join(above, parent)
        strength = F.lit(_strength(counts))
        share = (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength)
        scored = counts.select(*keys, "n", share.alias("prior"), (F.col("n") + strength).alias("weight"))
        above, parent = scored.select(*keys, "prior"), keys
    deviation = F.sqrt(F.col("prior") * (1 - F.col("prior")) / (F.col("weight") + 1))
    return scored.select("host", F.col("prior").alias("share"), (F.col("prior") + z * deviation).alias("upper"))


def _strength(counts: DataFrame) -> float:
    """Weight of the prior by the method of moments.

    With p the prior mean and n outcomes, E[(good - n p)^2] is
    n p (1 - p) (1 + (n - 1) / (strength + 1)).
    """
    p, n = F.col("prior"), F.col("n")
    row = counts.where("n > 0").agg(
        F.sum((F.col("good") - n * p) ** 2).alias("seen"), F.sum(n * p * (1 - p)).alias("alone"),
        F.sum(n * (n - 1) * p * (1 - p)).alias("pairs")).first()
    if not row["pairs"]:
        return MIN_STRENGTH
    extra = (row["seen"] - row["alone"]) / row["pairs"]
    return MAX_STRENGTH if extra <= 0 else min(MAX_STRENGTH, max(MIN_STRENGTH, 1 / extra - 1))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], min_good: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's share for every page.

    A page that a rule fits gets that rule's verdict.  These verdicts are the
    known outcomes from which hosts earn their reputation; any other page is
    blocked when even the upper bound of its host's share of good pages is
    under ``min_good``.  Null and malformed urls have an empty host, which is
    judged like any other.  Other columns are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("by", rule_for(F.col("host"), F.col("path"), rules))
    known = ruled.select("host", (F.col("by.verdict") == "allow").alias("good"))
    hosts = host_reputation(known)
    judged = F.when(F.col("upper") < min_good, "block").otherwise("allow")
    return ruled.join(hosts, "host").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", judged).alias("verdict"), "share")
