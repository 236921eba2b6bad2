"""URL filters: hand-written rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones, shrunk
towards its registered domain, which is shrunk towards its suffix, which is
shrunk towards the share over all hosts (a beta-binomial model per level). How
strongly each level pulls is estimated from how much its members differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from riskframe.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "org.uk")
# A prior weighs as much as this many labelled pages, at least and at most.
WEIGHT_RANGE = (1.0, 1000.0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def number_at_end(url: Column) -> Column:
    """The number that is the last part of a URL's path, before any file extension; null if there is none."""
    return F.regexp_extract(host_and_path(url)[1], r"/(\d+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is ``host/path``. It fits its host and all subdomains where the path
    starts with the rule's. The rules are a short hand-written list.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def domain_and_suffix(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host without port."""
    name = F.regexp_replace(host, r":\d*$", "")
    last = lambda n: F.substring_index(name, ".", -n)
    suffix = F.when(last(2).isin(*TWO_LABEL_SUFFIXES), last(2)).otherwise(last(1))
    return F.when(last(2).isin(*TWO_LABEL_SUFFIXES), last(3)).otherwise(last(2)), suffix


def _shrink(groups: DataFrame, parent_share: Column) -> DataFrame:
    """Add the posterior ``share`` and the ``weight`` (labelled pages and prior together) to groups with ``n`` and ``bad``.

    The groups' excess over binomial variation gives their correlation, and its
    inverse the weight of the prior. One row of sums is joined to all groups.
    """
    n, expected = F.col("n"), F.col("n") * parent_share
    spread = expected * (1 - parent_share)
    excess = F.sum(F.pow(F.col("bad") - expected, 2) - spread) / F.sum(spread * (n - 1))
    low, high = WEIGHT_RANGE
    prior = groups.agg(F.greatest(F.lit(low), F.least(F.lit(high), 1 / F.greatest(excess, F.lit(1e-9)) - 1)).alias("prior"))
    prior = prior.select(F.coalesce("prior", F.lit(high)).alias("prior"))
    weight = n + F.col("prior")
    share = (F.col("bad") + F.col("prior") * parent_share) / weight
    return groups.join(F.broadcast(prior)).withColumn("share", share).withColumn("weight", weight).drop("prior")


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Posterior ``share`` of bad pages and its ``weight`` per host, from ``host``, ``n`` labelled and ``bad`` pages.

    Hosts without labelled pages get their domain's share. Hosts are distinct and not null.
    """
    domain, suffix = domain_and_suffix(F.col("host"))
    hosts = cut_lineage(hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"))
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    overall = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    whole = hosts.agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n")).select(F.coalesce(overall, F.lit(0.5)).alias("above"))
    level = hosts.groupBy("suffix").agg(*sums).join(F.broadcast(whole))
    level = cut_lineage(_shrink(level, F.col("above")).select("suffix", F.col("share").alias("above")))
    level = hosts.groupBy("suffix", "domain").agg(*sums).join(level, "suffix")
    level = cut_lineage(_shrink(level, F.col("above")).select("suffix", "domain", F.col("share").alias("above")))
    return _shrink(hosts.join(level, ["suffix", "domain"]), F.col("above")).select("host", "n", "bad", "share", "weight")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    max_bad: float = 0.5,
    deviations: float = 1.645,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_at_least``.

    ``outcomes`` labels some pages: ``page_id`` and ``bad`` (boolean). A page under a
    rule gets the rule's verdict. Any other is blocked if its host's bad share
    exceeds ``max_bad`` even at the lower posterior bound, ``deviations``
    standard deviations below the mean, so a host is never blocked for want of
    labels.

    A null or malformed URL has an empty host, which is judged like any other.
    Labels with a null id or outcome, or for unknown pages, are ignored; several labels of a page
    all count, as do pages that repeat. Other columns are ignored.
    An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    labels = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")
    )
    seen = pages.join(labels, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    reputation = host_reputation(seen)
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    # Stored, so that the join can be split where one host has a large share of all pages.
    reputation = cut_lineage(
        reputation.select("host", F.col("share").alias("bad_share"), F.greatest(F.col("share") - deviations * error, F.lit(0.0)).alias("bad_at_least"))
    )
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > max_bad, "block").otherwise("allow")
    return pages.join(reputation, "host").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "bad_share", "bad_at_least"
    )
