"""URL filters: a short rule list first, then the reputation of the host.

A rule allows or blocks a host with all its subdomains, below a path.  Pages that
no rule covers are judged by what is known of other pages near them.  Each known
page outcome (bad or not) counts for its host, its registered domain and its
suffix.  The share of bad pages is estimated from the top down: a suffix is drawn
towards the share of all pages, a domain towards its suffix and a host towards
its domain.  How strongly follows from the data: the less the members of a level
differ beyond chance, the more they borrow from the level above (an empirical
beta-binomial prior).  A page is blocked if even the lower bound of its host's
posterior is above a limit, so a host is never blocked on thin evidence.

Everything is a Spark expression.  Outcomes are summed per host before they are
shuffled, so a host with a third of all pages is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import string_lit
from profspark.session import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels below which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the next ``? #``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the ``(action, host/path)`` rules that fits, and its action; both null if none does.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  The list becomes one expression, so it should stay short.
    """
    fits = []
    for action, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        inside = f"({host} = {string_lit(name)} OR endswith({host}, {string_lit('.' + name)})) AND startswith({path}, {string_lit(slash + start)})"
        fits.append((inside, rule, action))
    found = [" ".join(f"WHEN {inside} THEN {string_lit(x[i])}" for inside, *x in fits) for i in (0, 1)]
    return tuple(F.expr(f"CASE {x} END") if x else F.lit(None).cast("string") for x in found)


def _levels(host: Column) -> list[Column]:
    """Suffix and registered domain; user and port don't count, an address is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    suffix = F.substring_index(name, ".", -2)
    suffix = F.when(suffix.isin(*TWO_LABEL_SUFFIXES), suffix).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(suffix.contains("."), F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    address = name.rlike(r"^[0-9.]+$|^\[")
    return [F.when(address, "").otherwise(suffix).alias("suffix"), F.when(address, name).otherwise(domain).alias("domain")]


def host_reputation(outcomes: DataFrame, certainty: float = 1.645) -> DataFrame:
    """Posterior share of bad pages for each host: ``host, known, bad_share, at_least``.

    ``outcomes`` has one row ``host, bad`` per page; ``bad`` is null where the
    outcome is unknown, and such hosts get what their domain and suffix say.
    ``at_least`` is the posterior mean less ``certainty`` standard deviations.
    """
    bad = F.col("bad").cast("boolean")
    hosts = outcomes.groupBy("host").agg(F.count(bad).alias("n"), F.count(F.when(bad, 1)).alias("k"))
    hosts = saved(outcomes.sparkSession, hosts.select("host", *_levels(F.col("host")), "n", "k"), "host-outcomes")
    added = F.sum("n").alias("n"), F.sum("k").alias("k")
    n, k = hosts.agg(*added).first()
    # With one page of each kind added, the overall share is never 0 or 1.
    suffixes = _posterior(hosts.groupBy("suffix").agg(*added).withColumn("prior", F.lit(((k or 0) + 1) / ((n or 0) + 2))))
    suffixes = suffixes.select("suffix", F.col("share").alias("prior"))
    domains = _posterior(hosts.groupBy("suffix", "domain").agg(*added).join(suffixes, "suffix"))
    domains = domains.select("suffix", "domain", F.col("share").alias("prior"))
    judged = _posterior(hosts.join(domains, ["suffix", "domain"]))
    lower = F.greatest(F.lit(0.0), F.col("share") - certainty * F.col("deviation"))
    return judged.select("host", F.col("n").alias("known"), F.col("share").alias("bad_share"), lower.alias("at_least"))


def _posterior(members: DataFrame) -> DataFrame:
    """Add mean and deviation of each member's share, given ``k`` bad pages of ``n`` and the ``prior`` share.

    In a beta-binomial, the squares of ``k - n p`` add up to ``n p (1 - p) (1 +
    (n - 1) r)``.  The more members differ, the larger ``r`` and the fewer pages,
    ``1 / r - 1``, the prior weighs.
    """
    chance = F.expr("n * prior * (1 - prior)")
    excess, most = members.agg(F.sum(F.expr("(k - n * prior) * (k - n * prior)") - chance), F.sum(chance * (F.col("n") - 1))).first()
    r = min(0.9, max(0.001, excess / most)) if most else 0.1
    weight = 1 / r - 1
    share = (F.col("k") + weight * F.col("prior")) / (F.col("n") + weight)
    return members.withColumn("share", share).withColumn("deviation", F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1)))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], outcomes: DataFrame | None = None, limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, at_least`` for each row of ``pages``, from its ``url``.

    ``rules`` are pairs like ``("block", "example.com/en/")``; the longest that
    fits decides.  Other pages are blocked if their host's ``at_least`` is above
    ``limit``.  ``outcomes`` has known outcomes ``url, bad`` of pages; without
    it, the pages that a rule judges are the known ones.  A null url, or one
    without ``://``, has an empty host and path.  Repeated rows are kept.
    """
    rule, action = matching_rule("host", "path", rules)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumns({"rule": rule, "action": action})
    known = judged.select("host", (F.col("action") == "block").alias("bad"))
    if outcomes is not None:
        hosts = known.select("host", F.lit(None).cast("boolean").alias("bad"))
        known = hosts.unionByName(outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("boolean").alias("bad")))
    reputation = saved(pages.sparkSession, host_reputation(known).select("host", "at_least"), "host-reputation")
    by_host = F.when(F.col("at_least") > limit, "block").otherwise("allow")
    return judged.join(reputation, "host").select("page_id", "host", "path", "rule", F.coalesce("action", by_host).alias("verdict"), "at_least")
