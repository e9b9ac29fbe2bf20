"""Filtering of web pages by URL rules and by the reputation of their hosts.

Each host's share of good pages is estimated from labelled pages. Hosts with few
labels borrow from their registered domain, domains from their suffix, and
suffixes from the whole crawl: every level is a beta-binomial posterior whose
prior is the posterior mean of the level above. A page is blocked when even the
upper posterior bound of its host's share is below the least acceptable share.
Everything is built-in column expressions, aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import written
from tidemark.operators.skew import salted_join, sampled

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule is (verdict, ``host/path``). It fits its host and all subdomains where the
    page's path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix and one more label, or the whole host where it has no more."""
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - F.size(F.split(suffix, r"\.")), F.lit(1)), F.size(labels)), ".")


def public_suffix(host: Column, long_suffixes: Sequence[str] = ()) -> Column:
    """The longest of ``long_suffixes`` (such as ``co.uk``) that ends the host, else its last label."""
    suffix = F.element_at(F.split(host, r"\."), -1)
    for name in sorted(long_suffixes, key=len):
        suffix = F.when((host == name) | host.endswith(f".{name}"), F.lit(name)).otherwise(suffix)
    return suffix


def _shrunk(groups: DataFrame, parent_share: str) -> tuple[DataFrame, float]:
    """Posterior mean ``share`` of each group, and the weight of the prior in pages.

    The weight follows from how far group shares spread beyond binomial chance.
    """
    p = F.greatest(F.least(F.col(parent_share), F.lit(1 - 1e-6)), F.lit(1e-6))
    seen = groups.where("n > 0")
    excess = F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - p, 2) / (p * (1 - p)) - 1)
    spread = seen.agg(excess.alias("excess"), F.sum(F.col("n") - 1).alias("free")).first()
    overlap = min(max((spread["excess"] or 0.0) / max(spread["free"] or 0, 1), 1e-3), 0.5)
    weight = 1 / overlap - 1
    return groups.withColumn("share", (F.col("k") + weight * p) / (F.col("n") + weight)), weight


def host_reputation(hosts: DataFrame, z: float = 1.645, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """Posterior ``share`` of good pages of each host and its ``upper`` bound.

    ``hosts`` has one row per ``host`` with ``n`` labelled pages, ``k`` of them good; ``n``
    may be 0, and the host then has its domain's share. ``z`` is the bound's distance
    from the mean in standard deviations.
    """
    suffix = public_suffix(F.col("host"), long_suffixes)
    hosts = hosts.withColumn("suffix", suffix).withColumn("domain", registered_domain(F.col("host"), F.col("suffix")))
    counts = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    domains = hosts.groupBy("suffix", "domain").agg(*counts)
    suffixes = domains.groupBy("suffix").agg(*counts)
    total = suffixes.agg(*counts).first()
    overall = ((total["k"] or 0) + 1) / ((total["n"] or 0) + 2)
    suffixes, _ = _shrunk(suffixes.withColumn("overall", F.lit(overall)), "overall")
    domains, _ = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("above")), "suffix"), "above")
    named = domains.select("domain", F.col("share").alias("above"))
    rated, weight = _shrunk(hosts.join(named, "domain"), "above")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return rated.select("host", "n", "k", "share", (F.col("share") + z * deviation).alias("upper"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    least_share: float = 0.5,
    z: float = 1.645,
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` and ``upper_share`` of every page.

    ``outcomes`` holds labelled pages as ``page_id`` and ``good`` (0 or 1; null rows do not
    count, several labels of a page all do). A fitting rule decides; else ``verdict`` is
    ``block`` where the upper bound is below ``least_share``, and ``allow`` otherwise. Null
    urls and urls without ``://`` share the empty host. Repeated pages are all returned.
    Without labels every host has the even share, and only rules block.
    """
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = outcomes.select("page_id", F.col("good").cast("long").alias("good"))
    hosts = (
        keyed.select("page_id", "host")
        .join(labels, "page_id", "left")
        .groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
    )
    hosts = written(hosts, "hosts")  # each level's estimate reads it
    rated = host_reputation(hosts, z, long_suffixes).select(F.col("host").alias("rated_host"), "share", "upper")
    own = F.when(F.col("upper") < least_share, "block").otherwise("allow")
    ruled = keyed.withColumn("found", url_rule(F.col("host"), F.col("path"), rules))
    # One host may have a large part of all pages.
    judged = salted_join(ruled, rated, ["host"], ["rated_host"], "inner", spread_by=["page_id", "path"], sample=sampled(keyed.select("host")), side_bound=hosts)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", own).alias("verdict"),
        F.col("share").alias("good_share"),
        F.col("upper").alias("upper_share"),
    )
