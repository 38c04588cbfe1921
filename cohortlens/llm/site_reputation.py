"""Pages judged by address: fixed allow and block rules first, then the reputation of their host.

Reputation comes from labelled pages.  A host with few labels borrows from its registered domain, and that
from its suffix: at each level, the outcomes above set a beta prior whose weight is estimated from how much
the groups below differ (empirical Bayes).  A host is blocked when even the upper bound of its share of good
pages is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.tables import table

#: Host and path prefix -> verdict; a rule covers subdomains, and the longest that fits decides.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Block when the share of good pages is below this with a posterior probability of about 95 %.
LEAST_GOOD = 0.5
BOUND = 1.645
#: Suffixes under which names are registered one level deeper.
DEEP_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "or.jp", "co.nz", "com.br", "co.in", "co.za", "com.cn", "github.io")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): between the first ``://`` and ``/ ? #``, A-Z in lower case; then up to ``? #``.  Empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, else null."""
    out = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.lit(rule)) if out is None else out.when(fits, F.lit(rule))
    return F.lit(None).cast("string") if out is None else out


def _prior_weight(groups: DataFrame, parent: str) -> float:
    """Beta-binomial weight of the parent's share, by moments: pages a group's own outcomes must number to count as much."""
    rows = groups.where("n > 0").withColumn("p", F.col(f"{parent}_mean"))
    expected = F.col("p") * (1 - F.col("p"))
    s = rows.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("p"), 2)).alias("spread"), F.sum(expected).alias("noise"), F.sum(F.col("n") * expected).alias("room")
    ).first()
    if not s["room"]:
        return 10.0
    between = max((s["spread"] - s["noise"]) / max(s["room"] - s["noise"], 1e-9), 1e-3)
    return min(max(1 / between - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(host, n, good, mean, upper) from labelled pages (host, good boolean): posterior mean and upper bound of the share of good pages.

    ``others`` (host) names more hosts to judge; those without labels have what their domain, suffix or all pages say.
    """
    seen = outcomes.select("host", "good")
    if others is not None:
        seen = seen.union(others.select("host", F.lit(None).cast("boolean")))
    hosts = seen.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    labels = F.split("host", r"\.")
    deep = F.substring_index("host", ".", -2).isin(*DEEP_SUFFIXES)
    hosts = hosts.withColumn("suffix", F.when(deep, F.substring_index("host", ".", -2)).otherwise(F.element_at(labels, -1)))
    hosts = hosts.withColumn("domain", F.when(deep, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)))
    total = hosts.agg(F.sum("n"), F.sum("good")).first()
    level = hosts.withColumn("all_mean", F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2)))
    parent = "all"
    for name in ("suffix", "domain"):
        groups = level.groupBy(name).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first(f"{parent}_mean").alias(f"{parent}_mean"))
        weight = _prior_weight(groups, parent)
        mean = (F.col("good") + weight * F.col(f"{parent}_mean")) / (F.col("n") + weight)
        level = level.join(groups.select(name, mean.alias(f"{name}_mean")), name)
        parent = name
    weight = _prior_weight(level, parent)
    a = F.col("good") + weight * F.col("domain_mean")
    size = F.col("n") + weight
    mean = a / size
    return level.select("host", "n", "good", mean.alias("mean"), (mean + BOUND * F.sqrt(mean * (1 - mean) / (size + 1))).alias("upper"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, url_col: str = "url") -> DataFrame:
    """The pages with ``site_host``, ``site_path``, ``rule`` and ``verdict`` (allow or block).

    ``outcomes`` has labelled addresses (url, good boolean); null outcomes are left out.  Hosts without labels
    are judged by their domain, else their suffix, else all pages.  Pages without a host are allowed unless a
    rule says otherwise.
    """
    host, path = url_parts(pages[url_col])
    known = outcomes.where("good is not null").select(url_parts(F.col("url"))[0].alias("host"), "good")
    judged_hosts = host_reputation(known, pages.select(host.alias("host"))).where((F.col("upper") < LEAST_GOOD) & (F.col("host") != ""))
    bad = judged_hosts.select(F.col("host").alias("site_host"), F.lit(True).alias("site_bad"))
    judged = pages.withColumns({"site_host": host, "site_path": path}).join(bad, "site_host", "left")
    rule = matching_rule(F.col("site_host"), F.col("site_path"))
    decided = F.create_map(*(F.lit(x) for pair in RULES.items() for x in pair))
    verdict = F.coalesce(F.try_element_at(decided, F.col("rule")), F.when(F.col("site_bad"), "block").otherwise("allow"))
    return judged.withColumn("rule", rule).withColumn("verdict", verdict).drop("site_bad")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, learning from pages whose document is labelled for quality.

    The number in a page's address is the id of the document it shows.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").select(F.col("doc_id").alias("shown"), (F.col("quality") == 1).alias("good"))
    shown = pages.withColumn("shown", F.regexp_extract(url_parts(F.col("url"))[1], r"/(\d{1,18})(?:\D|$)", 1).try_cast("long"))
    judged = judge_pages(pages, shown.join(labels, "shown"))
    return judged.select("page_id", F.col("site_host").alias("host"), F.col("site_path").alias("path"), "rule", "verdict")
