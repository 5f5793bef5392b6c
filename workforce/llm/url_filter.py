"""Filter pages by rules on their address, and by the reputation of their host.

The rules label pages as blocked or not. The share of blocked pages of each
host is shrunk towards that of its registered domain, which is shrunk towards
that of its suffix, and that towards the share among all pages: each level is a
beta-binomial prior for the next. Pages without a rule are blocked when their
host's share is high with certainty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Verdict, host and start of the path; a rule also holds for all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path_of(url: str | Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def prior_strength(units: DataFrame, n: str, k: str) -> Column:
    """How many pages the prior ``p`` of the ``units`` is worth, by the method of moments.

    The more the shares ``k`` / ``n`` differ from ``p`` beyond chance, the less it is worth: from 1 to 1000 pages.
    """
    chance = F.col("p") * (1 - F.col("p"))
    excess = F.sum((F.col(k) - F.col(n) * F.col("p")) ** 2 - F.col(n) * chance)
    alike = F.try_divide(excess, F.sum(F.col(n) * (F.col(n) - 1) * chance))
    bounded = F.least(F.greatest(F.coalesce(alike, F.lit(0.0)), F.lit(1 / 1001)), F.lit(0.5))
    return units.select(1 / bounded - 1).scalar()


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of the blocked share of each host.

    ``outcomes`` holds ``host`` and ``blocked`` (0 or 1). Each level's prior has the mean
    of the level above and a strength estimated from all its members. Returns ``host``, ``share`` and ``weight``, the mean and
    the pages it rests on.
    """
    hosts = outcomes.groupBy("host").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("k"))
    levels = hosts.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    shrunk = lambda k, n, strength: (F.col(k) + strength * F.col("p")) / (F.col(n) + strength)
    domains = levels.groupBy("suffix", "domain").agg(F.sum("n").alias("dn"), F.sum("k").alias("dk"))
    suffixes = domains.groupBy("suffix").agg(F.sum("dn").alias("sn"), F.sum("dk").alias("sk"))
    everywhere = Window.partitionBy()  # a row for each suffix
    mean = (F.sum("sk").over(everywhere) + 1) / (F.sum("sn").over(everywhere) + 2)
    suffixes = suffixes.select("suffix", "sn", "sk", mean.alias("p"))
    suffixes = suffixes.select("suffix", shrunk("sk", "sn", prior_strength(suffixes, "sn", "sk")).alias("p"))
    domains = domains.join(suffixes, "suffix")
    domains = domains.select("domain", shrunk("dk", "dn", prior_strength(domains, "dn", "dk")).alias("p"))
    hosts = levels.join(domains, "domain")
    strength = prior_strength(hosts, "n", "k")
    return hosts.select("host", shrunk("k", "n", strength).alias("share"), (F.col("n") + strength).alias("weight"))


def judge(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    limit: float = 0.5,
    deviations: float = 1.645,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every page.

    Returns the id column, ``host``, ``path``, ``rule`` (NULL where none fits),
    ``verdict`` and ``share``, the host's posterior share of blocked pages. A
    page without a rule is blocked if the lower bound of that share, so many
    standard deviations below it, exceeds ``limit``. URLs that are NULL or have no ``://``
    belong to the empty host. Repeated rows are kept, other columns ignored.
    """
    parsed = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    ruled = parsed.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules))
    known = reputations(ruled.select("host", F.coalesce(F.col("ruled.verdict") == "block", F.lit(False)).cast("int").alias("blocked")))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    own = F.when(F.col("share") - deviations * spread > limit, "block").otherwise("allow")
    return ruled.join(known, "host").select(
        F.col("id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", own).alias("verdict"), "share",
    )


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page below ``root``."""
    return judge(spark.read.parquet(f"{root}/pages.parquet"))
