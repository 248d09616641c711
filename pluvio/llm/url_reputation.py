"""URL filter: host rules first, then an empirical-Bayes reputation of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.llm.common import keep

#: Verdict, host and start of the path of each rule.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits a host, or a domain above it, and starts the path: struct(rule, verdict)."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host, from ``outcomes(host, good)``; good is null for unlabelled pages.

    Returns host, mean and deviation of a beta posterior.  A host's prior is
    the posterior mean of its registered domain (the last two labels), whose
    prior comes from its suffix (the last label), and that one's from all
    pages.  How strongly a level holds to the one above is estimated from how
    much its shares differ beyond chance.
    """
    hosts = keep(
        outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n"))
        .select("host", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix"),
                F.coalesce("good", F.lit(0)).alias("good"), "n"),
        "hosts",
    )
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    share = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    above, key = None, None
    for level in ("suffix", "domain", "host"):
        parts = [level] if key is None else [level, key]
        counts = hosts.groupBy(*parts).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        counts = counts.withColumn("prior", F.lit(share)) if key is None else counts.join(above, key)
        strength = _strength(counts)
        a, b = F.col("good") + strength * F.col("prior"), F.col("n") - F.col("good") + strength * (1 - F.col("prior"))
        posterior = counts.select(level, (a / (a + b)).alias("mean"), F.sqrt(a * b / (a + b + 1)) / (a + b))
        posterior = posterior.toDF(level, "mean", "deviation")
        above, key = posterior.select(level, F.col("mean").alias("prior")), level
    return posterior


def _strength(counts: DataFrame) -> float:
    """Pages that a prior is worth: by moments, from the spread of shares around their priors."""
    row = counts.where("n > 0").agg(
        F.sum("n").alias("n"),
        F.sum(F.expr("n * pow(good / n - prior, 2)")).alias("spread"),
        F.sum(F.expr("prior * (1 - prior)")).alias("chance"),
        F.sum(F.expr("(n - 1) * prior * (1 - prior)")).alias("most"),
    ).first()
    if not row["n"]:
        return 2.0
    between = max(row["spread"] - row["chance"], 0) / max(row["most"], 1e-9)
    return min(max(1 / max(between, 1e-3) - 1, 1.0), 1000.0)


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]] = RULES,
    least_good: float = 0.5,
    deviations: float = 1.64,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    Pages that a rule decides are the labelled outcomes that host reputations
    are learned from.  Any other page is blocked if its host is surely bad: the
    upper bound of the share of good pages, ``deviations`` above its posterior
    mean, lies below ``least_good``.  Null URLs and those without a host share
    the reputation of the empty host.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("by", matching_rule(F.col("host"), F.col("path"), rules))
    good = F.when(F.col("by.verdict") == "allow", 1).when(F.col("by.verdict") == "block", 0)
    upper = F.col("mean") + deviations * F.col("deviation")
    known = reputation(ruled.select("host", good.alias("good")))
    return ruled.join(known, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", F.when(upper < least_good, "block").otherwise("allow")).alias("verdict"),
    )


def keep_allowed(pages: DataFrame, **options) -> DataFrame:
    """The pages whose URL is allowed; all columns stay."""
    key = options.get("id_col", "page_id")
    allowed = judge_urls(pages, **options).where("verdict = 'allow'").select(F.col("page_id").alias(key)).distinct()
    return pages.join(allowed, key, "left_semi")
