"""URL filtering by rules and by the reputation of hosts.

A host's rate of poor pages is shrunk towards that of its registered domain,
which is shrunk towards that of its suffix, by beta-binomial priors. A host is
blocked if even the lower bound of its rate is too high, so a few poor pages
don't condemn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import checkpointed, read

#: Verdicts for hosts with all their subdomains and the start of a path; the longest rule that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Endings of two labels under which names are registered.
PAIRED_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str) -> Column:
    found = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ASCII_UPPER, ASCII_LOWER), F.lit(""))


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(f"/{start}")

    return F.coalesce(*[F.when(fits(rule), rule) for rule in sorted(rules, key=lambda rule: (-len(rule), rule))], F.lit(None).cast("string"))


def poor_page(html: str) -> Column:
    """Whether a tenth of a page's words or more end in runs of symbols or stand between bars."""
    words = F.regexp_replace(F.col(html), r"(?s)<[^>]*>", " ")
    odd = F.regexp_count(words, F.lit(r"(?:[#$%&*]{2,}|!!|(?<=\s)\|)(?=\s)"))
    return F.coalesce(odd * 10 >= F.regexp_count(words, F.lit(r"\S+")), F.lit(False)) & (F.length(html) > 0)


def reputation(outcomes: DataFrame) -> DataFrame:
    """``(host, pages, rate, bound)`` from ``(host, poor)``, one row per judged page.

    ``rate`` is the posterior mean of the host's share of poor pages and
    ``bound`` its lower bound at 95 %, by the normal approximation. How far
    hosts are shrunk follows from how much they differ from each other.
    """
    hosts = checkpointed(outcomes.where("poor is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("poor").cast("int")).alias("k")))
    labels = F.split(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.")
    tail = lambda n: F.array_join(F.slice("labels", F.greatest(F.size("labels") - n + 1, F.lit(1)), n), ".")
    paired = tail(2).isin(*PAIRED_SUFFIXES)
    named = hosts.withColumn("labels", labels).withColumn("suffix", F.when(paired, tail(2)).otherwise(tail(1))).withColumn(
        "domain", F.when(paired, tail(3)).otherwise(tail(2))
    )
    total = hosts.agg(F.count("*"), F.sum("n"), F.sum("k"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("k") * F.col("k") / F.col("n"))).first()
    count, n, k = total[0], total[1] or 0, total[2] or 0
    mean = (k + 0.5) / (n + 1)
    spread = mean * (1 - mean)
    # the correlation of pages within a host, from the variance between hosts, gives the prior's weight in pages
    free = n - total[3] / n - (count - 1) if n else 0
    within = ((total[4] - k * k / n) / spread - (count - 1)) / free if free > 0 else 0.0
    weight = 1 / min(max(within, 0.01), 0.5) - 1

    def shrunk(level: str, prior: Column) -> Column:
        return (F.col(f"{level}_k") + weight * prior) / (F.col(f"{level}_n") + weight)

    suffixes = named.groupBy("suffix").agg(F.sum("n").alias("suffix_n"), F.sum("k").alias("suffix_k")).withColumn("suffix_rate", shrunk("suffix", F.lit(mean)))
    domains = named.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk("domain", F.col("suffix_rate")).alias("domain_rate"))
    rated = named.join(domains, "domain").select("host", "n", ((F.col("k") + weight * F.col("domain_rate")) / (F.col("n") + weight)).alias("rate"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + weight + 1))
    return rated.select("host", F.col("n").alias("pages"), "rate", F.greatest(F.col("rate") - 1.645 * deviation, F.lit(0.0)).alias("bound"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, limit: float = 0.25) -> DataFrame:
    """``(page_id, host, path, rule, verdict, rate, bound)`` of every page of ``(page_id, url, poor)``.

    The verdict is that of the longest rule that fits. Without a rule, a host
    is blocked if the lower bound of its rate of poor pages is over ``limit``.
    A null URL, or one without ``://``, has an empty host and path and is
    judged with its like. Pages with a null ``poor`` are judged but don't count.
    """
    named = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), "poor")
    judged = named.join(reputation(named.select("host", "poor")), "host", "left").withColumn("rule", fitting_rule("host", "path", rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    by_host = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "rate", "bound")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page, by rules and by how its host's pages look."""
    return filter_urls(read(spark, tables_dir, "pages").select("page_id", "url", poor_page("html").alias("poor")))
