"""URL filtering by rules and by the reputation of hosts.

A host's reputation is the share of its pages that turned out good.  Few pages
say little, so the share is drawn towards that of the registered domain, which
is drawn towards that of its suffix, and that towards the share of all pages.
How strongly is estimated from the data: the more alike the groups of a level
are, the more their parent's share counts (a beta-binomial prior per level).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which names are registered; a parameter, since registries change.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "co.nz",
                      "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.za")
LEAST_GOOD_SHARE = 0.5
# One-sided 97.5 % bound of the posterior, by its mean and standard deviation.
DEVIATIONS = 1.96


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z in lower case, and path without query and fragment; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, NULL if none does.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; a rule also holds for
    all subdomains and all paths that begin with its own.  It is an editor's
    short list: each rule becomes a part of the expression.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def suffix_and_domain(host: Column, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> tuple[Column, Column]:
    """The suffix and the registered domain of a host (the host itself, if it has no more labels)."""
    last_two = F.substring_index(host, ".", -2)
    long_suffix = last_two.isin(*two_label)
    return (F.when(long_suffix, last_two).otherwise(F.substring_index(host, ".", -1)),
            F.when(long_suffix, F.substring_index(host, ".", -3)).otherwise(last_two))


def _prior_strength(groups: DataFrame) -> float:
    """How many pages the parent's share is worth, from the spread of the groups' shares (method of moments).

    ``groups`` has ``n``, ``good`` and ``parent_share``.
    """
    m = F.col("parent_share")
    usual = m * (1 - m)
    row = groups.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - m, 2)).alias("seen"), F.sum(usual).alias("chance"),
                     F.sum(usual * (F.col("n") - 1)).alias("room")).first()
    if not row.room or row.seen is None:
        return 1.0
    alike = min(max((row.seen - row.chance) / row.room, 1e-4), 0.5)
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, two_label: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``(host, pages, good_share, upper_bound)`` from labelled pages ``(host, good)``, ``good`` being 0 or 1.

    Rows with a NULL label or host are left out.
    """
    suffix, domain = suffix_and_domain(F.col("host"), two_label)
    hosts = outcomes.where("good is not null and host is not null").groupBy("host") \
        .agg(F.count("*").alias("n"), F.sum("good").alias("good")) \
        .withColumn("suffix", suffix).withColumn("domain", domain).checkpoint()
    share = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    above, parents = hosts.withColumn("parent_share", F.lit(share).cast("double")), []
    for level in ("suffix", "domain"):
        keys = ["suffix", "domain"][:1 + (level == "domain")]
        groups = above.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.first("parent_share").alias("parent_share"))
        strength = _prior_strength(groups)
        drawn = groups.select(*keys, ((F.col("good") + strength * F.col("parent_share")) / (F.col("n") + strength)).alias("parent_share"))
        above = above.drop("parent_share").join(drawn, keys)
    strength = _prior_strength(above)
    a = F.col("good") + strength * F.col("parent_share")
    total = F.col("n") + strength
    mean = a / total
    return above.select("host", F.col("n").alias("pages"), mean.alias("good_share"),
                        F.least(F.lit(1.0), mean + DEVIATIONS * F.sqrt(mean * (1 - mean) / (total + 1))).alias("upper_bound"))


def page_outcomes(pages: DataFrame) -> DataFrame:
    """``(host, good)``: a page is good if its text has some length and hardly any symbols; NULL without HTML.

    A script or style that isn't closed takes the rest of the page, as in a browser.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b(?:.*?</\1>|.*)|<[^<>]*>|&[a-z]+;", " ")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%|", ""))
    good = F.when(F.col("html").isNotNull(), ((F.length(text) >= 200) & (symbols <= 0.02 * F.length(text))).cast("int"))
    return pages.select(host_and_path(F.col("url"))[0].alias("host"), good.alias("good"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_share, upper_bound)`` for every row of ``pages``.

    A page is blocked if its longest matching rule says so, or, without a rule,
    if even the upper bound of its host's share of good pages is below
    ``LEAST_GOOD_SHARE``.  Hosts without a labelled page are allowed.  A NULL url
    has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    # Rebalanced rows let adaptive execution split the join for a host with very many pages.
    known = host_reputation(outcomes).hint("rebalance")
    own = F.when(F.col("upper_bound") < LEAST_GOOD_SHARE, "block").otherwise("allow")
    return located.join(known, "host", "left") \
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(said, own).alias("verdict"), "good_share", "upper_bound")
