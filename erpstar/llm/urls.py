"""URL filters: allow and block rules for hosts and paths.

Each URL is expanded into expressions, one for every pair of a host suffix
and a path prefix; expressions meet rules by a short prefix of their SHA-256
digest, and the full digest confirms the match.  The longest rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Hex digits of the digest that the first, equal-key join compares.
SHORT = 8


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, A-Z in lower case; empty for null or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  Of the
    rules that fit a URL the one with the longest text ``host + path`` wins,
    of equally long ones the one with the longer host, then a block.  URLs that
    no rule fits, null and malformed ones included, get a null rule and
    ``otherwise``.  Rows with the same URL are judged once.  Columns of
    ``pages`` that bear one of the four names are replaced.
    """
    rules = rules.select("verdict", "host", "path").distinct().select(
        F.col("verdict").alias("rule_verdict"), F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule_text"), F.length("path").alias("path_length"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("rule_digest"))
    # Only prefix lengths that some rule has can match one.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect()) or [0]

    distinct = pages.select(F.col(url).alias("judged_url")).where(F.col("judged_url").isNotNull()).distinct()
    labels = F.split(url_host(F.col("judged_url")), r"\.", -1)
    path = url_path(F.col("judged_url"))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n))
                                         for n in lengths]))
    expressions = (
        distinct.select("judged_url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("judged_url", "suffix", F.explode("prefixes").alias("prefix"))
        .select("judged_url", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("digest")))
    best = (
        expressions.join(rules, F.substring("digest", 1, SHORT) == F.substring("rule_digest", 1, SHORT))
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("judged_url")
        .agg(F.max(F.struct(F.length("rule_text"), "host_length", F.col("rule_verdict") == BLOCK,
                            "rule_text", "rule_verdict")).alias("best")))
    given = pages.drop("host", "path", "rule", "verdict")
    return (given.join(best, given[url] == best["judged_url"], "left")
            .select(*[given[c] for c in given.columns], url_host(given[url]).alias("host"),
                    url_path(given[url]).alias("path"), F.col("best.rule_text").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict")))
