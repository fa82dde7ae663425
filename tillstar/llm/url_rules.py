"""Allow and block lists for URLs, by host suffix and path prefix.

A URL is expanded into every expression that a fitting rule could have: each
suffix of its host at a dot, with each prefix of its path that is as long as some
rule's path. Expressions and rules meet in an equi-join on a short prefix of their
SHA-256 digest; the full digest then confirms the match, and the longest fitting
rule decides. The work grows with the distinct URLs, whatever the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.common import UPPER, free_name, prepare

HASH_PREFIX_HEX = 8
RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A to Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and each of its parent domains."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has a host, a path and a verdict in each row. A rule fits its host and
    all its subdomains if the URL's path starts with the rule's path. The rule with
    the longest host and path decides; among equals, the longer host, then ``block``.
    A URL that no rule fits gets ``default`` and no rule. Missing URLs and texts without ``://``
    have an empty host and path. Rules without a host or verdict are ignored, and a
    missing rule path fits every path. Columns of ``pages`` with the names added
    here are replaced; repeated rows are all kept.
    """
    prepare(pages.sparkSession)
    rules = rules.where("host is not null and host <> '' and verdict is not null").select(
        F.translate("host", UPPER, UPPER.lower()).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    expression = F.concat(F.col("host"), F.lit("\n"), F.col("path"))
    listed = rules.select(
        F.sha2(expression, 256).alias("rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    ).withColumn("short", F.substring("rule_digest", 1, HASH_PREFIX_HEX))
    # At most as many values as a URL has characters.
    lengths = sorted(row[0] for row in rules.select(F.length("path")).distinct().collect())

    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    urls = pages.select(url.alias("judged_url")).distinct()
    parts = urls.select("judged_url", url_host(F.col("judged_url")).alias("h"), url_path(F.col("judged_url")).alias("p"))
    expanded = (
        parts.select("judged_url", "p", F.explode(host_suffixes(F.col("h"))).alias("host"))
        .select("judged_url", "host", "p", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n"))
        .where(F.col("n") <= F.length("p"))
        .select("judged_url", "host", F.expr("substring(p, 1, n)").alias("path"))
        .select("judged_url", F.sha2(expression, 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, HASH_PREFIX_HEX))
    )
    decided = (
        expanded.join(listed, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("judged_url")
        .agg(F.max("found").alias("found"))
    )
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    own, found = free_name("judged_url", pages.columns), free_name("found", pages.columns)
    return (
        pages.withColumn(own, url)
        .join(decided.select(F.col("judged_url").alias(own), F.col("found").alias(found)), own, "left")
        .select(
            *kept,
            url_host(F.col(own)).alias("host"),
            url_path(F.col(own)).alias("path"),
            F.col(f"{found}.rule").alias("rule"),
            F.coalesce(f"{found}.verdict", F.lit(default)).alias("verdict"),
        )
    )
