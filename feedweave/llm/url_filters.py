"""Allow and block rules for URLs.

A rule names a host and a path and applies to that host and all its
subdomains when the URL's path starts with the rule's path; the longest
applicable rule decides.  Instead of testing every URL against every rule, each
URL is expanded into the host suffixes and path prefixes that some rule could
name.  Expansions meet the rules in an equi-join on a short hash prefix, and
the full digest confirms the match, so the number of rules hardly matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8

DEFAULT_VERDICT = "allow"


def _translate_upper(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null or when there is no ``://``."""
    return _translate_upper(F.coalesce(
        F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression_digest(host: Column, path: Column) -> Column:
    # A host holds no "/", so the first one ends it and the text is unambiguous.
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def rule_table(spark, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules from ``(verdict, host, path)`` tuples, verdict ``allow`` or ``block``."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def _matches(keys: DataFrame, rules: DataFrame, labels: list[int], lengths: list[int]) -> DataFrame:
    """The deciding rule of every ``keys(host, path)`` row that has one."""
    parts = F.split("host", r"\.")
    hosts = F.array_distinct(F.transform(
        F.filter(F.array(*[F.lit(n) for n in labels]), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), ".")))
    paths = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (keys.withColumn("suffix", F.explode(hosts))
                .withColumn("prefix", F.explode(paths))
                .withColumn("digest", _expression_digest(F.col("suffix"), F.col("prefix")))
                .select("host", "path", "digest",
                        F.substring("digest", 1, PREFIX_DIGITS).alias("short")))
    named = (rules.withColumn("digest", _expression_digest(F.col("host"), F.col("path")))
             .select(F.substring("digest", 1, PREFIX_DIGITS).alias("short"),
                     F.col("digest").alias("rule_digest"), "verdict",
                     F.concat("host", "path").alias("rule"),
                     F.length("host").alias("host_length")))
    # Longest rule first; of equally long ones the longer host, then "block".
    precedence = F.struct(F.length("rule"), F.col("host_length"), F.col("verdict"), F.col("rule"))
    return (expanded.join(named, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("__decision")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A URL that no rule
    applies to has a null ``rule`` and is allowed.  Null and malformed URLs
    have an empty host and path, which no rule with a host matches.  Existing
    columns named like the added ones are replaced.  Every row is kept,
    repeated ones too.

    Only the last labels of a host and the first characters of a path can
    matter, as many as the longest rule has; URLs are reduced to these before
    they are expanded, so a site with very many pages is expanded once.
    """
    shape = rules.agg(F.sort_array(F.collect_set(F.size(F.split("host", r"\.")))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    added = ["host", "path", "rule", "verdict"]
    judged = (pages.drop(*[c for c in added if c != url_col])
              .withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}))
    if not shape["labels"]:
        return (judged.withColumn("rule", F.lit(None).cast("string"))
                .withColumn("verdict", F.lit(DEFAULT_VERDICT)))
    near_host = F.substring_index("host", ".", -max(shape["labels"]))
    near_path = F.substring("path", 1, max(shape["lengths"]))
    keys = judged.select(near_host.alias("host"), near_path.alias("path")).distinct()
    decisions = (_matches(keys, rules, shape["labels"], shape["lengths"])
                 .withColumnsRenamed({"host": "__near_host", "path": "__near_path"}))
    return (judged.withColumn("__near_host", near_host).withColumn("__near_path", near_path)
            .join(decisions, ["__near_host", "__near_path"], "left")
            .withColumn("rule", F.col("__decision.rule"))
            .withColumn("verdict", F.coalesce("__decision.verdict", F.lit(DEFAULT_VERDICT)))
            .drop("__decision", "__near_host", "__near_path"))
