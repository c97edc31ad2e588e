"""Allow and block rules for URLs, matched by host suffix and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HASH_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def match_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict of every page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains where the URL's path starts with the rule's path.  The
    longest fitting rule decides; of equal rules, ``block`` wins.  Without a
    rule (also for null and odd URLs) the verdict is ``default``.

    Each URL is expanded into the host suffixes and path prefixes whose lengths
    occur among the rules, joined on a short hash prefix and confirmed by the
    full digest.  Only different (host, path) pairs are expanded, so a busy
    site costs no more than its pages' different paths.  Returns the input
    columns with ``host``, ``path``, ``rule`` and ``verdict`` (replacing input
    columns of these names).
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    expression = F.concat("host", "path")
    rules = rules.filter("host is not null and path is not null and verdict is not null").select(
        expression.alias("rule"),
        "verdict",
        F.sha2(expression, 256).alias("__rule_digest"),
        F.substring(F.sha2(expression, 256), 1, SHORT_HASH_DIGITS).alias("__short"),
        _labels(F.col("host")).alias("labels"),
        F.length("path").alias("path_length"),
    )
    # Hosts have at most 127 labels and paths a few thousand characters, so there are few shapes for any number of rules.
    shapes = rules.select("labels", "path_length").distinct().collect()
    parts = [
        F.when(
            (_labels(F.col("host")) >= s.labels) & (F.length("path") >= s.path_length),
            F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.path_length)),
        )
        for s in shapes
    ]
    different = pages.select("host", "path").distinct()
    tried = different.select("host", "path", F.explode(F.array_compact(F.array(*parts)) if parts else F.array().cast("array<string>")).alias("__part"))
    tried = tried.withColumn("__digest", F.sha2("__part", 256)).withColumn("__short", F.substring("__digest", 1, SHORT_HASH_DIGITS))
    fitting = tried.join(rules.select("rule", "verdict", "__rule_digest", "__short"), "__short").filter("__digest = __rule_digest")
    rank = F.struct(F.length("rule"), F.col("verdict") == "block")
    found = fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("__found"))
    joined = pages.join(found, ["host", "path"], "left")
    return joined.withColumns({"rule": F.col("__found.rule"), "verdict": F.coalesce("__found.verdict", F.lit(default))}).drop("__found")
