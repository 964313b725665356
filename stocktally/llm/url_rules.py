"""URL filtering: listed rules first, then rules mined from the URLs that those decide.

URLs become sets of tokens (host labels, path segments, query names). FP-growth
finds token combinations that go with a blocked URL; those with enough support and
confidence are kept unless a part of the combination does as well. An inverted
index from token to rule finds the rules that fit each distinct token set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.llm.columns import lower_ascii
from stocktally.session import materialize

BLOCKED = "verdict=block"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    return (lower_ascii(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The fitting rule with the longest name as a struct (length, rule, verdict), or NULL."""
    fitting = [F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
                      F.struct(F.lit(len(rule.name)).alias("length"), F.lit(rule.name).alias("rule"),
                               F.lit(rule.verdict).alias("verdict"))) for rule in rules]
    return F.array_max(F.array(*fitting))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: host labels, path segments and names in the query."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^[^?#]*[?]([^#]*)", 1)

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.concat(F.lit(kind), part))

    return F.array_distinct(F.concat(
        named("host=", F.split(host, "[.]")), named("path=", F.split(path, "/")),
        named("query=", F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1)))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Token sets that go with blocked URLs: (rule_id, tokens, confidence, support).

    ``labelled`` has columns tokens and blocked. Support is a share of all labelled
    URLs, so the number of rules has a bound that does not depend on their number.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED)))
                              .otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = materialize(model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
                        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support"), "mined-rules")
    part = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
    within = ((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
              & (F.col("part_confidence") >= F.col("confidence")))
    # Rules that share a token are compared through that token, not every rule with every other.
    redundant = (found.select("tokens", "confidence", F.explode("tokens").alias("token"))
                 .join(part.withColumn("token", F.col("part")[0]), "token").filter(within).select("tokens").distinct())
    return found.join(redundant, "tokens", "left_anti").withColumn("rule_id", F.xxhash64("tokens"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", min_support: float = 0.03,
               min_confidence: float = 0.95) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest listed rule that fits decides. The URLs it decides are the labels
    from which further rules are mined; a URL that no listed rule fits is blocked
    if a mined rule fits, else allowed. A NULL URL or one without ``://`` has empty
    host and path and is allowed. Columns of ``pages`` with one of the four names are
    replaced; repeated rows are judged alike; an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url))
    judged = (pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
              .withColumn("__listed", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("__tokens", url_tokens(F.col(url), F.col("host"), F.col("path"))))
    labelled = judged.filter("__listed is not null").select(
        F.col("__tokens").alias("tokens"), (F.col("__listed.verdict") == "block").alias("blocked"))
    mined = materialize(mine_rules(labelled, min_support, min_confidence), "url-rules")
    index = mined.select("rule_id", F.size("tokens").alias("n_tokens"), F.explode("tokens").alias("token"))
    # At most one token per URL token and min_support: a short list, whatever the number of URLs.
    indexed = sorted(row["token"] for row in index.select("token").distinct().collect())
    judged = judged.withColumn("__tokens", F.array_sort(F.filter(
        "__tokens", lambda token: token.isin(indexed) if indexed else F.lit(False))))
    hits = (judged.filter("__listed is null and size(__tokens) > 0").select("__tokens").distinct()
            .withColumn("token", F.explode("__tokens")).join(index, "token")
            .groupBy("__tokens", "rule_id", "n_tokens").agg(F.count("*").alias("n")).filter("n = n_tokens")
            .select("__tokens").distinct().withColumn("__hit", F.lit(True)))
    # Stored, so that the URLs are shuffled on their own and Spark can split a token set that very many share.
    hits = materialize(hits, "blocked-token-sets")
    return (judged.join(hits, "__tokens", "left")
            .withColumn("rule", F.col("__listed.rule"))
            .withColumn("verdict", F.coalesce(F.col("__listed.verdict"),
                                              F.when(F.col("__hit"), F.lit("block")).otherwise(F.lit("allow"))))
            .drop("__tokens", "__listed", "__hit"))
