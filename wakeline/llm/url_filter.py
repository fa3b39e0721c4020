"""Classify URLs with a host and path allow/block list, falling back to association rules mined from labels.

A URL is a set of tokens such as `host:casino` or `path:win`. FP-growth finds the frequent itemsets among
unwanted URLs. An itemset becomes a rule if it meets the minimum support and confidence on the labelled URLs.
Frequent itemsets with low confidence are extended one token at a time while that can still produce new rules.
Rules are matched through an inverted index, so a URL is only checked against rules whose first (rare) token it has.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from wakeline.arguments import require_choice, require_positive_int
from wakeline.llm.expressions import ascii_lower
from wakeline.operators.skew import lookup_join, skew_join
from wakeline.session import materialize_table

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# FP-growth enumerates every subset of a frequent basket, so baskets longer than this are split.
BASKET_TOKENS = 12
# Maximum size of the itemsets taken from FP-growth; larger itemsets are built by extending them.
SEED_TOKENS = 3


class ListedRule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> dict[str, Column]:
    """Extract `host` (ASCII-lowercased), `path` and `query`. All are empty if the URL is null or has no `://`."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, each prefixed with the name of its URL component."""

    def tokenize(name: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    return array_distinct(
        concat(*(tokenize(name, part) for name, part in url_parts(url).items()))
    )


def match_listed_rule(url: Column, listed_rules: Sequence[ListedRule]) -> Column:
    """Return the name (`rule`) and `verdict` of the longest matching rule, or null. Ties go to the first listed."""
    parts = url_parts(url)

    def match_rule(rule: ListedRule) -> Column:
        require_choice("verdict", rule.verdict, (ALLOW, BLOCK))
        cond = concat(lit("."), parts["host"]).endswith(f".{rule.host}") & parts[
            "path"
        ].startswith(rule.path)
        return when(
            cond,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def mine_rules(
    labelled: DataFrame,
    least_support: float = 0.001,
    least_count: int = 10,
    least_confidence: float = 0.95,
    max_tokens: int | None = None,
) -> DataFrame:
    """Mine association rules (`rule_tokens`, `support`, `confidence`) from `url` and the Boolean label `unwanted`.

    A rule must match at least `least_count` unwanted URLs, and these must make up at least `least_support` of all
    labelled URLs. Redundant rules (supersets of another rule) are pruned. Unlabelled rows are ignored, and duplicate
    rows are counted separately. Rule length is unlimited unless `max_tokens` is set.
    """
    require_positive_int("least_count", least_count)
    if max_tokens is not None:
        require_positive_int("max_tokens", max_tokens)
    baskets = labelled.where(isnotnull("unwanted")).select(
        url_tokens(col("url")).alias("tokens"), "unwanted"
    )
    baskets = materialize_table(
        baskets.withColumn("basket", monotonically_increasing_id())
    )
    total = baskets.count()
    min_hits = max(least_count, math.ceil(least_support * total))

    size = min(SEED_TOKENS, max_tokens or SEED_TOKENS)
    stats = _count_support(
        baskets, _frequent_itemsets(baskets.where("unwanted"), min_hits, size), min_hits
    )
    while size != max_tokens:
        candidates = materialize_table(
            _extend_candidates(stats.where(col("confidence") < least_confidence), size)
        )
        if candidates.isEmpty():
            break
        stats = stats.union(_count_support(baskets, candidates, min_hits))
        size = size + 1
    rules = stats.where(col("confidence") >= least_confidence)
    rules = materialize_table(
        rules.select(
            "rule_tokens", (col("hits") / total).alias("support"), "confidence"
        )
    )

    redundant = _match_rules(rules.select(col("rule_tokens").alias("tokens")), rules)
    redundant = redundant.where(F.size("tokens") > F.size("rule_tokens")).select(
        col("tokens").alias("rule_tokens")
    )
    return rules.join(redundant, "rule_tokens", "left_anti")


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the listed `rule`, `verdict`, and the best `mined_rule` and its `confidence`.

    A match from `match_listed_rule` takes precedence. Otherwise, a URL is blocked if it has all tokens of a mined
    rule. The best mined rule has the highest confidence, with ties going to the name that sorts last.

    Null, empty or malformed URLs have no tokens and are allowed; long URLs are not truncated. Every row is classified,
    including duplicates and rows with a null id. Empty input gives empty output; other columns are ignored.
    """
    urls = pages.select("page_id", "url")
    matches = _match_rules(
        urls.select("url", url_tokens(col("url")).alias("tokens")), mined_rules
    )
    scored_rule = struct(
        "confidence", array_join(sort_array("rule_tokens"), " & ").alias("mined_rule")
    )
    joined = skew_join(
        urls,
        materialize_table(matches.groupBy("url").agg(F.max(scored_rule).alias("best"))),
        ["url"],
    )
    return (
        joined.withColumns(url_parts(col("url")))
        .withColumn("listed", match_listed_rule(col("url"), listed_rules))
        .select(
            "page_id",
            "host",
            "path",
            "listed.rule",
            coalesce(
                "listed.verdict", when(isnull("best"), ALLOW).otherwise(BLOCK)
            ).alias("verdict"),
            "best.mined_rule",
            "best.confidence",
        )
    )


def _count_support(
    baskets: DataFrame, candidates: DataFrame, min_hits: int
) -> DataFrame:
    """Compute `hits` (unwanted baskets), `misses` (wanted) and `confidence`, dropping candidates below `min_hits`."""
    hits, total = count_if("unwanted"), F.count("*")
    stats = _match_rules(baskets, candidates).groupBy("rule_tokens")
    stats = stats.agg(
        hits.alias("hits"),
        (total - hits).alias("misses"),
        (hits / total).alias("confidence"),
    )
    return materialize_table(stats.where(col("hits") >= min_hits))


def _extend_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidate `rule_tokens` of `size` + 1 tokens from low-confidence itemsets.

    Every token in an itemset must exclude at least one wanted URL. Otherwise any extension has at least the same
    confidence without that token, and would be a redundant superset of another rule.
    """
    tokens = sort_array("rule_tokens")
    leave_one_out = explode(
        transform(tokens, lambda token: array_remove(tokens, token))
    )
    parents = itemsets.select(tokens.alias("part"), col("misses").alias("wider_misses"))
    subsets = (
        itemsets.where(F.size("rule_tokens") == size)
        .withColumn("part", leave_one_out)
        .join(parents, "part")
    )
    viable = (
        subsets.where(col("misses") < col("wider_misses"))
        .groupBy("rule_tokens")
        .count()
    )
    viable = materialize_table(viable.where(col("count") == size))

    heads = viable.select(
        F.slice(tokens, 2, size - 1).alias("shared"), col("rule_tokens").alias("head")
    )
    tails = viable.select(
        F.slice(tokens, 1, size - 1).alias("shared"), col("rule_tokens").alias("tail")
    )
    extended = heads.join(tails, "shared").select(
        array_union("head", "tail").alias("rule_tokens")
    )
    subsets = extended.withColumn("part", leave_one_out).join(
        viable.select(tokens.alias("part")), "part", "left_semi"
    )
    return (
        subsets.groupBy("rule_tokens")
        .count()
        .where(col("count") == size + 1)
        .drop("count")
    )


def _frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Find all `rule_tokens` (rarest token first) in at least `min_count` baskets. May include false positives."""
    tokens = baskets.select("basket", explode("tokens").alias("token"))
    frequent_tokens = (
        tokens.groupBy("token").count().where(col("count") >= min_count).drop("count")
    )
    baskets = lookup_join(tokens, frequent_tokens, ["token"], "left_semi").groupBy(
        "basket"
    )
    baskets = baskets.agg(sort_array(collect_list("token")).alias("all"))
    sub_baskets = materialize_table(_split_baskets(baskets, max_tokens))
    if not (count := sub_baskets.count()):
        return sub_baskets.select(col("items").alias("rule_tokens"))
    num_partitions = max(
        sub_baskets.rdd.getNumPartitions(),
        sub_baskets.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / count, numPartitions=num_partitions)
        .fit(sub_baskets)
        .freqItemsets
    )
    return itemsets.where(F.size("items") <= max_tokens).select(
        col("items").alias("rule_tokens")
    )


def _split_baskets(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Split the tokens in `all` into groups, and emit an `items` row for each combination of `max_tokens` groups.

    Every itemset of `max_tokens` tokens then appears in at least one row. Short baskets are left unchanged.
    """
    size = max(BASKET_TOKENS // max_tokens, 1)
    num_groups = ceil(F.size("all") / size).cast("int")
    next_group = col("group") + 1
    parts = baskets.withColumns({"group": lit(-1), "items": F.slice("all", 1, 0)})
    for remaining in range(max_tokens, 0, -1):
        choices = sequence(next_group, greatest(next_group, num_groups - remaining))
        parts = parts.withColumn("group", explode(choices))
        parts = parts.withColumn(
            "items", concat("items", F.slice("all", col("group") * size + 1, lit(size)))
        )
    return parts.select("items")


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose `rule_tokens` are a subset of the basket's `tokens`."""
    index = rules.groupBy(col("rule_tokens")[0].alias("token")).agg(
        collect_list(struct("*")).alias("rules")
    )
    probes = baskets.withColumn("token", explode_outer("tokens"))
    candidates = lookup_join(probes, index, ["token"], "inner").select(
        *baskets.columns, inline("rules")
    )
    return candidates.where(
        F.size(array_intersect("tokens", "rule_tokens")) == F.size("rule_tokens")
    )
