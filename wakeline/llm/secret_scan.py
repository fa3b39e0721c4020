"""Secret scanning for text. A trigram index prefilters the documents, so each regex runs only on its candidates.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from wakeline.llm.spans import REDACTED, redact_rows, regex_matches
from wakeline.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_posting_lists,
    trigram_query,
)
from wakeline.operators.skew import lookup_join


@dataclass(frozen=True)
class SecretRule:
    """A regex valid in both Java and Python. A match counts if its `group` has at least `least_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[A-Za-z0-9._%+-]{1,64}:[^\x00-\x20/@]{6,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the `spans` of each rule's leftmost non-overlapping matches in the full text.

    `postings` is an optional prebuilt index of these documents from `trigrams.build_posting_lists`. If omitted, an
    index is built for just the trigrams the rules query. A rule with no required trigrams scans every document.

    Spans are sorted by start offset, then by rule order. Null or empty text has no spans. Returns one row per input
    row, including duplicates and rows with a null id. Empty input returns an empty result. Other columns are ignored.
    """
    return _scan(docs.select("doc_id", "text"), rules, postings).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = REDACTED
) -> DataFrame:
    """Return all rows with the `find_secrets` matches redacted from `text`, updating `n_chars` if present."""
    return redact_rows(_scan(docs, rules, None), placeholder)


def _scan(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Return each input row as a `row` struct with its matched `spans`."""
    if not rules:
        raise ValueError("There must be at least one rule")
    # Id collisions are harmless: rows indexed under the same id only produce extra candidates.
    df = docs.select(
        zeroifnull(col("doc_id").cast("bigint")).alias("doc_id"),
        struct("*").alias("row"),
    )
    text = coalesce("row.text", lit(""))
    queries = {
        rule_id: trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if queries:
        if postings is None:
            trigrams = set().union(*(query.trigrams for query in queries.values()))
            postings = build_posting_lists(df.select("doc_id", "row.text"), trigrams)
        df = lookup_join(df, find_matching_documents(postings, queries), ["doc_id"])

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        if rule_id not in queries:
            return _rule_spans(text, rule_id, rule)
        is_candidate = array_contains("queries", rule_id) | isnull("row.doc_id")
        return when(is_candidate, _rule_spans(text, rule_id, rule)).otherwise(array())

    spans = sort_array(
        concat(*(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)))
    )
    return df.select(
        "row", transform(spans, lambda span: span.dropFields("rule")).alias("spans")
    )


def _rule_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    def is_long_enough(hit: Column) -> Column:
        secret = (
            regexp_extract(hit.match, rule.pattern, rule.group)
            if rule.group
            else hit.match
        )
        return length(secret) >= rule.least_length

    def to_span(hit: Column) -> Column:
        fields = {
            "start": hit.start,
            "rule": lit(rule_id),
            "end": hit.end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return transform(
        F.filter(regex_matches(text, rule.pattern), is_long_enough), to_span
    )
