"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Uses only built-in DataFrame functions, so no Python runs on the executors. The text is scanned once, and
all later passes work on a few numeric columns per document.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.arguments import require_positive_int
from wakeline.llm.expressions import let, word_ngrams
from wakeline.llm.robust import RobustCovariance, Shrinkage, chi_squared_quantile
from wakeline.operators.skew import lookup_join
from wakeline.session import materialize_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
GLOBAL_COHORT = "[]"
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


class QualityMetric(NamedTuple):
    """SQL expressions for a variance-stabilized statistic and its sampling variance given the text length."""

    expression: str
    sampling_variance: str


QUALITY_METRICS = (
    QualityMetric("ln(n_words)", "1 / n_words"),
    QualityMetric("ln(word_chars / n_words)", "1 / word_chars"),
    QualityMetric("asin(sqrt(n_symbols / word_chars))", "1 / (4 * word_chars)"),
    QualityMetric("asin(sqrt(n_capitals / word_chars))", "1 / (4 * word_chars)"),
    QualityMetric("asin(sqrt(n_non_letters / word_chars))", "1 / (4 * word_chars)"),
    QualityMetric("asin(sqrt(n_dup_lines / n_lines))", "1 / (4 * n_lines)"),
    # A repeat covers two n-grams at once, so scale the variance by their combined word count.
    QualityMetric(
        "asin(sqrt(n_repeat_words / n_words))", f"{2 * WINDOW_WORDS} / (4 * n_words)"
    ),
)


def text_statistics(
    docs: DataFrame, keep_cols: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` plus word, character and line counts for each full `text`. Null text is treated as empty.

    Words are delimited by ASCII whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a 5-gram that occurs more than once. `base_failed` flags texts that
    are too short or too repetitive, independently of the rest of the corpus.
    """
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        *keep_cols,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}]+", "").alias(
            "marks"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("marks", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("marks", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("marks", lit(r"\P{L}")),
    }
    stats = tokenized.select(
        *keep_cols,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def evaluate_quality(
    docs: DataFrame, significance: float = 1e-7, even_cohort: int = 12
) -> DataFrame:
    """Return `doc_id`, the `BASE_STATISTICS`, `base_failed`, `kept` and the robust Mahalanobis `distance`.

    Documents that pass the base rules are compared within their (`lang`, `source`) cohort. Each cohort's estimate
    is shrunk towards the language estimate, which is shrunk towards the corpus estimate. The shrinkage weight is
    0.5 at `even_cohort` documents, and the ridge term is the mean sampling variance. A document is kept unless its
    tail probability under a normal distribution is below `significance`; real text has much heavier tails.

    Null or empty text has no words and fails the base rules. Long text is not truncated. A null language or source
    is treated as a regular value. Every row is scored and counted, including duplicates and rows with a null id,
    and identical rows get identical results. Empty input returns an empty result. Other columns are ignored.
    """
    require_positive_int("even_cohort", even_cohort)
    stats = materialize_table(text_statistics(docs, ("doc_id", "lang", "source")))
    passed = ~col("base_failed")
    features = [f"x{i}" for i in range(len(QUALITY_METRICS))]
    feature_exprs = {
        name: when(passed, expr(m.expression))
        for name, m in zip(features, QUALITY_METRICS)
    }
    features_df = stats.withColumns(
        feature_exprs | {"cohort": to_json(array("lang", "source"))}
    )
    cohorts = array("cohort", to_json(array("lang")), lit(GLOBAL_COHORT))
    memberships = materialize_table(
        features_df.where(passed).select(explode(cohorts).alias("cohort"), *features)
    )

    ridge = (
        features_df.where(passed)
        .agg(*(sqrt(avg(expr(m.sampling_variance))) for m in QUALITY_METRICS))
        .first()
    )
    estimator = RobustCovariance([std or 1.0 for std in ridge])
    cohort_path = from_json("cohort", "array<string>")
    parent = to_json(F.slice(cohort_path, 1, greatest(size(cohort_path) - 1, lit(0))))
    estimates = estimator.fit(memberships, Shrinkage(parent, 2, even_cohort))
    scored = estimator.with_distance(lookup_join(features_df, estimates, ["cohort"]))
    is_inlier = zeroifnull("squared_distance") <= chi_squared_quantile(
        1 - significance, len(QUALITY_METRICS)
    )
    return scored.select(
        "doc_id",
        *BASE_STATISTICS,
        "base_failed",
        (passed & is_inlier).alias("kept"),
        F.round(sqrt("squared_distance"), 3).alias("distance"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Compares 64-bit hashes, sorting them only if there are duplicates."""

    def count_covered(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.key == get(sorted_ngrams, i - 1).key) | (
                ngram.key == get(sorted_ngrams, i + 1).key
            )

        positions = transform(
            F.filter(sorted_ngrams, is_duplicate),
            lambda x: sequence(x.start, x.start + WINDOW_WORDS - 1),
        )
        return size(array_distinct(flatten(positions)))

    def count_repeats(keys: Column) -> Column:
        ngrams = transform(
            keys, lambda key, start: struct(key.alias("key"), start.alias("start"))
        )
        return when(
            size(array_distinct(keys)) < size(keys),
            let(sort_array(ngrams), count_covered),
        ).otherwise(0)

    # The truncated n-grams at the end of the text all differ in length, so they never count as duplicates.
    return let(
        transform(word_ngrams(words, WINDOW_WORDS), lambda ngram: xxhash64(ngram)),
        count_repeats,
    )
