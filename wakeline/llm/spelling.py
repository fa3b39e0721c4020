"""Spelling variant grouping: maps each rare spelling to a much more frequent one at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from wakeline.arguments import require_positive_int
from wakeline.llm.expressions import ascii_lower
from wakeline.llm.pivotal_grams import MIN_WORD_LENGTH, find_single_edit_pairs
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table

LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class GroupingSettings:
    """Thresholds for grouping spelling variants.

    A word needs at least `least_length` code points and `least_count` occurrences. Its preferred spelling must be
    at least `ratio` times as frequent.
    """

    least_length: int = 7
    least_count: int = 2
    ratio: float = 10

    def __post_init__(self) -> None:
        require_positive_int("least_count", self.least_count)
        if self.least_length < MIN_WORD_LENGTH:
            raise ValueError(
                f"least_length must be {MIN_WORD_LENGTH} or more, not {self.least_length}"
            )
        if self.ratio <= 1:
            raise ValueError(
                f"ratio must exceed 1, or forms could point to each other; not {self.ratio}"
            )


def extract_words(
    docs: DataFrame,
    min_length: int = GroupingSettings.least_length,
    letters: str = LETTERS,
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of at least `min_length` `letters` (a character class).

    Only A-Z are lowercased. Null or empty text yields no words, long text is not truncated, and duplicate rows are
    each counted.
    """
    words = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def group_variants(
    occurrences: DataFrame, settings: GroupingSettings = GroupingSettings()
) -> DataFrame:
    """Aggregate word occurrences into one row per distinct `word` that meets the length and count thresholds.

    * `n` is its count, and `n_near` is the number of words at Levenshtein distance 1, measured in code points.
    * `form` is the most frequent of those neighbours, with ties broken by code point order, and `form_n` is its
      count. Both are null if no neighbour meets the frequency ratio.
    * `root` is the canonical spelling at the end of the chain of `form` links, and identifies the word's group.

    Null words and other columns are ignored. There is no maximum word length. Empty input returns an empty result.
    """
    words = (
        occurrences.where(length("word") >= settings.least_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = materialize_table(words.where(col("n") >= settings.least_count))

    def build_edge(
        word_col: str, count_col: str, neighbour_col: str, neighbour_count_col: str
    ) -> Column:
        candidate = struct(
            (-col(neighbour_count_col)).alias("rarity"),
            col(neighbour_col).alias("form"),
        )
        is_frequent = col(neighbour_count_col) >= settings.ratio * col(count_col)
        return struct(
            col(word_col).alias("word"), when(is_frequent, candidate).alias("candidate")
        )

    edges = inline(
        array(
            build_edge("word", "n", "near", "near_n"),
            build_edge("near", "near_n", "word", "n"),
        )
    )
    # The union supplies each word's own count and retains words that have no neighbours.
    entries = (
        find_single_edit_pairs(words)
        .select(edges)
        .unionByName(words, allowMissingColumns=True)
    )
    forms = entries.groupBy("word").agg(
        F.max("n").alias("n"),
        (count("*") - 1).alias("n_near"),
        F.min("candidate").alias("best"),
    )
    forms = materialize_table(
        forms.select(
            "word", "best.form", "n", "n_near", (-col("best.rarity")).alias("form_n")
        )
    )

    intermediate_forms = forms.where(
        isnotnull("form") & (col("n") >= settings.ratio * settings.least_count)
    )
    roots = _resolve_roots(
        intermediate_forms.select(col("word").alias("form"), col("form").alias("root"))
    )
    root = coalesce("root", "form", "word").alias("root")
    return lookup_join(forms, roots, ["form"]).select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _resolve_roots(links: DataFrame) -> SizedTable:
    """Resolve each `form` -> `root` link to the end of its chain by pointer jumping, doubling the hops each round."""
    links = SizedTable.stored(links)
    while True:
        next_hops = links.part(
            lit(True), col("form").alias("root"), col("root").alias("next")
        )
        joined = materialize_table(lookup_join(links.rows, next_hops, ["root"]))
        if joined.where(isnotnull("next")).isEmpty():
            return links
        links = SizedTable.stored(
            joined.select("form", coalesce("next", "root").alias("root"))
        )
