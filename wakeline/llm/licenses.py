"""Detect license names and notices in text using diagonal voting.

Each word n-gram is joined by hash to its positions in the templates. Each hit votes for a *diagonal*: its position
in the text minus its position in the template. A verbatim notice puts all its votes on one diagonal, and each
inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into
bands. Each band's span is then verified word by word against the text, since a word between two edits gets no vote.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.expressions import ascii_lower, word_ngrams
from wakeline.llm.license_templates import TEMPLATES, Template
from wakeline.llm.words import common_subsequence_length
from wakeline.operators.skew import lookup_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_WORDS = 3
# Templates with fewer words require an exact match.
MIN_FUZZY_MATCH_WORDS = 10
MAX_DIAGONAL_GAP = 12
MIN_VOTE_FRACTION = 0.25


class Match(NamedTuple):
    """A template match with zero-based word positions.

    `similarity` is twice the longest common subsequence length, divided by the total words in the span and template.
    """

    template: int
    label: str
    first_word: int
    last_word: int
    similarity: float


_MATCHES_TYPE = pa.list_(
    pa.struct(
        zip(
            Match._fields,
            [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.float64()],
        )
    )
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license `matches` in each full text, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Among overlapping notices,
    the highest-scoring one is returned, with ties going to the first. A notice missing its distinguishing words
    ranks last and falls back to its family label. Short templates are reported at every exact occurrence.

    Null or empty text has no words and no matches. Every input row produces a result, including duplicates and rows
    with a null id. Empty input produces empty output. Other columns are ignored.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not template_words or not all(template_words):
        raise ValueError("There must be templates, each with at least one word")
    text = coalesce("text", lit(""))
    # Key votes by text hash so that duplicate texts are combined before the shuffle.
    text_key = xxhash64(text).alias("text_key")
    words = regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)
    bands = _merge_diagonals(
        _count_diagonal_votes(
            docs.select(text_key, words.alias("words")), template_words
        )
    )
    candidates = lookup_join(
        docs.select("doc_id", text_key, "text"), bands, ["text_key"]
    )
    candidates = candidates.withColumn("words", when(isnotnull("bands"), words))
    candidates = candidates.withColumns(
        {
            "n_words": regexp_count(text, lit(WORD_PATTERN)).cast("bigint"),
            "spans": _extract_candidate_spans(),
        }
    )
    return candidates.select(
        "doc_id",
        "n_words",
        _verify_matches(templates, template_words, min_similarity).alias("matches"),
    )


def _index_template_ngrams(
    spark: SparkSession, template_words: list[list[str]]
) -> DataFrame:
    """Build an inverted index from n-gram hash (`gram`) to template positions and voting parameters (`places`)."""
    rows = []
    for template_id, words in enumerate(template_words):
        width = min(NGRAM_WORDS, len(words))
        ngram_count, is_exact = (
            len(words) - width + 1,
            len(words) < MIN_FUZZY_MATCH_WORDS,
        )
        metadata = {
            "template": template_id,
            "width": width,
            "gap": 0 if is_exact else min(len(words) // 4, MAX_DIAGONAL_GAP),
            "least_votes": (
                ngram_count if is_exact else int(MIN_VOTE_FRACTION * ngram_count)
            ),
        }
        rows += [
            {"words": words[start : start + width], "place": start} | metadata
            for start in range(ngram_count)
        ]
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
    return ngrams.groupBy(xxhash64("words").alias("gram")).agg(
        collect_list(struct("*")).alias("places")
    )


def _count_diagonal_votes(
    texts: DataFrame, template_words: list[list[str]]
) -> DataFrame:
    """Collect the text positions of matching n-grams as `votes`, grouped by text, template and diagonal."""
    widths = sorted({min(NGRAM_WORDS, len(words)) for words in template_words})
    ngrams = texts.select(
        "text_key",
        posexplode(word_ngrams(col("words"), widths[-1])).alias("position", "run"),
    )
    word_columns = [f"run.word{offset}" for offset in range(widths[-1])]
    hashed = ngrams.withColumn(
        "gram", explode(array(*(xxhash64(*word_columns[:width]) for width in widths)))
    )

    hits = lookup_join(
        hashed,
        _index_template_ngrams(texts.sparkSession, template_words),
        ["gram"],
        "inner",
    )
    hits = hits.select("text_key", "position", "run", inline("places"))
    hits = hits.where(F.slice(array(*word_columns), 1, size("words")) == col("words"))
    diagonal = (col("position") - col("place")).alias("diagonal")
    diagonals = hits.groupBy(
        "text_key", "template", "width", "gap", "least_votes", diagonal
    )
    return diagonals.agg(collect_set("position").alias("votes"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge each text's nearby diagonals into `bands` and keep those that meet the vote threshold."""
    window = Window.partitionBy("text_key", "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("gap")
    votes = votes.repartition("text_key").withColumn("begins_band", is_band_start)
    bands = votes.withColumn("band", count_if("begins_band").over(window))
    bands = bands.groupBy("text_key", "template", "least_votes", "band").agg(
        F.sum(size("votes")).alias("total"),
        F.min(array_min("votes")).alias("first_word"),
        F.max(array_max("votes") + col("width") - 1).cast("int").alias("last_word"),
    )
    candidate_bands = bands.where(col("total") >= col("least_votes"))
    band = struct("template", "first_word", "last_word")
    return candidate_bands.groupBy("text_key").agg(collect_list(band).alias("bands"))


def _extract_candidate_spans() -> Column:
    """Return `bands` with a `words` field holding the slice of the text that each band covers."""

    def add_span_words(band: Column) -> Column:
        return band.withField(
            "words",
            F.slice("words", band.first_word + 1, band.last_word - band.first_word + 1),
        )

    # Referencing `words` twice prevents Spark from inlining it, which would re-tokenize the text for every band.
    return when(isnotnull("words"), transform("bands", add_span_words))


def _verify_matches(
    templates: Sequence[Template],
    template_words: list[list[str]],
    min_similarity: float,
) -> Column:
    def position_key(match: Match) -> tuple:
        return match.first_word, match.template

    def score_band(band: dict) -> tuple[Match, tuple[bool, int]]:
        """Return a band's match and score.

        Shared words raise the score and unmatched words lower it, so a full notice outranks one contained in it.
        """
        template_id = band["template"]
        expected_words = template_words[band["template"]]
        start, words = band["first_word"], band["words"]
        lcs_length = common_subsequence_length(expected_words, words)
        total_words = len(expected_words) + len(words)
        label, _, variant_pattern, family = templates[template_id]
        matches_variant = bool(re.search(variant_pattern, " ".join(words)))
        match = Match(
            template_id,
            label if matches_variant else family,
            start,
            start + len(words) - 1,
            2 * lcs_length / total_words,
        )
        return match, (matches_variant, lcs_length - (total_words - 2 * lcs_length))

    def select_matches(bands: list[dict]) -> list[Match]:
        exact_matches = []
        fuzzy_matches = []
        last_score = None
        for match, score in sorted(
            map(score_band, bands), key=lambda pair: position_key(pair[0])
        ):
            if match.similarity < min_similarity:
                continue
            if len(template_words[match.template]) < MIN_FUZZY_MATCH_WORDS:
                exact_matches.append(match)
            elif not fuzzy_matches or fuzzy_matches[-1].last_word < match.first_word:
                fuzzy_matches.append(match)
                last_score = score
            elif score > last_score:
                fuzzy_matches[-1], last_score = match, score
        return sorted(exact_matches + fuzzy_matches, key=position_key)

    def verify(spans: pa.Array) -> pa.Array:
        return pa.array(
            [select_matches(bands) if bands else [] for bands in spans.to_pylist()],
            _MATCHES_TYPE,
        )

    return arrow_udf(verify, from_arrow_type(_MATCHES_TYPE))("spans")
