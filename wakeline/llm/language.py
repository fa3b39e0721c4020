"""Nearest-centroid language identification on TF-IDF character n-gram vectors.

Each language has several centroids, fitted with spherical k-means, to cover multiple scripts or styles. A text is
assigned the language of the centroid with the highest cosine similarity. It is rejected if it is much farther
from that centroid than the language's training texts of the same size are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    create_map,
    floor,
    isnotnull,
    lit,
    log2,
    percentile,
    pmod,
    when,
    xxhash64,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.arrow import list_lengths, list_values, to_lists
from wakeline.llm.batches import map_texts, sum_over_batches, chunk_by_text_size
from wakeline.session import materialize_table, run_concurrently, share

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS
# Caps the model at 64 MB, since every task holds it in memory.
MAX_CENTROIDS = 1024
TEXTS_PER_CENTROID = 25
KMEANS_ITERATIONS = 10
LETTER = r"\p{L}"
SAMPLING_KEY_RANGE = 2**62


@dataclass(frozen=True)
class LanguageProfile:
    """A language's unit-length centroids, one per row, and its typical cosine similarity by distinct n-gram count."""

    name: str
    centroids: np.ndarray
    sizes: np.ndarray
    typical_cosines: np.ndarray

    def typical_cosine(self, sizes: np.ndarray) -> np.ndarray:
        # Below the smallest observed size, cosine similarity scales with the square root of the n-gram count.
        shrinkage = np.sqrt(np.minimum(sizes / self.sizes[0], 1))
        return np.interp(sizes, self.sizes, self.typical_cosines) * shrinkage


@dataclass
class LanguageModel:
    inverse_frequencies: np.ndarray
    languages: list[LanguageProfile]

    @cached_property
    def _centroids(self) -> tuple[np.ndarray, np.ndarray]:
        """All centroids and the language index of each."""
        lang_indices = [
            i for i, language in enumerate(self.languages) for _ in language.centroids
        ]
        return np.concatenate(
            [language.centroids for language in self.languages]
        ), np.array(lang_indices)

    def classify(self, texts: pa.Array, tolerance: float) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        rejected = ~has_letter
        if self.languages:
            counts = count_ngrams(texts)
            centroids, lang_indices = self._centroids
            cosines = _tfidf_vectors(counts, self.inverse_frequencies) @ centroids.T
            nearest = lang_indices[cosines.argmax(axis=1)]
            sizes = np.count_nonzero(counts, axis=1)
            for lang_index in np.unique(nearest[has_letter]):
                language = self.languages[lang_index]
                mask = has_letter & (nearest == lang_index)
                predictions[mask], scores[mask] = language.name, cosines[mask].max(
                    axis=1
                ).clip(0, 1)
                rejected[mask] = (
                    scores[mask]
                    < (1 - tolerance) * language.typical_cosine(sizes[mask]) ** 2
                )
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(scores.round(5)),
            pa.array(rejected),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_languages(
    docs: DataFrame, sample_size: int = 1000, centroids: int = 4
) -> LanguageModel:
    """Fit a language identification model on the `text` and `lang` columns.

    IDF weights are computed over all labelled rows, and the typical cosine similarities that set the rejection
    threshold over all their distinct texts. Only the centroids use a sample: at most `sample_size` distinct,
    untruncated texts per language, selected by hash so that the result does not depend on row order.

    Rows with a null language or no letters are skipped. If none remain, the model predicts `und` for every text
    and rejects only those without letters. Every task holds all centroids, so more than `MAX_CENTROIDS // centroids`
    languages (256 by default) raises `ValueError`; lower `centroids` in that case.
    """
    require_positive_int("sample_size", sample_size)
    require_positive_int("centroids", centroids)
    labelled = docs.where(isnotnull("lang") & col("text").rlike(LETTER))
    labelled = labelled.select(
        "lang", pmod(xxhash64("text"), lit(SAMPLING_KEY_RANGE)).alias("draw"), "text"
    )
    sample, idf = run_concurrently(
        docs.sparkSession,
        lambda: materialize_table(
            _sparse_counts(_sample(labelled, sample_size, MAX_CENTROIDS // centroids))
        ),
        lambda: _compute_idf(labelled),
    )
    centroids_by_lang = _cluster_languages(sample, idf, centroids)
    curves = _typical_cosines(labelled, idf, centroids_by_lang)
    languages = [
        LanguageProfile(lang, centroids_by_lang[lang], *curves[lang])
        for lang in sorted(centroids_by_lang)
    ]
    return LanguageModel(idf, languages)


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred`, its cosine similarity `score`, and a `rejected` flag.

    A text is rejected if its score is below `(1 - tolerance) * typical_cosine ** 2`. Squaring relaxes the threshold
    for short texts, whose similarities are low and have high variance.

    Predictions use only the text, untruncated. A text that is null or has no letters is `und`, scores 0 and is
    rejected. Ties go to the first language by name. Returns one row per input row, including duplicates and rows
    with a null id. Empty input yields empty output; other columns are ignored.
    """
    predictions = docs.select(
        "doc_id",
        _predict_language(docs.sparkSession, model, tolerance).alias("verdict"),
    )
    return predictions.select("doc_id", "verdict.*")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects and return the rest unchanged."""
    return docs.where(
        ~_predict_language(docs.sparkSession, model, tolerance)["rejected"]
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return one row of hashed n-gram counts per text, after lowercasing and separating words with a single space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_offsets = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )

    letter_codes = np.zeros(codes.max() + 1, np.uint32)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(codes)).tolist()
        if category(chr(code))[0] in "LM"
    ]
    letter_codes[letters] = letters
    codes = letter_codes.take(codes)
    keep_mask = np.concatenate(
        [[True], ((codes[1:] | codes[:-1]) > 0) | (row_offsets[1:] != row_offsets[:-1])]
    )
    codes, row_offsets = codes[keep_mask], row_offsets[keep_mask]

    flat_indices = []
    hashes = np.zeros(len(codes) + 1, np.uint32)
    for lag in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[lag:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        valid = row_offsets[lag:] == row_offsets[: len(hashes)] if lag else codes > 0
        flat_indices.append((row_offsets[lag:] | hashes >> (32 - FEATURE_BITS))[valid])
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(padded) * NUM_FEATURES
    )
    return counts.reshape(-1, NUM_FEATURES).astype(np.float32)


def _predict_language(
    spark: SparkSession, model: LanguageModel, tolerance: float
) -> Column:
    model_bc = share(spark, model)

    def classify(texts: pa.Array) -> pa.Array:
        return model_bc.value.classify(texts, tolerance)

    return map_texts(
        classify, "lang_pred string, score double, rejected boolean", "text"
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each n-gram."""

    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        doc_freqs = (
            np.count_nonzero(count_ngrams(chunk["text"]), axis=0)
            for chunk in chunk_by_text_size([batch])
        )
        return np.append(sum(doc_freqs, np.zeros(NUM_FEATURES)), len(batch))

    totals = sum_over_batches(
        labelled.select("text"), count_doc_freqs, (NUM_FEATURES + 1,)
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample(labelled: DataFrame, sample_size: int, max_languages: int) -> DataFrame:
    """Sample each language's distinct texts with the smallest `draw`. A pre-filter shuffles only about that many."""
    totals = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(totals) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; ask for fewer centroids for each"
        )
    rates = [
        (lang.as_py(), 1.25 * sample_size / total.as_py())
        for lang, total in zip(*totals.columns)
    ]
    rate = create_map(*[lit(value) for pair in rates for value in pair]).cast(
        "map<string, double>"
    )[col("lang")]
    candidates = labelled.where(col("draw") / SAMPLING_KEY_RANGE < rate).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("place", row_number)
        .where(col("place") <= sample_size)
        .drop("place")
    )


def _sparse_counts(sample: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            counts = count_ngrams(chunk["text"])
            (rows, ngram_ids), sizes = np.nonzero(counts), np.count_nonzero(
                counts, axis=1
            )
            list_columns = [
                to_lists(ngram_ids.astype(np.int32), sizes),
                to_lists(counts[rows, ngram_ids], sizes),
            ]
            yield pa.record_batch(
                [chunk["lang"], chunk["draw"], *list_columns],
                ["lang", "draw", "grams", "counts"],
            )

    return sample.mapInArrow(
        count_partition,
        "lang string, draw bigint, grams array<int>, counts array<float>",
    )


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF rows. Square-root term frequency keeps a repeated word from dominating."""
    vectors = np.sqrt(counts)
    vectors *= idf
    return _normalize(vectors)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    return vectors


def _cluster_languages(
    sample: DataFrame, idf: np.ndarray, centroids: int
) -> dict[str, np.ndarray]:
    """Compute the centroids for each language, clustering each language's sample in a single task."""

    def cluster(group: pa.Table) -> pa.Table:
        rows = group.sort_by("draw").combine_chunks().to_batches()[0]
        sizes = list_lengths(rows["grams"])
        active_features, columns = np.unique(
            list_values(rows["grams"]), return_inverse=True
        )
        counts = np.zeros((len(rows), len(active_features)), np.float32)
        counts[np.repeat(np.arange(len(rows)), sizes), columns] = list_values(
            rows["counts"]
        )
        vectors = _tfidf_vectors(counts, idf[active_features])

        compact_centres = _spherical_kmeans(
            vectors, sizes, min(centroids, 1 + len(rows) // TEXTS_PER_CENTROID)
        )
        centres = np.zeros((len(compact_centres), NUM_FEATURES), np.float32)
        centres[:, active_features] = compact_centres
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "centroids": to_lists(centres.ravel(), np.array([centres.size])),
            }
        )

    clustered = (
        sample.groupBy("lang")
        .applyInArrow(cluster, "lang string, centroids array<float>")
        .toArrow()
    )
    return {
        lang.as_py(): centres.values.to_numpy().reshape(-1, NUM_FEATURES)
        for lang, centres in zip(*clustered.columns)
    }


def _typical_cosines(
    labelled: DataFrame, idf: np.ndarray, centroids_by_lang: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute the median size and median nearest-centroid cosine similarity per language and log2 size bucket."""
    centroids_bc = share(labelled.sparkSession, centroids_by_lang)

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            counts = count_ngrams(chunk["text"])
            langs = chunk["lang"].to_numpy(zero_copy_only=False)
            vectors = _tfidf_vectors(counts, idf)
            cosines = np.zeros(len(chunk))
            for lang in set(langs):
                cosines[langs == lang] = (
                    vectors[langs == lang] @ centroids_bc.value[lang].T
                ).max(axis=1)
            # An exact median keeps a count per distinct value, so round to bound the cardinality.
            columns = [
                chunk["lang"],
                chunk["draw"],
                np.count_nonzero(counts, axis=1).clip(1),
                cosines.round(3),
            ]
            yield pa.record_batch(columns, ["lang", "draw", "size", "cosine"])

    known_lang_docs = labelled.where(col("lang").isin(*centroids_by_lang))
    scored = known_lang_docs.mapInArrow(
        compute_cosines, "lang string, draw bigint, size bigint, cosine double"
    ).distinct()
    group_cols = ["lang", "doubling"]
    measures = ["size", "cosine"]
    unpivoted = scored.withColumn("doubling", floor(log2("size"))).unpivot(
        group_cols, measures, "measure", "value"
    )
    # Pre-aggregate by value to avoid skew: even the most common language and size is spread across all tasks.
    value_counts = unpivoted.groupBy(*group_cols, "measure", "value").count()
    medians = (
        percentile(when(col("measure") == name, col("value")), 0.5, col("count"))
        for name in measures
    )
    curves = (
        value_counts.groupBy(*group_cols)
        .agg(array(*medians).alias("point"))
        .groupBy("lang")
        .agg(collect_list("point"))
    )
    return {lang: np.array(sorted(points)).T for lang, points in curves.collect()}


def _spherical_kmeans(
    vectors: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run k-means with cosine similarity and k-means++ initialisation.

    Very small clusters are dropped: a centroid for a few outliers, such as mislabelled texts, would attract every
    text that resembles them.
    """
    rng = np.random.default_rng(0)
    centres = _normalize(vectors.sum(axis=0, keepdims=True))
    for _ in range(num_clusters - 1):
        seed_weights = (
            weights * (1 - (vectors @ centres.T).max(axis=1)).astype(float) ** 2 + 1e-12
        )
        centres = np.vstack(
            [
                centres,
                vectors[rng.choice(len(vectors), p=seed_weights / seed_weights.sum())],
            ]
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = (vectors @ centres.T).argmax(axis=1)
        membership = np.unique(assignments)[:, None] == assignments
        centres = _normalize(membership.astype(np.float32) @ vectors)
    cluster_sizes = membership.sum(axis=1)
    return centres[
        cluster_sizes
        >= min(cluster_sizes.max(), max(TEXTS_PER_CENTROID / 2, 0.05 * len(vectors)))
    ]
