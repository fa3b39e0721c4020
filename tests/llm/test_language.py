import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    frame,
    create_edge_case_documents,
    generate_text,
)
from tests.support import read_rows, write_table
from wakeline.llm.language import (
    FEATURE_BITS,
    MAX_CENTROIDS,
    count_ngrams,
    fit_languages,
    identify_languages,
    keep_known_languages,
)
from wakeline.llm.queries import document_languages
from wakeline.llm.tables import DOCUMENTS

CYRILLIC = str.maketrans("aiukmnstyh", "аиукмнстыш")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a classifier on two synthetic languages, one of which is written in two scripts."""
    texts = [("ka", generate_text(seed, 10 + seed)) for seed in range(80)]
    texts += [
        ("ka", generate_text(seed, 10 + seed).translate(CYRILLIC))
        for seed in range(80, 130)
    ]
    texts += [("lo", generate_text(seed, 10 + seed, "lo")) for seed in range(300)]
    texts += [("lo", generate_text(0, 50, "mu"))] * 200 + [
        (None, generate_text(1, 50, "mu")),
        ("mu", None),
        ("mu", "123"),
    ]
    return fit_languages(
        frame(spark, DOCUMENTS, [{"lang": lang, "text": text} for lang, text in texts]),
        150,
    )


def test_held_out_accuracy_on_dataset_documents(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, DOCUMENTS)}
    rows = document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.005 * len(rows)
    assert all(0 < row.score <= 1 for row in rows)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        {"doc_id": doc_id, "text": generate_text(doc_id, 30), "lang": "ka"}
        for doc_id in range(40)
    ]
    for row in rows:
        if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0:
            row |= {"text": generate_text(row["doc_id"], 30, "lo"), "lang": "lo"}
    predictions = document_languages(spark, write_table(tmp_path, DOCUMENTS, rows))
    assert {row.lang_pred for row in predictions.collect()} == {"ka"}


def test_each_script_has_a_centroid_and_unknown_languages_are_rejected(spark, model):
    texts = [
        generate_text(500, 60),
        generate_text(501, 60).translate(CYRILLIC),
        generate_text(502, 5, "lo").upper(),
    ]
    texts += [
        generate_text(503, 60, "mu"),
        "完全に別の言語で書かれた文章です。学習したどの言語にも似ていません。" * 3,
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    assert [row.lang_pred for row in rows[:3]] == ["ka", "ka", "lo"]
    assert min(row.score for row in rows[:2]) > 0.9
    assert [row.rejected for row in rows] == [False, False, False, True, True]
    assert [language.name for language in model.languages] == ["ka", "lo"]


def test_idf_weights_and_median_cosines_include_unsampled_texts(spark):
    texts = [generate_text(seed, 1 + seed) for seed in range(200)]
    corpus = [*texts, *[texts[50]] * 100]
    model = fit_languages(
        frame(spark, DOCUMENTS, [{"lang": "ka", "text": text} for text in corpus]),
        sample_size=10,
    )
    doc_freqs = np.count_nonzero(count_ngrams(pa.array(corpus)), axis=0)
    assert model.inverse_frequencies == pytest.approx(
        1 + np.log((1 + len(corpus)) / (1 + doc_freqs))
    )

    (language,), counts = model.languages, count_ngrams(pa.array(texts))
    vectors = np.sqrt(counts) * model.inverse_frequencies
    size_buckets = np.log2(np.count_nonzero(counts, axis=1)) // 1
    cosines = (vectors @ language.centroids.T).max(axis=1) / np.linalg.norm(
        vectors, axis=1
    )
    medians = [
        np.median(cosines[size_buckets == bucket]) for bucket in np.unique(size_buckets)
    ]
    assert language.typical_cosines == pytest.approx(medians, abs=0.001)


def test_predictions_match_reference_ngram_classifier(spark):
    def hash_ngram(ngram: str) -> int:
        hashed = 0
        for character in ngram.replace(" ", "\0"):
            hashed = (hashed + ord(character) + 1) * 0x9E3779B1 % 2**32
            hashed ^= hashed >> 15
        return hashed >> (32 - FEATURE_BITS)

    def count_features(text: str) -> Counter:
        padded = f" {text} "
        ngrams = (
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )
        return Counter(hash_ngram(ngram) for ngram in ngrams if ngram != " ")

    def l2_normalize(vector: dict) -> Counter:
        norm = math.hypot(*vector.values())
        return Counter({feature: value / norm for feature, value in vector.items()})

    def compute_tfidf(text: str) -> Counter:
        idf = {
            feature: 1 + math.log((1 + len(training_rows)) / (1 + doc_freqs[feature]))
            for feature in count_features(text)
        }
        return l2_normalize(
            {
                feature: math.sqrt(count) * idf[feature]
                for feature, count in count_features(text).items()
            }
        )

    langs = ("ka", "lo", "mu")
    training_rows = [
        {"lang": lang, "text": generate_text(seed, 20 + seed, lang)}
        for lang in langs
        for seed in range(20)
    ]
    doc_freqs = Counter(
        feature for row in training_rows for feature in count_features(row["text"])
    )
    vectors = {
        lang: [
            compute_tfidf(row["text"]) for row in training_rows if row["lang"] == lang
        ]
        for lang in langs
    }
    centroids = {
        lang: l2_normalize(sum(lang_vectors, Counter()))
        for lang, lang_vectors in vectors.items()
    }

    mixed_texts = [
        f"{generate_text(seed, 12, langs[seed % 3])} {generate_text(seed, 5, langs[seed % 2])}"
        for seed in range(100, 160)
    ]
    predictions = collect_sorted_by_id(
        identify_languages(
            documents(spark, mixed_texts),
            fit_languages(frame(spark, DOCUMENTS, training_rows)),
        )
    )
    for vector, row in zip(map(compute_tfidf, mixed_texts), predictions, strict=True):
        cosines = {
            lang: sum(
                value * centroids[lang][feature] for feature, value in vector.items()
            )
            for lang in langs
        }
        assert row.lang_pred == max(cosines, key=cosines.get)
        assert row.score == pytest.approx(cosines[row.lang_pred], abs=1e-4)


def test_language_limit_depends_on_centroids_per_language(spark):
    docs = frame(
        spark,
        DOCUMENTS,
        [
            {"lang": lang, "text": generate_text(1, 20, lang)}
            for lang in ("ka", "lo", "mu")
        ],
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(docs, centroids=MAX_CENTROIDS // 2)
    assert len(fit_languages(docs, centroids=MAX_CENTROIDS // 3).languages) == 3


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 2000)} {generate_text(2, 150_000, 'lo')}"
    assert identify_languages(documents(spark, [text]), model).first().lang_pred == "lo"


def test_ngram_counts_ignore_adjacent_rows_case_and_punctuation():
    single_counts = count_ngrams(pa.array(["ab cé"]))
    batch_counts = count_ngrams(pa.array(["x", None, "AB,  cÉ!!", "y"]))
    assert (single_counts[0] == batch_counts[2]).all()
    assert single_counts.sum() == 4 + 6 + 5


def test_breaks_ties_by_language_name(spark):
    docs = frame(
        spark,
        DOCUMENTS,
        [{"doc_id": 1, "lang": lang, "text": "same words"} for lang in ("zz", "aa")],
    )
    assert {
        row.lang_pred for row in identify_languages(docs, fit_languages(docs)).collect()
    } == {"aa"}


def test_handles_edge_case_rows(spark, model):
    docs = create_edge_case_documents(spark, generate_text(600, 40))
    rows = collect_sorted_by_id(
        identify_languages(docs.replace(" \n\t", "12 + 3!"), model)
    )
    assert [row[1:] for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert [(row.doc_id, row.lang_pred) for row in rows[3:]] == [
        (4, "ka"),
        (4, "ka"),
        (None, "ka"),
    ]
    assert (
        collect_sorted_by_id(keep_known_languages(docs, model))
        == collect_sorted_by_id(docs)[3:]
    )
    unlabelled = collect_sorted_by_id(identify_languages(docs, fit_languages(docs)))
    assert [(row.lang_pred, row.rejected) for row in unlabelled] == [
        ("und", True)
    ] * 3 + [("und", False)] * 3
    assert identify_languages(docs.limit(0), model).isEmpty()
