import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    frame,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, query_duckdb, write_table
from wakeline.llm import queries_sql
from wakeline.llm.quality import BASE_STATISTICS, evaluate_quality, text_statistics
from wakeline.llm.queries import document_quality
from wakeline.llm.robust import RobustCovariance, chi_squared_quantile
from wakeline.llm.tables import DOCUMENTS, LABELS


def test_chi_squared_quantiles_match_published_values():
    assert [
        chi_squared_quantile(0.95, 1),
        chi_squared_quantile(0.975, 7),
    ] == pytest.approx([3.8415, 16.0128], abs=1e-4)


def test_statistics_match_sql_for_edge_case_and_long_texts(spark, tmp_path):
    fragments = [
        "a ",
        "b ",
        "a b a b a ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "é😀#",
        "<|>",
        "A",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(300)
    ]
    texts += [
        None,
        f"{generate_text(1, 60_000)}\n{generate_text(1, 500)}",
        "x " * 20_000,
    ]
    data_dir = write_table(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
    statistics_df = text_statistics(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", *BASE_STATISTICS, "base_failed"
    )
    assert_same_rows(statistics_df, query_duckdb(data_dir, queries_sql.TEXT_STATISTICS))


def test_quality_predictions_agree_with_held_out_labels(spark, medium_dir):
    quality_df = document_quality(spark, medium_dir)
    assert_same_rows(
        quality_df.drop("kept", "distance"),
        query_duckdb(medium_dir, queries_sql.TEXT_STATISTICS),
    )
    assert quality_df.where("base_failed AND kept").isEmpty()
    predictions = dict(
        quality_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labelled_predictions = [
        (row["quality"], predictions[row["doc_id"]])
        for row in read_rows(medium_dir, LABELS)
        if row["doc_id"] in predictions
    ]
    assert np.mean([is_kept for label, is_kept in labelled_predictions if label]) > 0.98
    assert (
        np.mean([is_kept for label, is_kept in labelled_predictions if not label]) < 0.1
    )


def test_estimates_are_robust_to_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([5, -5], true_covariance, 3000)
    points = np.vstack([inliers, rng.normal([9, -9], 0.3, (1000, 2)), 3 * inliers])
    table = pa.table(
        {
            "cohort": ["spoilt"] * 4000 + ["clean"] * 3000,
            "x0": points[:, 0],
            "x1": points[:, 1],
        }
    )
    estimates = RobustCovariance([0.01, 0.01]).fit(
        spark.createDataFrame(table).repartition(4)
    )
    for estimate, scale in zip(
        collect_sorted_by_id(estimates.rows), (3, 1), strict=True
    ):
        cholesky_factor = (
            np.array(
                [[estimate.factor0_0, 0], [estimate.factor1_0, estimate.factor1_1]]
            )
            / scale
        )
        assert np.array([estimate.mean0, estimate.mean1]) / scale == pytest.approx(
            [5, -5], abs=0.08
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            true_covariance, abs=0.15
        )


def test_small_cohort_fit_matches_brute_force_and_detects_correlation_outlier(spark):
    inliers = np.array(
        [[0, 0.1], [1, 0.8], [2, 2.1], [3, 3.2], [4, 3.9], [5, 5.0], [6.5, 6.4]]
    )
    points = np.vstack([inliers, [[30, -20], [-25, -40], [1.5, 4]]])
    best_subset = min(
        map(np.array, combinations(points, 6)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )

    def compute_squared_distances(subset: np.ndarray, fraction: float) -> np.ndarray:
        # Consistency correction: divide by the variance ratio of a bivariate normal truncated to its central fraction.
        covariance = np.cov(subset.T, bias=True) / (
            1 + (1 - fraction) * np.log(1 - fraction) / fraction
        )
        return np.sum(
            (points - subset.mean(axis=0))
            @ np.linalg.inv(covariance)
            * (points - subset.mean(axis=0)),
            1,
        )

    points_df = spark.createDataFrame(
        pa.table([range(10), ["a"] * 10, *points.T], ["id", "cohort", "x0", "x1"])
    )
    estimator = RobustCovariance([1e-5, 1e-5])
    actual = collect_sorted_by_id(
        estimator.with_distance(
            points_df.join(estimator.fit(points_df).rows, "cohort")
        ).drop("cohort")
    )
    expected = compute_squared_distances(
        points[compute_squared_distances(best_subset, 0.6) <= -2 * np.log(0.025)], 0.975
    )
    assert [row.squared_distance for row in actual] == pytest.approx(expected, rel=1e-5)
    # The last point is not an outlier in either feature alone.
    assert expected[-1] > 100 > 10 > expected[:7].max()


def test_quality_is_scored_per_source_and_small_sources_shrink_toward_language(spark):
    def build_row(source: str | None, seed: int, uppercase: bool) -> dict:
        text = generate_text(seed, 150 + seed)
        return {
            "doc_id": seed,
            "text": text.upper() if uppercase else text,
            "lang": "ka",
            "source": source,
        }

    rows = [build_row(None, seed, seed == 0) for seed in range(200)]
    rows += [build_row("telegrams", seed, seed != 200) for seed in range(200, 260)]
    rows += [build_row("rare", 260, True), build_row("rare", 261, False)]
    rejected_df = evaluate_quality(frame(spark, DOCUMENTS, rows)).where("NOT kept")
    assert [row.doc_id for row in collect_sorted_by_id(rejected_df)] == [0, 200, 260]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, generate_text(1, 20))
    expected_failures = [(0, True, False, None)] * 3
    assert [
        (row.n_words, *row[-3:])
        for row in collect_sorted_by_id(evaluate_quality(docs_df))
    ] == expected_failures + [(20, False, True, 0.0)] * 3
    assert evaluate_quality(docs_df.limit(0)).isEmpty()
