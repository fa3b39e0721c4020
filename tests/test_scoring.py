import statistics

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, read_rows, collect_rows, query_duckdb
from wakeline.operators.scoring import SubmissionError, score
from wakeline.plans import evaluation, evaluation_sql
from wakeline.sources.tables import OBSERVED_POSITIONS, SUBMISSION_LINES, SUBMISSIONS

EQUATOR_DEGREE_KM = 111.3194908


def test_geodesic_errors_match_spherical_errors_within_flattening_tolerance(
    spark, odd_dir
):
    errors_df = evaluation.geodesic_errors(spark, odd_dir)
    columns = "submission_name, request_id, 1000 * km AS sphere_m"
    expected = query_duckdb(
        odd_dir, f"SELECT {columns} FROM {evaluation_sql.SPHERE_ERRORS}"
    )
    assert_same_rows(
        errors_df.dropna().drop("geodesic_m", "weighted_m"), expected, tolerance=1e-6
    )
    errors_pdf = errors_df.toPandas()
    assert list(errors_pdf.geodesic_m) == pytest.approx(
        list(errors_pdf.sphere_m), rel=0.006, abs=1e-3, nan_ok=True
    )


def test_leaderboard_matches_row_by_row_reference(spark, odd_dir, either_path):
    observed = {
        row["request_id"]: row for row in read_rows(odd_dir, OBSERVED_POSITIONS)
    }
    forecasts = read_rows(odd_dir, SUBMISSIONS)
    errors = collect_rows(evaluation.geodesic_errors(spark, odd_dir).dropna())
    expected = []
    for name in {row["submission_name"] for row in forecasts}:
        matched_rows = [
            row
            for row in forecasts
            if row["submission_name"] == name and row["request_id"] in observed
        ]
        pairs = [row | observed[row["request_id"]] for row in matched_rows]
        eligible_pairs = [
            p
            for p in pairs
            if None not in (p["latitude"], p["latitude_predicted"], p["scaling_factor"])
        ]
        invalid_count = sum(
            None in p.values() or abs(p["latitude_predicted"]) > 90
            for p in eligible_pairs
        )
        weighted_errors_km = [
            row["weighted_m"] / 1000 for row in errors if row["submission_name"] == name
        ]
        expected.append(
            {
                "submission_name": name,
                "scored_pairs": len(eligible_pairs) - invalid_count,
                "bad_pairs": invalid_count,
                "unanswered": len(
                    observed.keys() - {row["request_id"] for row in matched_rows}
                ),
                "score_km": (
                    statistics.fmean(weighted_errors_km)
                    if weighted_errors_km and not invalid_count
                    else None
                ),
            }
        )
    scores = sorted(row["score_km"] for row in expected if row["score_km"] is not None)
    rank_by_score = {value: scores.index(value) + 1 for value in scores}
    ranked_rows = [
        row | {"place": rank_by_score.get(row["score_km"])} for row in expected
    ]
    assert_same_rows(evaluation.score_submissions(spark, odd_dir), ranked_rows)


def test_scoring_respects_column_order_of_each_uploaded_file(spark, odd_dir):
    leaderboard = {
        row.submission_name: row
        for row in evaluation.score_uploaded_files(spark, odd_dir).collect()
    }
    assert leaderboard.keys() == {"sound.csv", "reordered.csv"}
    submission_df = spark.createDataFrame(
        [(12, 4.0, 1.0)], ["request_id", "longitude_predicted", "latitude_predicted"]
    )
    expected = score(
        OBSERVED_POSITIONS.read(spark, odd_dir), submission_df, "request_id"
    )
    assert leaderboard["reordered.csv"].score_km == pytest.approx(expected)


@pytest.fixture
def solution(spark):
    rows = [
        (1, 0.0, 12.345, 0.5),
        (2, 0.0, 20.0, 0.1),
        (3, float("nan"), 0.0, 1.0),
        (4, 5.0, 5.0, 1.0),
    ]
    return spark.createDataFrame(
        rows, "row int, latitude double, longitude double, scaling_factor double"
    )


@pytest.fixture
def submission(spark):
    rows = [(1, 13.345, 0), (2, 17.0, 0), (3, 0.0, 0)]
    return spark.createDataFrame(
        rows, "row int, longitude_predicted double, latitude_predicted int"
    )


def test_score_divides_by_number_of_scored_pairs(solution, submission):
    assert score(solution, submission, "row") == pytest.approx(
        (0.5 + 3 * 0.1) * EQUATOR_DEGREE_KM / 2
    )


def test_score_reports_missing_or_non_numeric_column(solution, submission):
    with pytest.raises(SubmissionError, match="latitude_predicted"):
        score(solution, submission.drop("latitude_predicted"), "row")
    with pytest.raises(SubmissionError, match="remark"):
        score(solution, submission.withColumn("remark", lit("x")), "row")


def test_score_reports_invalid_pairs_without_leaking_positions(solution, submission):
    with pytest.raises(SubmissionError, match=r"^2 rows \D*$"):
        score(solution, submission.withColumn("latitude_predicted", lit(95)), "row")
