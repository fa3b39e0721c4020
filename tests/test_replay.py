"""Test saved model predictions against a Python reference that loops over vessels, requests and weights."""

import itertools
import math
import shutil
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    query_duckdb,
    write_table,
)
from wakeline.functions.ais import MEASUREMENTS
from wakeline.operators.features import INPUTS, SIGNALS, forecast_rows
from wakeline.plans import replay
from wakeline.plans.features import track_features
from wakeline.plans.features_sql import TRACK_FEATURES
from wakeline.plans.ingest_sql import VALIDATED_REQUEST_LINES, MERGED_REPORTS
from wakeline.plans.submissions_sql import LAST_POSITIONS
from wakeline.sources.submissions import read_submission
from wakeline.sources.tables import MODEL_WEIGHTS, REPORTS, REQUESTS


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request, small_dir, tmp_path):
    dataset_dir = request.getfixturevalue(request.param)
    for table, source_dir in (
        (REPORTS, dataset_dir),
        (REQUESTS, dataset_dir),
        (MODEL_WEIGHTS, small_dir),
    ):
        shutil.copy(table.parquet_path(source_dir), tmp_path)
    return str(tmp_path)


def load_reference_layer(data_dir: str, model: str, layer_no: int = 1):
    """Return a function that computes the layer's outputs from a list of rows ending with the row to predict."""
    weights = [
        w
        for w in read_rows(data_dir, MODEL_WEIGHTS)
        if (w["model_name"], w["layer_no"]) == (model, layer_no)
    ]

    def apply_layer(rows: list[dict]) -> dict:
        outputs = defaultdict(float)
        for w in weights:
            value = (
                1
                if w["input_name"] == "bias"
                else rows[-1 - w["steps_back"]][w["input_name"]]
            )
            outputs[w["output_name"]] += w["weight"] * (value or 0)
        return outputs

    return apply_layer


def group_by_vessel(rows: list[dict], column_prefix: str) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[f"{column_prefix}_time"], row[f"{column_prefix}_id"])
    ):
        grouped[row["vessel_id"]].append(row | {"time": row[f"{column_prefix}_time"]})
    return grouped


def test_absolute_model(spark, data_dir, either_path):
    complete_rows = [
        row
        for row in read_rows(data_dir, REPORTS)
        if all(row[name] is not None for name in MEASUREMENTS)
    ]
    reports = group_by_vessel(complete_rows, "report")
    predict = load_reference_layer(data_dir, "absolute")
    expected = []
    for vessel_id, requests in group_by_vessel(
        read_rows(data_dir, REQUESTS), "request"
    ).items():
        sequence = reports[vessel_id][-8:] + requests
        for row, next_row in itertools.pairwise(sequence):
            row["time_diff"] = int(abs(next_row["time"] - row["time"]).total_seconds())
        for step, row in enumerate(
            requests if len(reports[vessel_id]) >= 8 else [], start=1
        ):
            row |= predict(sequence[: 8 + step])
            state = {
                name + "_predicted" * name.endswith("itude"): row[name]
                for name in MEASUREMENTS
            }
            expected.append(
                {
                    "request_id": row["request_id"],
                    "vessel_id": vessel_id,
                    "step_no": step,
                }
                | state
            )
    assert_same_rows(
        replay.replay_absolute_model(spark, data_dir), expected, tolerance=1e-8
    )


def reference_replay_tracks(
    data_dir: str, first_model: str, second_model: str | None, extra_columns: list[str]
) -> list[dict]:
    layers = [
        load_reference_layer(data_dir, name)
        for name in (first_model, second_model)
        if name
    ]
    last_positions = {
        row["vessel_id"]: row
        for row in query_duckdb(data_dir, f"FROM {LAST_POSITIONS}")
    }
    expected = []
    for vessel_id, rows in group_by_vessel(
        query_duckdb(data_dir, TRACK_FEATURES), "row"
    ).items():
        sequence = [row for row in rows if row["origin"] == "report"][-8:]
        for row in [
            row for row in rows if row["origin"] == "request" and len(sequence) == 8
        ]:
            sequence.append(row)
            for layer in layers:
                row |= layer(sequence)
            result = {
                "request_id": row["row_id"],
                "vessel_id": vessel_id,
                "step_no": len(sequence) - 8,
            }
            result |= {name: row[name] for name in extra_columns}
            for name, delta_column, limit in (
                ("longitude", "long_move", 180),
                ("latitude", "lat_move", 90),
            ):
                start = last_positions[vessel_id][name]
                total_delta = sum(step[delta_column] for step in sequence[8:])
                predicted = (
                    None
                    if start is None
                    else (start + total_delta + limit) % (2 * limit) - limit
                )
                result[f"{name}_predicted"] = predicted
            expected.append(result)
    return expected


def test_delta_model(spark, data_dir, either_path):
    expected = reference_replay_tracks(
        data_dir, "delta", None, ["long_move", "lat_move"]
    )
    assert_same_rows(replay.replay_delta_model(spark, data_dir), expected)


def test_forecast_delivered_round_matches_delta_model_on_merged_reports(
    spark, small_dir, tmp_path
):
    reports = [
        row | {"report_id": i}
        for i, row in enumerate(query_duckdb(small_dir, MERGED_REPORTS))
    ]
    requests = query_duckdb(
        small_dir, f"FROM ({VALIDATED_REQUEST_LINES}) WHERE status = 'ok'"
    )
    write_table(tmp_path, REPORTS, reports)
    write_table(tmp_path, REQUESTS, requests)
    shutil.copy(MODEL_WEIGHTS.parquet_path(small_dir), tmp_path)
    predictions = {
        row["request_id"]: row
        for row in reference_replay_tracks(str(tmp_path), "delta", None, [])
    }
    tracks = group_by_vessel(reports, "report")
    expected = []
    for request in requests:
        track = tracks[request["vessel_id"]]
        last_report = track[-1] if track else defaultdict(lambda: None)
        has_position = None not in (last_report["latitude"], last_report["longitude"])
        basis = (
            "none"
            if not has_position
            else "last_position" if len(track) < 8 else "model"
        )
        row = {name: request[name] for name in ("request_id", "vessel_id")}
        row |= {
            "reports": len(track),
            "last_report_time": last_report["report_time"],
            "basis": basis,
        }
        for name, limit in (("longitude", 180), ("latitude", 90)):
            row[f"{name}_predicted"] = (
                None
                if basis == "none"
                else (last_report[name] + limit) % (2 * limit) - limit
            )
            if basis == "model":
                row[f"{name}_predicted"] = predictions[request["request_id"]][
                    f"{name}_predicted"
                ]
        expected.append(row)
    for _ in range(2):
        forecast_df = replay.forecast_delivered_round(
            spark, small_dir, output=f"{tmp_path}/out", name="round"
        )
        assert_same_rows(forecast_df, expected)
    written_df = read_submission(spark, f"{tmp_path}/out/round")
    assert_same_rows(written_df, collect_rows(forecast_df.select(written_df.columns)))


def test_imputer_model(spark, data_dir, either_path):
    expected = reference_replay_tracks(
        data_dir, "imputer", "mover", ["sog", "long_move", "lat_move"]
    )
    assert_same_rows(replay.replay_imputer_model(spark, data_dir), expected)


def test_saved_network(spark, data_dir):
    first_layer, *remaining_layers = (
        load_reference_layer(data_dir, "network", layer_no) for layer_no in (1, 2, 3)
    )
    expected = []
    for vessel_id, rows in group_by_vessel(
        query_duckdb(data_dir, f"FROM ({TRACK_FEATURES}) WHERE complete"), "row"
    ).items():
        for i in range(3, len(rows)):
            values = first_layer(rows[i - 3 : i + 1])
            for layer in remaining_layers:
                values = layer(
                    [
                        {
                            name: 1 / (1 + math.exp(min(-z, 700)))
                            for name, z in values.items()
                        }
                    ]
                )
            outputs = {name: values[name] for name in (*SIGNALS, *replay.DELTA_COLUMNS)}
            expected.append(
                {"row_id": rows[i]["row_id"], "vessel_id": vessel_id} | outputs
            )
    assert_same_rows(replay.predict_windows_saved_network(spark, data_dir), expected)


def test_rejects_missing_model_or_lookback_exceeding_window(spark, small_dir):
    with pytest.raises(ValueError, match="'unpublished'"):
        replay.replay_delta_model(spark, small_dir, model="unpublished")
    with pytest.raises(ValueError, match="outside a window of 3"):
        replay.replay_delta_model(spark, small_dir, length=3)


def test_materialized_merged_reports_contain_only_required_columns(
    spark, small_dir, monkeypatch
):
    materialized_dfs = []
    materialize_table = replay.materialize_table

    def spy_materialize_table(*args, **kwargs):
        materialized_dfs.append(materialize_table(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(replay, "materialize_table", spy_materialize_table)
    assert (
        replay.forecast_delivered_round(spark, small_dir)
        .where("basis = 'model'")
        .count()
    )
    (reports_df,) = materialized_dfs
    assert set(reports_df.columns) == {
        "vessel_id",
        "report_time",
        "navstat",
        *MEASUREMENTS,
    }
    assert reports_df.count() == len(query_duckdb(small_dir, MERGED_REPORTS))
