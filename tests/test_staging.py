import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, count_if, month

from tests.support import assert_same_rows, collect_rows
from wakeline.operators.ordered import SLICE
from wakeline.operators.splits import with_random_subset
from wakeline.operators.staging import (
    FeatureStage,
    WindowSpec,
    ensure_stage,
    refresh_stage,
)
from wakeline.operators.statistics import content_digest
from wakeline.plans.windows import prepare_training_windows, random_holdout_split
from wakeline.sources.store import Store
from wakeline.sources.tables import REPORTS, REQUESTS


@pytest.mark.parametrize(
    "options",
    [
        {"kind": "rolling"},
        {"length": 2.5},
        {"length": 0},
        {"target_length": "3"},
        {"scaler": "robust"},
    ],
)
def test_rejects_invalid_window_options(spark, odd_dir, options):
    with pytest.raises(ValueError):
        prepare_training_windows(spark, odd_dir, **options)


@pytest.mark.parametrize(
    ("kind", "rows_in", "rows_out"),
    [("basic", 1, 1), ("n_in_1_out", 4, 1), ("n_in_m_out", 4, 2)],
)
def test_window_kinds(spark, odd_dir, kind, rows_in, rows_out):
    windows = collect_rows(
        prepare_training_windows(
            spark, odd_dir, kind=kind, length=4, target_length=2, scaler="minmax"
        )
    )
    assert {(len(row["x"]), len(row["y"])) for row in windows} == {
        (12 * rows_in, 7 * rows_out)
    }
    assert sorted(row["window_id"] for row in windows) == list(range(len(windows)))
    assert all(0 <= value <= 1 for row in windows for value in row["x"] + row["y"])


def test_ensure_stage_writes_all_tables_reuses_them_and_rebuilds_if_one_is_missing(
    spark, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))

    def run_and_get_mtimes():
        ensure_stage(
            store,
            REPORTS.read(spark, odd_dir),
            REQUESTS.read(spark, odd_dir),
            WindowSpec(),
        )
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}

    assert run_and_get_mtimes() == run_and_get_mtimes()
    assert set(store.newest().schemas) == {
        "windows",
        "scaler_parameters",
        "forecast_rows",
        "positions",
    }
    vessels_with_windows = store.read("windows").select("vessel_id").distinct().count()
    total_vessels = REPORTS.read(spark, odd_dir).select("vessel_id").distinct().count()
    assert (
        store.newest().facts["counts"]["dropped_vessels"]
        == total_vessels - vessels_with_windows
    )

    (scaler_path,) = tmp_path.glob("*/scaler_parameters")
    scaler_path.rename(scaler_path.with_name("mislaid"))
    run_and_get_mtimes()
    assert store.newest().number == 2


def test_refresh_rebuilds_only_when_rows_change_across_sessions(
    spark, odd_dir, tmp_path
):
    def refresh(transform=lambda reports: reports):
        session = spark.newSession()
        return refresh_stage(
            transform(REPORTS.read(session, odd_dir)),
            REQUESTS.read(session, odd_dir),
            str(tmp_path),
        )

    initial = refresh()
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert (
        refresh(lambda reports: reports.repartition(3))
        == initial._replace(outcome="reused")
        != initial
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    rebuilt = refresh(lambda reports: reports.withColumn("cog", reports.cog + 1))
    assert rebuilt[:4] == initial[:4] and rebuilt.means["cog"] == pytest.approx(
        initial.means["cog"] + 1
    )


def test_content_digest_detects_changes_and_ignores_order(spark):
    def digest(*rows, schema="a int, b int") -> dict:
        return content_digest(spark.createDataFrame(list(rows), schema))

    row_a, row_b = (1, None), (2, 3)
    assert digest(row_a, row_a, row_b) == digest(
        (3, 2), (None, 1), (None, 1), schema="b int, a int"
    )
    variants = [
        (),
        (row_a, row_a),
        (row_b, row_b),
        (row_a, row_a, row_b),
        (row_a, row_b, row_b),
        (row_a, (None, 1), row_b),
    ]
    assert len({str(digest(*rows)) for rows in variants}) == len(variants)
    assert digest(row_b) != digest(row_b, schema="a int, b smallint")


def test_windows_read_stored_features_without_a_shuffle(
    spark, odd_dir, either_path, capsys
):
    stage = FeatureStage.of(REPORTS.read(spark, odd_dir), REQUESTS.read(spark, odd_dir))
    stage.windows(stage.window_ranges(8)).explain()
    # The plan starts with the operators between the windows output and the full feature scan.
    plan_above_scan, scan = re.split(r"FileScan parquet", capsys.readouterr().out)[:2]
    assert (
        "Window [" in plan_above_scan
        and "Exchange" not in plan_above_scan
        and "Bucketed: true" in scan
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    if stage.tracks.cuts.count:
        counts = stage.tracks.frame.groupBy("vessel_id").agg(
            *map(count_distinct, (SLICE, "_metadata.file_name"))
        )
        assert min(max(row[1:] for row in counts.collect())) > 3


@pytest.mark.parametrize(
    "spec", [WindowSpec("moves", 3, 2, "none"), WindowSpec("absolute", 7, 1, "none")]
)
def test_staged_runs_match_sliding_windows(
    spark, odd_dir, tmp_path, either_path, monkeypatch, spec
):
    monkeypatch.setattr("wakeline.operators.windows.WINDOWS_PER_RUN", 5)
    inputs = REPORTS.read(spark, odd_dir), REQUESTS.read(spark, odd_dir)
    staged, _ = ensure_stage(Store(spark, str(tmp_path)), *inputs, spec)
    stage = FeatureStage.of(*inputs, spec.layout)
    expected = collect_rows(
        stage.windows(stage.window_ranges(spec.length, spec.target_length)).sort(
            "window_id"
        )
    )
    assert collect_rows(staged.windows.sort("window_id")) == expected != []


def test_collect_list_is_evaluated_per_run_not_per_row(spark, odd_dir, capsys):
    stage = FeatureStage.of(
        REPORTS.read(spark, odd_dir), REQUESTS.read(spark, odd_dir), "absolute"
    )
    stage.runs(stage.window_ranges(3)).explain()
    plan = capsys.readouterr().out
    collect_lines = [line for line in plan.splitlines() if "collect_list" in line]
    assert (
        collect_lines
        and all("Aggregate" in line for line in collect_lines)
        and "lambdafunction" not in plan
    )


def test_random_holdout_is_ten_percent_overall_per_vessel_and_per_month(
    spark, medium_dir
):
    split = random_holdout_split(spark, medium_dir).join(
        REPORTS.read(spark, medium_dir), ["report_id", "vessel_id"]
    )
    for group_cols in ([], ["vessel_id"], [month("report_time")]):
        counts = split.groupBy(*group_cols).agg(
            count("*"), count_if(split.subset == "validation")
        )
        for *_, n, holdout_count in counts.collect():
            assert abs(holdout_count - n / 10) <= 3 + 2 * math.sqrt(n)


def test_random_holdout_depends_on_seed_not_partitioning(spark, small_dir):
    split = random_holdout_split(spark, small_dir)
    assert_same_rows(
        with_random_subset(split.drop("subset").repartition(7)), collect_rows(split)
    )
    assert (
        not random_holdout_split(spark, small_dir, seed=43).exceptAll(split).isEmpty()
    )
