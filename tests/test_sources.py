import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.odd_fleet import TRACK_LENGTHS
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    session_settings,
    write_table,
)
from wakeline.operators.publishing import publish_as
from wakeline.plans.audit import vessel_daily_distance
from wakeline.plans.maps import export_trajectory_lines, export_trajectory_points
from wakeline.plans.submissions import (
    align_submissions,
    publish_named_submissions,
    submission_null_gate,
    submit_last_position_forecast,
)
from wakeline.plans.windows import drop_short_tracks
from wakeline.sources import tables
from wakeline.sources.store import MANIFEST_FILE, Store, append, upsert
from wakeline.sources.submissions import read_submission, write_submission


def export_csv(data_dir: str, table: tables.Table, output_dir: Path) -> None:
    """Write the table using the CSV export's file name and headers, with reversed columns and one extra column."""
    columns = [name for name in reversed(table.columns) if name != "report_id"]
    rows = sorted(read_rows(data_dir, table), key=lambda row: row.get("report_id", 0))
    with open(output_dir / table.csv_file, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter=table.csv_separator)
        writer.writerow(
            [tables.CSV_HEADERS.get(name, name) for name in columns] + ["remark"]
        )
        for row in rows:
            nan_values = {
                name: "NaN"
                for name in columns
                if row[name] is None and table.columns[name] == "double"
            }
            writer.writerow([(row | nan_values)[name] for name in columns] + ["none"])


@pytest.mark.parametrize(
    "table",
    [
        tables.REQUESTS,
        tables.SAMPLE_SUBMISSION,
        tables.PORTS,
        tables.OBSERVED_POSITIONS,
    ],
    ids=lambda t: t.name,
)
def test_csv_export_matches_parquet_table(spark, odd_dir, tmp_path, table):
    export_csv(odd_dir, table, tmp_path)
    assert_same_rows(table.read(spark, str(tmp_path)), read_rows(odd_dir, table))


def test_job_returns_same_result_for_csv_and_parquet_input(spark, odd_dir, tmp_path):
    for table in (tables.REPORTS, tables.REQUESTS, tables.SAMPLE_SUBMISSION):
        export_csv(odd_dir, table, tmp_path)
    expected = collect_rows(submit_last_position_forecast(spark, odd_dir))
    assert_same_rows(submit_last_position_forecast(spark, str(tmp_path)), expected)


def test_csv_report_ids_follow_file_name_and_line_order(spark, tmp_path):
    # Synthetic rows store the expected report_id in cog. The larger file is read first, in several splits.
    header = (
        "time|cog|sog|rot|heading|navstat|etaRaw|latitude|longitude|vesselId|portId\n"
    )
    for file_name, report_ids in (("a.csv", range(10)), ("b.csv", range(10, 300))):
        (tmp_path / file_name).write_text(
            header + "".join(f"2024-01-01 00:00:00|{n}||||||||v|\n" for n in report_ids)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        reports_df = tables.REPORTS.read_csv(spark, str(tmp_path))
    assert sorted(reports_df.select("report_id", "cog").collect()) == [
        (i, i) for i in range(300)
    ]


def test_rejects_csv_export_with_missing_column(spark, tmp_path):
    (tmp_path / "ais_test.csv").write_text("ID,time,scaling_factor\n")
    with pytest.raises(ValueError, match="vesselId"):
        tables.REQUESTS.read(spark, str(tmp_path))


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def test_store_ignores_incomplete_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"t": pairs(spark, ("a", 1))})
    store.begin().write({"t": pairs(spark, ("never committed", 2))})
    corrupt_version = store.commit({"t": pairs(spark, ("torn manifest", 3))})
    manifest = Path(corrupt_version.path, MANIFEST_FILE)
    Path(corrupt_version.path, f".{MANIFEST_FILE}.crc").unlink()
    manifest.write_bytes(manifest.read_bytes()[:20])
    assert store.was_interrupted()
    store.commit({"t": append(pairs(spark, ("b", 4)))})
    assert sorted(store.read("t").collect()) == [("a", 1), ("b", 4)]


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"t": pairs(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1))})
    store.commit({"t": upsert(pairs(spark, ("a", 3), ("b", 2)), ["key"])})
    store.commit({"t": upsert(pairs(spark, ("b", 3), ("b", 4)), ["key"])}, batch_id=2)
    assert sorted(store.read("t").collect()) == [("a", 3), ("b", 3), ("b", 4), ("c", 1)]
    store.compact()
    assert store.newest().facts["batch_id"] == 2
    assert all("v00000004" in path for path in store.read("t").inputFiles())
    store.commit({"t": upsert(pairs(spark, ("b", 5)), ["key"])})
    assert sorted(store.read("t").collect()) == [("a", 3), ("b", 5), ("c", 1)]


def test_merge_recent_preserves_upsert_precedence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wakeline.sources.store.PARTS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    for value, key in enumerate("abacbbd"):
        store.commit({"t": upsert(pairs(spark, (key, value)), ["key"])})
        store.merge_recent()
    assert [num_commits for _, num_commits in store.newest().parts["t"]] == [1, 2, 4]
    assert sorted(store.read("t").collect()) == [("a", 2), ("b", 5), ("c", 3), ("d", 6)]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (vessel_daily_distance, "GreaterThanOrEqual(latitude,-90.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, job, pushed):
    assert (
        pushed in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    )


def test_publish_overwrites_named_submissions_and_replaces_invalid_names(
    spark, tmp_path
):
    def publish(*rows: tuple) -> dict:
        write_table(
            tmp_path, tables.OBSERVED_POSITIONS, [{"request_id": 1}, {"request_id": 2}]
        )
        write_table(
            tmp_path,
            tables.SUBMISSIONS,
            [dict(zip(tables.SUBMISSIONS.columns, row)) for row in rows],
        )
        return {
            row[0]: row[1:]
            for row in publish_named_submissions(
                spark, str(tmp_path), output=output_dir
            ).collect()
        }

    output_dir = f"{tmp_path}/out"
    duplicates = [("a.1", 1, 10.0, 1.0), ("a.1", 1, 20.0, float("inf"))]
    first_run = publish(
        *duplicates,
        ("a.1", None, 5.0, 5.0),
        ("a.1", 3, 5.0, 5.0),
        ("A.1", 2, 200.0, 2.0),
        ("../a.1", 9),
    )
    assert first_run["a.1"] == ("a.1", True, 3, 2, 15.0, 1.0)
    assert first_run["../a.1"][1:] == (False, 2, 2, None, None)
    assert publish(("a.1", 2, 7.0, 8.0)) == {"a.1": ("a.1", True, 2, 1, 7.0, 8.0)}
    assert {path.name for path in Path(output_dir).iterdir()} == {
        "a.1",
        "A.1",
        first_run["../a.1"][0],
    }
    assert sorted(read_submission(spark, f"{output_dir}/A.1").collect()) == [
        (1, None, None),
        (2, 200.0, 2.0),
    ]


def test_publish_uses_single_write_and_renames_on_path_conflict(
    spark, tmp_path, monkeypatch
):
    calls = []
    write_csv = DataFrameWriter.csv
    output_dir = tmp_path / "out"
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda *args, **kwargs: calls.append(1) or write_csv(*args, **kwargs),
    )
    output_dir.mkdir()
    (output_dir / "007").write_text("a file in the way")
    rows = [
        dict(zip(tables.SUBMISSIONS.columns, (f"{i:03}", 1, float(i), 0.0)))
        for i in range(40)
    ]
    write_table(tmp_path, tables.OBSERVED_POSITIONS, [{"request_id": 1}])
    summary_df = publish_named_submissions(
        spark, write_table(tmp_path, tables.SUBMISSIONS, rows), output=str(output_dir)
    )
    assert len(calls) == 1 and sorted(
        row.mean_longitude for row in summary_df.collect()
    ) == list(range(40))
    (renamed,) = summary_df.where("NOT name_kept").collect()
    assert read_submission(spark, f"{output_dir}/{renamed.stored_name}").collect() == [
        (1, 7.0, 0.0)
    ]


def test_publish_as_aligns_forecast_to_required_ids(spark, tmp_path):
    forecast_df = spark.createDataFrame(
        [(1, 2.0, 3.0), (9, 0.0, 0.0)], tables.SAMPLE_SUBMISSION.schema
    )
    assert (
        publish_as(forecast_df, spark.range(2).toDF("request_id"), str(tmp_path), "may")
        == "may"
    )
    assert read_submission(spark, f"{tmp_path}/may").sort("request_id").collect() == [
        (0, None, None),
        (1, 2.0, 3.0),
    ]


def test_submission_is_sorted_by_id_and_written_under_unique_name(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        submit_last_position_forecast(spark, odd_dir, output=str(tmp_path))
    submission_dir, _ = tmp_path.iterdir()
    (part_file,) = submission_dir.glob("*.csv")
    header, *lines = part_file.read_text().splitlines()
    assert header == "ID,longitude_predicted,latitude_predicted"
    assert lines[0] == "1,,"
    assert lines == sorted(lines, key=lambda line: int(line.split(",")[0]))


@pytest.mark.parametrize("name", [None, "chosen"])
def test_failed_submission_write_is_retried_under_new_name(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    attempted_paths = []
    write_csv = DataFrameWriter.csv

    def fail_once(writer, path, **options):
        attempted_paths.append(path)
        if len(attempted_paths) == 1:
            raise PySparkException("made-up failure")
        write_csv(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "csv", fail_once)
    forecast_df = tables.SAMPLE_SUBMISSION.read(spark, odd_dir)
    path = write_submission(forecast_df, str(tmp_path), name)
    assert path == attempted_paths[1] != attempted_paths[0]
    assert_same_rows(read_submission(spark, path), collect_rows(forecast_df))


def test_aligned_submissions_are_partitioned_by_name(spark, odd_dir, tmp_path):
    aligned_df = align_submissions(spark, odd_dir, output=str(tmp_path))
    assert len(list(tmp_path.glob("*/submission_name=*"))) == 7
    (partition_dir,) = tmp_path.glob("*/submission_name=messy")
    expected_df = aligned_df.where("submission_name = 'messy'").drop(
        "submission_name", "answered"
    )
    assert_same_rows(
        read_submission(spark, str(partition_dir)), collect_rows(expected_df)
    )


def test_null_gate_publishes_only_passing_submissions_with_all_rows(
    spark, odd_dir, tmp_path
):
    check_results = submission_null_gate(spark, odd_dir, output=str(tmp_path)).collect()
    published_counts = [
        read_submission(spark, str(path)).count()
        for path in tmp_path.glob("*/submission_name=*")
    ]
    assert {row.submission_name for row in check_results if not row.passed} == {
        "messy",
        "lost",
    }
    assert sorted(published_counts) == sorted(
        row.total_rows for row in check_results if row.passed
    )


@pytest.mark.parametrize("job", [export_trajectory_lines, export_trajectory_points])
def test_json_export_round_trips_exactly(spark, odd_dir, tmp_path, job):
    df = job(spark, odd_dir, output=str(tmp_path))
    (export_dir,) = tmp_path.iterdir()
    assert_same_rows(
        spark.read.schema(df.schema).json(str(export_dir)),
        collect_rows(df),
        tolerance=0,
    )


def test_dropped_vessels_are_recorded(spark, odd_dir, tmp_path):
    drop_short_tracks(spark, odd_dir, output=str(tmp_path))
    dropped_vessels = dict(
        Store(spark, str(tmp_path)).read("dropped_vessels").collect()
    )
    assert dropped_vessels == {
        vessel_id: length for vessel_id, length in TRACK_LENGTHS.items() if length <= 33
    }
