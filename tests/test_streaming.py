"""Tests that streaming jobs match their reference SQL regardless of input order and batching."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import build_arrow_table, assert_same_rows, query_duckdb
from wakeline.plans.ingest_sql import VALIDATED_REPORT_LINES
from wakeline.plans.states_sql import VESSEL_STATES
from wakeline.sources import files
from wakeline.sources import store as stores
from wakeline.sources.store import Store
from wakeline.sources.tables import (
    OBSERVED_POSITIONS,
    REPORT_LINES,
    REPORTS,
    REQUESTS,
    SUBMISSIONS,
)
from wakeline.streaming import jobs, jobs_sql, runner

# Maps each job to its reference SQL and streaming source tables.
STREAMS = {
    jobs.stream_ingest_reports: (jobs_sql.DISTINCT_REPORTS, [REPORT_LINES]),
    jobs.stream_last_known_state: (VESSEL_STATES, [REPORTS]),
    jobs.stream_previous_position: (jobs_sql.PREVIOUS_POSITIONS, [REPORTS]),
    jobs.stream_rolling_speed: (jobs_sql.SLIDING_WINDOW_SPEEDS, [REPORTS]),
    jobs.stream_track_segments: (jobs_sql.TRACK_SEGMENTS, [REPORTS]),
    jobs.stream_scaler_statistics: (jobs_sql.MEASUREMENT_STATISTICS, [REPORTS]),
    jobs.stream_submission_scores: (
        jobs_sql.RUNNING_SCORES,
        [SUBMISSIONS, OBSERVED_POSITIONS],
    ),
    jobs.stream_answer_requests: (jobs_sql.REQUEST_FORECASTS, [REQUESTS]),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)
NUM_INPUT_PARTS = 4


def write_stream_parts(
    source_dir: str, data_dir: Path, tables: list, parts: range
) -> None:
    """Write the given parts of each table, shuffled with a fixed seed so most rows arrive out of order."""
    for table in tables:
        rows = pq.read_table(table.parquet_path(source_dir))
        table_dir = Path(table.parquet_path(str(data_dir)))
        table_dir.mkdir(exist_ok=True)
        permutation = random.Random(1).sample(range(len(rows)), len(rows))
        for part in parts:
            pq.write_table(
                rows.take(permutation[part::NUM_INPUT_PARTS]), table_dir / ".uploading"
            )
            (table_dir / ".uploading").rename(table_dir / f"{part}.parquet")


@parametrize_streams
def test_single_batch_matches_reference_sql(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), query_duckdb(small_dir, STREAMS[job][0]))


@parametrize_streams
def test_out_of_order_edge_cases_with_crash_restarts_and_compaction(
    spark, odd_dir, tmp_path, job
):
    sql, source_tables = STREAMS[job]
    if REPORTS not in source_tables:
        Path(REPORTS.parquet_path(str(tmp_path))).symlink_to(
            REPORTS.parquet_path(odd_dir)
        )
    output = tmp_path / "output"

    def run_job():
        return job(spark, str(tmp_path), output=str(output), files_per_batch=1)

    write_stream_parts(odd_dir, tmp_path, source_tables, range(2))
    run_job()
    # Simulate a crash after the second batch is committed to the store but before its checkpoint commit.
    for name in ("1", ".1.crc"):
        (output / "_progress" / "commits" / name).unlink()
    write_stream_parts(odd_dir, tmp_path, source_tables, range(2, 3))
    run_job()
    Store(spark, str(output)).compact()
    write_stream_parts(odd_dir, tmp_path, source_tables, range(3, NUM_INPUT_PARTS))
    run_job()
    assert_same_rows(run_job(), query_duckdb(odd_dir, sql))
    assert {
        version.facts["batch_id"] for version in Store(spark, str(output)).history()
    } == set(range(NUM_INPUT_PARTS))
    if job is jobs.stream_submission_scores:
        # Unmatched rows are buffered in streaming state, so batches do not rewrite them.
        assert {
            table
            for version in Store(spark, str(output)).history()
            for table in version.schemas
        } == {"scores"}
    if job is jobs.stream_ingest_reports:
        validated_sql = f"({VALIDATED_REPORT_LINES}) NATURAL JOIN report_lines"
        rejected_sql = (
            f"SELECT file_name, line_text, status AS reason FROM {validated_sql}"
        )
        quarantine = Store(spark, str(output)).read("quarantine")
        assert_same_rows(
            quarantine, query_duckdb(odd_dir, rejected_sql + " WHERE status <> 'ok'")
        )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_ingest_reports,
        jobs.stream_previous_position,
        jobs.stream_track_segments,
    ],
)
def test_stored_tables_are_compacted_incrementally(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 3)
    write_stream_parts(odd_dir, tmp_path, STREAMS[job][1], range(NUM_INPUT_PARTS))
    result = job(spark, str(tmp_path), files_per_batch=1)
    assert_same_rows(result, query_duckdb(odd_dir, STREAMS[job][0]))
    assert len({Path(path).parent for path in result.inputFiles()}) == 2


def test_manifest_and_file_reads_stay_bounded_over_fifty_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "PARTS_PER_MERGE", 4)
    reports_dir = Path(REPORTS.parquet_path(str(tmp_path)))
    calls = []
    io_counts = []
    reports_dir.mkdir()
    for report_id in range(50):
        pq.write_table(
            build_arrow_table(REPORTS, [{"report_id": report_id}]),
            reports_dir / f"{report_id}.parquet",
        )
    for name, read in (
        ("read_bytes", files.read_bytes),
        ("child_names", files.child_names),
    ):
        monkeypatch.setattr(
            files,
            name,
            lambda *args, name=name, read=read: calls.append(name) or read(*args),
        )

    def process_batch(batch, store):
        calls.clear()
        scanned_files = (
            store.read("reports").inputFiles() if store.has("reports") else []
        )
        io_counts.append(
            (len(scanned_files), calls.count("read_bytes"), calls.count("child_names"))
        )
        return {"reports": stores.append(batch.select("report_id"))}

    run = runner.StreamRun(spark, str(tmp_path), files_per_batch=1)
    stored = run.commit_batches(run.read(REPORTS), process_batch).read("reports")
    assert sorted(row.report_id for row in stored.collect()) == list(range(50))
    # The part count peaks at 8: two of 16 batches, three of 4 and three of 1. Only the first batch lists the directory.
    assert list(map(max, zip(*io_counts[1:]))) == [8, 10, 0]


def test_late_report_links_across_gaps_and_updates_only_its_successor(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/output")
    reports_dir = Path(REPORTS.parquet_path(str(tmp_path)))
    reports_dir.mkdir()
    for name, days in (("first", [1, 2, 9, 20, 21, 30]), ("late", [15])):
        rows = [
            {"report_id": day, "vessel_id": "v", "report_time": datetime(2024, 1, day)}
            for day in days
        ]
        pq.write_table(
            build_arrow_table(REPORTS, rows), reports_dir / f"{name}.parquet"
        )
        jobs.stream_previous_position(spark, str(tmp_path), output=store.folder)
    assert sorted(
        store.newest().read("features").select("report_id", "previous_id").collect()
    ) == [(15, 9), (20, 15)]


def test_stream_with_trigger_interval_processes_files_until_stopped(
    spark, odd_dir, tmp_path
):
    store = Store(spark, f"{tmp_path}/output")
    write_stream_parts(odd_dir, tmp_path, [REPORTS], range(0))
    with ThreadPoolExecutor(1) as pool:
        options = {"output": store.folder, "interval": "1 second"}
        future = pool.submit(
            jobs.stream_track_segments, spark, str(tmp_path), **options
        )
        try:
            deadline = time.monotonic() + 120
            for part in range(NUM_INPUT_PARTS):
                write_stream_parts(odd_dir, tmp_path, [REPORTS], range(part, part + 1))
                while len(list(store.history())) <= part:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), query_duckdb(odd_dir, jobs_sql.TRACK_SEGMENTS))


def test_text_files_are_ingested_as_they_arrive(spark, tmp_path):
    # Synthetic data: each file has the same report, formatted differently, and one malformed line.
    landing_dir = tmp_path / "inbox"
    options = {"deliveries": f"{tmp_path}/inbox", "output": f"{tmp_path}/output"}
    landing_dir.mkdir()
    for name, rot in (("a.csv", "0"), ("b 2.csv", "-0.0")):
        (landing_dir / name).write_bytes(
            f"2024-01-01 00:00:00|1|2|{rot}|4|5||6|7|v|\r\ncut\n".encode()
        )
        assert jobs.stream_ingest_reports(spark, "", **options).count() == 1
    quarantine = Store(spark, options["output"]).read("quarantine")
    assert sorted(quarantine.collect()) == [
        ("a.csv", "cut", "field_count"),
        ("b 2.csv", "cut", "field_count"),
    ]
