"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wakeline.operators.skew import BROADCAST_BYTES_SETTING, SMALL_GROUP_ROWS_SETTING
from wakeline.sources.tables import Table

# Force small inputs through the large-scale code paths: sliced groups and split joins.
LARGE_SCALE_CONF = {
    SMALL_GROUP_ROWS_SETTING: "16",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.shuffle.partitions": "24",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run the cases in threads, since small jobs mostly wait. Return a future with each case's result or exception."""
    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(func, case) for case in cases}


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def write_table(data_dir, table: Table, rows: list[dict]) -> str:
    pq.write_table(build_arrow_table(table, rows), table.parquet_path(str(data_dir)))
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    """Read the table's rows, replacing non-finite numbers with None."""
    return [
        {
            name: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for name, value in row.items()
        }
        for row in pq.read_table(table.parquet_path(data_dir)).to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within `tolerance`."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    dtypes = {
        name: type(value)
        for row in expected
        for name, value in row.items()
        if value is not None
    }
    sort_columns = sorted(
        (name for name in dtypes if dtypes[name] is not list),
        key=lambda name: dtypes[name] is float,
    )

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = [
            name
            for name in expected_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"
