import math

import numpy as np
import pytest

from tests.support import assert_same_rows, query_duckdb
from wakeline.operators import tabular
from wakeline.operators.tracks import PREVIOUS_STATE
from wakeline.plans.features_sql import VALUES_IN_RANGE
from wakeline.sources import tables, tables_sql


def test_forest_request_features_match_reference_sql(spark, odd_dir, either_path):
    latest_state_sql = ", ".join(
        f"last(usable.{source} ORDER BY report_time, report_id) FILTER (usable.{source} IS NOT NULL) AS {name}"
        for name, source in PREVIOUS_STATE.items()
    )
    sql = f"""
    WITH moving AS (
        SELECT *, max(report_time) OVER (PARTITION BY vessel_id) AS newest
        FROM {tables_sql.REPORTS} WHERE navstat IS DISTINCT FROM 5
    )
    SELECT request_id, {latest_state_sql}, trunc(epoch(request_time - newest))::BIGINT AS time_diff_seconds,
        avg(moving.sog) FILTER (report_time > newest - INTERVAL 72 HOURS) AS avg_speed_3d
    FROM ais_test JOIN moving USING (vessel_id) JOIN ({VALUES_IN_RANGE}) usable USING (report_id)
    GROUP BY request_id, request_time, newest
    """
    features = tabular.build_forest_request_features(
        tables.REPORTS.read(spark, odd_dir), tables.REQUESTS.read(spark, odd_dir)
    )
    assert_same_rows(features, query_duckdb(odd_dir, sql))
