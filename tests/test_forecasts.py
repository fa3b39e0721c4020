"""Test trained forecasts using the last five days of history as a holdout set."""

import math
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import median
from wakeline.operators.publishing import publish
from wakeline.operators.scoring import (
    SubmissionError,
    split_last_days,
    join_observations,
    with_sphere_error,
)
from wakeline.sources import tables

SMALL_FOREST_OPTIONS = {"trees": 3}


@pytest.fixture(scope="module")
def posed_dir(spark, medium_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("posed"))
    history_df, observed_df = split_last_days(tables.REPORTS.read(spark, medium_dir))
    history_df.write.parquet(tables.REPORTS.parquet_path(data_dir))
    observed_df.write.parquet(tables.OBSERVED_POSITIONS.parquet_path(data_dir))
    observed_df.drop("latitude", "longitude").write.parquet(
        tables.REQUESTS.parquet_path(data_dir)
    )
    observed_df.select("request_id").write.parquet(
        tables.SAMPLE_SUBMISSION.parquet_path(data_dir)
    )
    for table in (tables.VESSELS, tables.PORTS):
        shutil.copy(table.parquet_path(medium_dir), data_dir)
    return data_dir


def median_error_km(forecast_df, observed_df) -> float:
    return (
        with_sphere_error(join_observations(forecast_df, observed_df))
        .agg(median("error_km"))
        .first()[0]
    )


def test_publish_writes_nothing_when_model_predictions_are_missing(spark, tmp_path):
    schema = "request_id bigint, basis string, longitude_predicted double, latitude_predicted double"
    rows = [
        (1, "model", 1.0, None),
        (2, "model", float("nan"), 1.0),
        (3, "none", None, None),
    ]
    with pytest.raises(SubmissionError, match="2 requests"):
        publish(spark.createDataFrame(rows, schema), str(tmp_path))
    assert not list(tmp_path.iterdir())
