"""Readers and writers for forecasts in the submission CSV format."""

import logging
import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, sha2, when

from wakeline.session import materialize
from wakeline.sources import files
from wakeline.sources.store import Store
from wakeline.sources.tables import SAMPLE_SUBMISSION

log = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3
SAFE_PARTITION_NAME_PATTERN = r"\A[\w.-]{1,100}\z"
SAFE_SUBMISSION_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,99}")
SUMMARY_FILE = "_summary.json"


def _to_submission_format(forecast: DataFrame, *extra_cols) -> DataFrame:
    return forecast.select(
        col("request_id").alias("ID"),
        "longitude_predicted",
        "latitude_predicted",
        *extra_cols,
    )


def write_submission(
    forecast: DataFrame,
    output_dir: str,
    name: str | None = None,
    summary: str | None = None,
) -> str:
    """Write a forecast, sorted by ID across its part files, with an optional `summary`. Returns the path.

    A path-safe `name` is used as is, and the submission is versioned so that a later write with the same name
    replaces it atomically. Otherwise a unique name is generated. Each retry also gets a unique name, so partial
    output from a failed write never mixes with valid rows.
    """
    spark = forecast.sparkSession
    submission_df = _to_submission_format(forecast)
    for attempt in range(1, WRITE_ATTEMPTS + 1):
        use_given_name = attempt == 1 and bool(
            SAFE_SUBMISSION_NAME_PATTERN.fullmatch(name or "")
        )
        path = (
            f"{output_dir}/{name if use_given_name else f'submission-{uuid.uuid4()}'}"
        )
        try:
            version = Store(spark, path).begin() if use_given_name else None
            target_dir = version.path if version else path
            submission_df.orderBy(submission_df.columns).write.csv(
                target_dir, header=True
            )
            if summary:
                files.write_bytes(
                    spark, f"{target_dir}/{SUMMARY_FILE}", summary.encode()
                )
            if version:
                version.commit()
            break
        except (Py4JJavaError, PySparkException):
            if attempt == WRITE_ATTEMPTS:
                raise
            log.warning("Writing %s failed; trying a new name", path, exc_info=True)
    log.info("Submission written to %s", path)
    return path


def write_named_submissions(forecasts: DataFrame, output_dir: str) -> str:
    """Write forecasts to a new directory, partitioned by `submission_name`, in a single job. Returns the path.

    A name that is not path-safe is replaced by its SHA-256 digest.
    """
    name = col("submission_name")
    partition_col = (
        when(name.rlike(SAFE_PARTITION_NAME_PATTERN), name)
        .otherwise(sha2(name, 256))
        .alias("submission_name")
    )
    path = f"{output_dir}/submissions-{uuid.uuid4()}"
    _to_submission_format(forecasts, partition_col).write.partitionBy(
        "submission_name"
    ).csv(path, header=True)
    log.info("Submissions written to %s", path)
    return path


def write_submission_batch(
    forecasts: DataFrame, output_dir: str, summary_aggs: Sequence[Column]
) -> DataFrame:
    """Write each `submission_name` like `write_submission`, using a constant number of Spark jobs.

    Submissions are staged as partitions of a hidden batch directory, read back, and then moved to their final paths.
    Returns each name with its `stored_name` and the `summary_aggs` computed over the rows read back.
    """
    spark = forecasts.sparkSession
    name = col("submission_name")
    run_id = uuid.uuid4()
    fallback_name = concat(lit(f"submission-{run_id}-"), md5(name))
    stored_name = (
        when(name.rlike(rf"\A{SAFE_SUBMISSION_NAME_PATTERN.pattern}\z"), name)
        .otherwise(fallback_name)
        .alias("stored_name")
    )
    submissions_df = _to_submission_format(forecasts, stored_name)
    writer = submissions_df.orderBy(
        "stored_name", *submissions_df.columns[:-1]
    ).write.partitionBy("stored_name")
    for attempt in range(1, WRITE_ATTEMPTS + 1):
        batch_dir = f"{output_dir}/.batch-{run_id}-{attempt}"
        try:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).csv(f"{batch_dir}/rows", header=True)
            break
        except (Py4JJavaError, PySparkException):
            if attempt == WRITE_ATTEMPTS:
                raise
            log.warning(
                "Writing %s failed; trying a new batch", batch_dir, exc_info=True
            )

    summary_df = (
        _read_csv(spark, f"{batch_dir}/rows", "stored_name string")
        .groupBy("stored_name")
        .agg(*summary_aggs)
    )
    summary_df = materialize(
        forecasts.select(name)
        .distinct()
        .select(name, stored_name)
        .join(summary_df, "stored_name")
    )
    renames = {}
    for (requested_name,) in summary_df.select("stored_name").toLocalIterator():
        if (
            actual_name := _publish_submission(
                spark,
                f"{batch_dir}/rows/stored_name={requested_name}",
                output_dir,
                requested_name,
            )
        ) != requested_name:
            renames[requested_name] = actual_name
    for staging_dir in (f"{batch_dir}/rows", batch_dir):
        files.remove_dir_if_empty(spark, staging_dir)
    return summary_df.replace(renames, subset="stored_name") if renames else summary_df


def _publish_submission(
    spark: SparkSession, staging_dir: str, output_dir: str, name: str
) -> str:
    """Publish staged files as the latest version of `name`, or under a unique name on failure. Returns the name."""
    try:
        version = Store(spark, f"{output_dir}/{name}").begin()
        files.move_dir(spark, staging_dir, version.path)
    except (Py4JJavaError, OSError):
        log.warning(
            "Storing a submission as %s failed; trying a new name", name, exc_info=True
        )
        name = f"submission-{uuid.uuid4()}"
        files.move_dir(spark, staging_dir, f"{output_dir}/{name}")
    else:
        version.commit()
    return name


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read the submission at `path`, using the latest committed version if it is versioned."""
    if version := Store(spark, path).newest():
        path = version.path
    return _read_csv(spark, path)


def _read_csv(spark: SparkSession, path: str, *partition_fields: str) -> DataFrame:
    schema = ", ".join(
        [
            "ID bigint",
            "longitude_predicted double",
            "latitude_predicted double",
            *partition_fields,
        ]
    )
    df = spark.read.csv(path, header=True, schema=schema)
    return SAMPLE_SUBMISSION.nulled(df.withColumnRenamed("ID", "request_id"))
