"""Jobs for publishing, validating and inspecting submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc_nulls_first,
    lit,
)

from wakeline.functions.numeric import all_not_null
from wakeline.operators import publishing
from wakeline.operators.ordered import top_n_per_group
from wakeline.operators.scoring import PREDICTED
from wakeline.operators.skew import lookup_join
from wakeline.operators.statistics import describe
from wakeline.operators.tracks import VESSEL_KEY, last_positions
from wakeline.registry import job
from wakeline.session import materialize, materialize_table, resolve_output_dir
from wakeline.sources.store import Store
from wakeline.sources.submissions import (
    read_submission,
    write_submission_batch,
    write_named_submissions,
)
from wakeline.sources.tables import (
    OBSERVED_POSITIONS,
    REPORTS,
    REQUESTS,
    SAMPLE_SUBMISSION,
    SUBMISSIONS,
)


@job
def submit_last_position_forecast(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict the vessel's last reported position for every required id, and return the published submission.

    This is the baseline that every model has to beat. Coordinates are wrapped, and null where unknown.
    """
    positions = last_positions(REPORTS.read(spark, data_dir)).select(
        *VESSEL_KEY, "longitude", "latitude"
    )
    forecast = lookup_join(
        REQUESTS.read(spark, data_dir),
        positions.toDF(*VESSEL_KEY, *PREDICTED),
        VESSEL_KEY,
    )
    aligned = publishing.align(
        SAMPLE_SUBMISSION.read(spark, data_dir),
        forecast.select("request_id", *PREDICTED),
    )
    published = publishing.publish(
        publishing.wrap_coordinates(aligned), resolve_output_dir(spark, output)
    )
    return read_submission(spark, published.path)


@job
def align_submissions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Align each submission to the observed ids, wrap its coordinates, and write it to its own CSV directory."""
    submissions = publishing.wrap_coordinates(SUBMISSIONS.read(spark, data_dir))
    aligned = materialize(
        publishing.align_each(OBSERVED_POSITIONS.read(spark, data_dir), submissions)
    )
    write_named_submissions(aligned, resolve_output_dir(spark, output))
    return aligned


@job
def publish_named_submissions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Align each submission to the observed ids, publish it under its own name, and summarize the stored data.

    Overwrites any submission of the same name in `output`. Names that are not path-safe are replaced with
    generated ones. To publish a single forecast, call `publishing.publish_as`.
    """
    aligned = publishing.align_each(
        OBSERVED_POSITIONS.read(spark, data_dir), SUBMISSIONS.read(spark, data_dir)
    )
    metrics = {
        "stored_rows": count("*"),
        "incomplete_rows": count_if(~all_not_null(PREDICTED)),
        "mean_longitude": avg("longitude_predicted"),
        "mean_latitude": avg("latitude_predicted"),
    }
    aggregates = [column.alias(name) for name, column in metrics.items()]
    summaries = write_submission_batch(
        materialize_table(aligned), resolve_output_dir(spark, output), aggregates
    )
    name_unchanged = (col("stored_name") == col("submission_name")).alias("name_kept")
    return summaries.select("submission_name", "stored_name", name_unchanged, *metrics)


@job
def submission_null_gate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count nulls per submission, and publish only the submissions without nulls as CSV.

    The counts for all submissions are also saved to the `null_counts` table.
    """
    store = Store.at(spark, output)
    submissions = SUBMISSIONS.read(spark, data_dir)
    null_counts = store.commit(
        {"null_counts": publishing.null_counts(submissions)}
    ).read("null_counts")
    valid_submissions = null_counts.where("passed").select("submission_name")
    write_named_submissions(
        lookup_join(submissions, valid_submissions, ["submission_name"], "left_semi"),
        store.folder,
    )
    return null_counts


@job
def describe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both predicted coordinates of each submission, with exact quartiles."""
    return describe(SUBMISSIONS.read(spark, data_dir), ["submission_name"], PREDICTED)


@job
def preview_submissions(
    spark: SparkSession, data_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return each submission's first and last `rows` rows by id; `place` is the rank from the respective end."""
    submissions = SUBMISSIONS.read(spark, data_dir)
    columns = ["request_id", *PREDICTED]
    head, tail = (
        top_n_per_group(
            submissions,
            ["submission_name"],
            list(map(sort_order, columns)),
            rows,
            "place",
        ).select("submission_name", lit(side).alias("side"), "place", *columns)
        for side, sort_order in (("head", asc_nulls_last), ("tail", desc_nulls_first))
    )
    return head.unionByName(tail)
