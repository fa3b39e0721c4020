"""Test that each vessel's last known state is computed from a small subset of its reports."""

from pyspark.sql.functions import lit

from tests.support import assert_same_rows, collect_rows
from wakeline.operators import tracks


def test_last_known_states_match_full_aggregation_with_ties_and_nulls(
    spark, monkeypatch
):
    reports_df = spark.range(6000).selectExpr(
        "id AS report_id",
        "nullif(string(id % 7), '0') AS vessel_id",
        "if(id % 7 = 1 OR id % 11 = 0, NULL, timestamp_seconds(pmod(hash(id), 400))) AS report_time",
        "if(id % 3 = 0, NULL, double(id)) AS sog",
        "if(id % 1100 < 2, string(id), NULL) AS port_id",
    )
    reports_df = reports_df.withColumn("cog", lit(None).cast("double"))
    columns = ("sog", "port_id", "cog")
    last_known_values = tracks.last_known_values
    input_row_counts = []

    def spy_last_known_values(df, column_names):
        input_row_counts.append(df.count())
        return last_known_values(df, column_names)

    monkeypatch.setattr(tracks, "last_known_values", spy_last_known_values)
    expected = collect_rows(last_known_values(reports_df, columns).drop("reports"))
    assert_same_rows(tracks.last_known_states(reports_df, columns), expected)
    assert len(expected) == 7 and input_row_counts[0] < 6000 / 3
