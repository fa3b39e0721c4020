"""Test that skewed groups are split and that splitting does not change results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    first,
    last,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_same_rows, collect_rows, session_settings
from wakeline.operators import skew
from wakeline.operators.ordered import (
    SLICE,
    OrderedGroups,
    WindowFrame,
    earliest,
    latest,
    least,
    total,
)
from wakeline.operators.skew import SMALL_GROUP_ROWS_SETTING, lookup_join


def unsliced_window():
    return Window.partitionBy("key").orderBy("time", "id")


def create_skewed_df(spark, num_rows: int):
    """Create a DataFrame in which a third of the rows share one hot key, most with the same time value."""
    is_hot_key = col("id") % 3 == 0
    return spark.range(num_rows, numPartitions=8).select(
        "id",
        when(is_hot_key, -1).otherwise(col("id") % 50).alias("key"),
        when(is_hot_key & (col("id") % 5 > 0), 0).otherwise(F.hash("id")).alias("time"),
        when(pmod(F.hash("id"), lit(40)) == 0, col("id")).alias("rare"),
    )


def test_slices_are_smaller_than_average_partition(spark):
    with session_settings(
        spark, {SMALL_GROUP_ROWS_SETTING: "500", "spark.sql.shuffle.partitions": "40"}
    ):
        sizes_df = (
            OrderedGroups.of(create_skewed_df(spark, 60_000), ["key"], ["time", "id"])
            .frame.groupBy("key", SLICE)
            .count()
        )
        assert sizes_df.agg(F.max("count")).first()[0] < 60_000 / 40


def test_oversized_group_is_split_even_with_few_partitions(spark):
    df = spark.range(200_000).select(
        "id", when(col("id") >= 2000, col("id")).otherwise(0).alias("key")
    )
    with session_settings(spark, {SMALL_GROUP_ROWS_SETTING: "100"}):
        assert OrderedGroups.of(df, ["key"], ["id"]).cuts.count > 1


def test_balanced_groups_use_single_shuffle(spark):
    df = spark.range(200_000).select("id", (col("id") % 100).alias("key"))
    plan = (
        OrderedGroups.of(df, ["key"], ["id"])
        .lag(before="id")
        .numbered("n")
        .rows._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1


@pytest.mark.parametrize("kept_share", [1, 15])
def test_sliding_window_spans_short_and_empty_slices(spark, as_if_huge, kept_share):
    df = create_skewed_df(spark, 900)
    is_sampled = pmod(xxhash64("id"), lit(kept_share)) == 0

    def build_columns(window):
        return {"around": collect_list("id").over(window.rowsBetween(-30, 17))}

    groups = OrderedGroups.of(df, ["key"], ["time", "id"])
    assert groups.cuts.count > 10
    actual_df = (
        groups.where(is_sampled).neighbours(build_columns, before=30, after=17).rows
    )
    assert_same_rows(
        actual_df,
        collect_rows(
            df.where(is_sampled).withColumns(build_columns(unsliced_window()))
        ),
    )


def test_running_aggregates_carry_across_slices(spark, as_if_huge):
    df = create_skewed_df(spark, 900)
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cases = {
        "so_far": (total("rare"), F.sum("rare"), start, 0),
        "before": (total("rare", WindowFrame.BEFORE), F.sum("rare"), start, -1),
        "after": (least("rare", WindowFrame.AFTER), F.min("rare"), 1, end),
        "whole": (total("rare", WindowFrame.WHOLE), F.sum("rare"), start, end),
        "latest": (latest("rare"), last("rare", True), start, 0),
        "earlier": (latest("rare", own_row=False), last("rare", True), start, -1),
        "earliest": (earliest("rare"), first("rare", True), start, end),
    }
    actual = OrderedGroups.of(df, ["key"], ["time", "id"]).running(
        **{name: case[0] for name, case in cases.items()}
    )
    expected_columns = {
        name: agg.over(unsliced_window().rowsBetween(*bounds))
        for name, (_, agg, *bounds) in cases.items()
    }
    assert_same_rows(
        actual.rows.select(*df.columns, *cases),
        collect_rows(df.withColumns(expected_columns)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_path, how):
    df = create_skewed_df(spark, 900).withColumn("key", nullif("key", lit(7)))
    lookup_df = spark.range(-1, 20).select(
        col("id").alias("key"), col("id").cast("string").alias("label")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, as_if_huge):
    df = create_skewed_df(spark, 6000).select(col("key").cast("int"))
    lookup_df = spark.range(-1, 50).withColumnRenamed("id", "key")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        partition_sizes = (
            lookup_join(df, lookup_df, ["key"], "inner")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_sizes) == 6000
    assert max(count for _, count in partition_sizes) < 2000


@pytest.mark.parametrize(("words", "most_passed"), [(skew.FILTER_WORDS, 30), (1, 3000)])
def test_join_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    keys_df = spark.range(0, 3000, 100).select(col("id").cast("int"))
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()]
        for df in skew.split_by_join_keys(spark.range(3000), keys_df, ["id"])
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert (
        set(candidate_ids) >= set(range(0, 3000, 100))
        and len(candidate_ids) <= most_passed
    )
