"""Partition sets by prefix filtering without separating any similar pair (based on Xiao et al., 2008).

With elements sorted by ascending frequency, the overlap of two sets is bounded by either set's suffix length (`rest`)
from their first common element. A match requires (100 + percent) * overlap >= percent * (sum of sizes). The suffix
length at an element therefore bounds the size of any set first matched there, so sets that share only boilerplate
never become candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    xxhash64,
)

from wakeline.llm.components import connected_components
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table


def split_neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Subdivide each `neighbourhood`, keeping every pair of sets with at least `percent` similarity together.

    Each set has `shingles`, a `size` and a unique `draw`. Each new neighbourhood is identified by its minimum `draw`.
    """
    components = connected_components(
        _candidate_edges(materialize_table(_prefix_elements(sets, percent)), percent)
    )
    components = SizedTable.stored(components).part(
        lit(True), col("doc_id").alias("draw"), "parent"
    )
    return (
        lookup_join(sets, components, ["draw"])
        .withColumn("neighbourhood", coalesce("parent", "draw"))
        .select(sets.columns)
    )


def _prefix_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Return each `element` that could be the first one shared with a similar set, with its suffix length (`rest`)."""
    elements = sets.select(
        "neighbourhood", "draw", "size", explode("shingles").alias("element")
    )
    elements = elements.select(
        "draw", "size", xxhash64("neighbourhood", "element").alias("element")
    )
    shared_elements = lookup_join(
        elements,
        elements.groupBy("element").count().where(col("count") > 1),
        ["element"],
        "inner",
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("draw").orderBy(desc("count"), "element"))
        .cast("bigint")
    )
    ranked = shared_elements.select(
        "element", "draw", "size", suffix_length.alias("rest")
    )
    return ranked.where(100 * col("rest") >= percent * col("size"))


def _candidate_edges(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return edges between the `draw` values of candidate sets, using one star graph per element instead of all pairs.

    The smaller set of a matching pair could also match a set of its own size. Such sets are the element's *anchors*.
    Another set connects to them only if the smallest anchor is within its size bound and it is within the largest
    size bound of any anchor.
    """
    scaled_size = percent * col("size")
    size_bound = (100 + percent) * col("rest") - scaled_size
    anchors = prefixes.where(size_bound >= scaled_size).groupBy("element")
    anchors = anchors.agg(
        F.min("draw").alias("parent"),
        F.min(scaled_size).alias("least_need"),
        F.max(size_bound).alias("most_reach"),
    )
    candidates = lookup_join(prefixes, anchors, ["element"], "inner")
    candidates = candidates.where(
        (size_bound >= col("least_need")) & (scaled_size <= col("most_reach"))
    )
    return candidates.select(col("draw").alias("doc_id"), "parent").distinct()
