"""Verify candidate edges by exact Jaccard similarity of full sets, within neighbourhoods of any size.

A task compares all pairs in a *tile* of bounded size and returns only the edges needed to preserve connectivity. A
small neighbourhood is one tile. A larger one is partitioned into random blocks and resolved exactly in rounds:

1. Compare each block as a tile and record its most central set.
2. Compare the most central of those sets, the *hubs*, with every set. This connects a cluster of near-duplicates,
   the *core*, at linear cost, so the remaining pairs within the core can be skipped.
3. Prune sets with too many exclusive elements to match any other set. The remaining non-core sets are the *fringe*.
   Compare each only with the part of the core it could match, using a bound based on the core's most central set.
4. Split a fringe of more than a few blocks by its rarest elements (`prefix_filter`). This separates the many small
   groups that have only a template in common.
5. Use any part that is large, but clearly smaller than its neighbourhood, as a neighbourhood in the next round,
   since it may contain more clusters. In all other parts, compare every pair of blocks as a tile.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.arrow import list_lengths, list_values, to_lists
from wakeline.llm.batches import (
    chunk_by_row_count,
    find_run_starts,
    align_batches_to_groups,
)
from wakeline.llm.components import LINKS, connected_components, build_star_edges
from wakeline.llm.prefix_filter import split_neighbourhoods
from wakeline.llm.words import mix64
from wakeline.operators.ordered import top_n_per_group
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table

# Sets with more elements than this count proportionally more towards a block's capacity.
TYPICAL_SET_SIZE = 1024
NUM_HUBS = 4
BANDS_PER_DOUBLING = 16
# Below this many blocks, pairing them shuffles less data than ranking their elements would.
MIN_BLOCKS_FOR_SPLIT = 8
# Recurse on a fringe if it has at least this many blocks and at most this fraction of its neighbourhood's blocks.
MIN_BLOCKS_FOR_ROUND = 16
MAX_FRACTION_FOR_ROUND = 0.9
ELEMENTS_PER_PRODUCT = 8192
ELEMENTS_PER_SHARD = 100_000
ROWS_PER_COUNT_BATCH = 512


def find_verified_edges(sets: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Return edges connecting exactly those sets of a `neighbourhood` whose `shingles` are at least `percent` similar."""
    # The row hash distinguishes even duplicate rows. Materializing it keeps it stable across task retries.
    size = F.size("shingles").cast("bigint")
    row_hash = xxhash64(monotonically_increasing_id())
    sets = materialize_table(sets.withColumns({"size": size, "draw": row_hash})).where(
        col("size") > 0
    )
    return reduce(
        DataFrame.union,
        (
            edges.drop("centrality")
            for edges in _run_verification_rounds(sets, percent, block_size)
        ),
    )


def pairwise_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes for the sets concatenated in `elements`, with a zero diagonal."""
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    counts = np.diff(find_run_starts(elements[order]), append=len(elements))
    set_indices = set_indices[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(counts), ELEMENTS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + ELEMENTS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(sizes), min(ELEMENTS_PER_PRODUCT, len(counts) - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, 0)
    return intersection_sizes


def _run_verification_rounds(
    sets: DataFrame, percent: int, block_size: int
) -> Iterator[DataFrame]:
    """Yield the edges found by each step of this round and of any recursive rounds."""
    neighbourhood_stats = sets.groupBy("neighbourhood").agg(
        _num_blocks(block_size).alias("blocks"),
        F.min("size").alias("least_size"),
        F.sum("size").alias("elements"),
    )
    multi_block_stats = SizedTable.of(neighbourhood_stats.where(col("blocks") > 1))
    sets_with_stats = lookup_join(sets, multi_block_stats, ["neighbourhood"]).fillna(
        {"blocks": 1}
    )
    block_edges = materialize_table(
        _compare_tiles(sets_with_stats, [_assign_block("blocks")], percent)
    )
    if not (num_elements := multi_block_stats.rows.agg(F.sum("elements")).first()[0]):
        yield block_edges
        return

    multi_block_sets = sets_with_stats.where(col("blocks") > 1)
    medoids = SizedTable.of(
        block_edges.dropna()
        .groupBy("doc_id")
        .agg(F.max("centrality").alias("centrality"))
    )
    components = connected_components(
        block_edges.drop("centrality").union(
            _find_hub_edges(multi_block_sets, medoids, percent)
        )
    )
    yield components

    membership = materialize_table(
        _summarize_core_membership(
            multi_block_sets, components, math.ceil(num_elements / ELEMENTS_PER_SHARD)
        )
    )
    fringe = _fringe(membership, percent)
    fringe_block_counts = SizedTable.of(
        fringe.groupBy("neighbourhood").agg(
            _num_blocks(block_size).alias("fringe_blocks")
        )
    )
    if fringe_block_counts.rows.isEmpty():
        return
    candidates = lookup_join(
        fringe.union(membership.where("in_core")),
        fringe_block_counts,
        ["neighbourhood"],
        "inner",
    )
    candidates = candidates.select("draw", "in_core", "own", "fringe_blocks")
    multi_block_sets = materialize_table(
        lookup_join(multi_block_sets, candidates, ["draw"], "inner")
    )
    yield _find_edges_to_core(
        _with_pivot_overlap(multi_block_sets, medoids), percent, block_size
    )

    fringe_sets = _split_fringes(
        multi_block_sets.where(~col("in_core")), percent, block_size
    )
    should_recurse = col("fringe_blocks").between(
        MIN_BLOCKS_FOR_ROUND, MAX_FRACTION_FOR_ROUND * col("blocks")
    )
    paired = fringe_sets.where(~should_recurse).withColumn(
        "other", _explode_block_ids("fringe_blocks")
    )
    yield _compare_tiles(
        paired, [sort_array(array(_assign_block("fringe_blocks"), "other"))], percent
    )
    if not fringe_sets.where(should_recurse).isEmpty():
        yield from _run_verification_rounds(
            fringe_sets.where(should_recurse).select(sets.columns), percent, block_size
        )


def _split_fringes(fringes: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Split large fringes, giving each part its own `neighbourhood` and recomputing its `fringe_blocks`."""
    is_large = col("fringe_blocks") >= MIN_BLOCKS_FOR_SPLIT
    if fringes.where(is_large).isEmpty():
        return fringes
    split_sets = split_neighbourhoods(
        fringes.where(is_large).drop("fringe_blocks"), percent
    )
    block_counts = split_sets.groupBy("neighbourhood").agg(
        _num_blocks(block_size).alias("fringe_blocks")
    )
    return materialize_table(
        fringes.where(~is_large).unionByName(
            lookup_join(split_sets, block_counts, ["neighbourhood"])
        )
    )


def _num_blocks(block_size: int) -> Column:
    return ceil(
        F.sum(greatest("size", lit(TYPICAL_SET_SIZE))) / (block_size * TYPICAL_SET_SIZE)
    )


def _assign_block(count: str) -> Column:
    return pmod("draw", count)


def _explode_block_ids(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))


def _compare_tiles(
    sets: DataFrame, place: list[Column | str], percent: int
) -> DataFrame:
    """Return each tile's edges, plus a self-loop carrying the `centrality` of its medoid (most central set).

    Sets are grouped into tiles by neighbourhood and the `place` columns.
    """

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            sizes = list_lengths(batch["shingles"])
            boundaries = find_run_starts(batch["tile"].to_numpy())[1:]
            elements = np.split(
                list_values(batch["shingles"]), np.cumsum(sizes)[boundaries - 1]
            )
            edges, medoids, centralities = [], [], []
            for ids, set_sizes, values in zip(
                np.split(batch["doc_id"].to_numpy(), boundaries),
                np.split(sizes, boundaries),
                elements,
            ):
                intersection_sizes = pairwise_intersection_sizes(values, set_sizes)
                union_sizes = set_sizes[:, None] + set_sizes - intersection_sizes
                edges.append(
                    build_star_edges(
                        *ids[
                            np.argwhere(
                                np.triu(
                                    100 * intersection_sizes >= percent * union_sizes
                                )
                            ).T
                        ]
                    )
                )
                mean_similarities = (intersection_sizes / union_sizes).mean(axis=1)
                medoids.append(ids[mean_similarities.argmax()])
                centralities.append(mean_similarities.max())
            edges = pa.concat_batches(edges)
            yield edges.append_column("centrality", pa.nulls(len(edges), pa.float64()))
            yield pa.record_batch(
                {"doc_id": medoids, "parent": medoids, "centrality": centralities}
            )

    tiles = sets.select(
        xxhash64("neighbourhood", *place).alias("tile"), "doc_id", "shingles"
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, f"{LINKS}, centrality double")
    )


def _find_hub_edges(sets: DataFrame, medoids: SizedTable, percent: int) -> DataFrame:
    """Compare every set with the hubs of its neighbourhood, without repartitioning the sets into tiles."""
    medoid_sets = lookup_join(sets, medoids, ["doc_id"], "inner")
    hubs = top_n_per_group(
        medoid_sets,
        ["neighbourhood"],
        [desc("centrality"), asc("doc_id")],
        NUM_HUBS,
        "place",
    )
    hub = struct(col("doc_id").alias("parent"), col("shingles").alias("hub_shingles"))
    hubs = hubs.groupBy("neighbourhood").agg(collect_list(hub).alias("hubs"))
    pairs = lookup_join(sets, hubs, ["neighbourhood"], "inner").select(
        "doc_id", "shingles", inline("hubs")
    )
    intersection_size = F.size(array_intersect("shingles", "hub_shingles"))
    total_size = F.size("shingles") + F.size("hub_shingles")
    return pairs.where(
        (100.0 + percent) * intersection_size >= float(percent) * total_size
    ).select("doc_id", "parent")


def _summarize_core_membership(
    sets: DataFrame, components: DataFrame, num_shards: int
) -> DataFrame:
    """Return the sets without `shingles`, adding their exclusive element count (`own`) and an `in_core` flag.

    The core is the largest connected component of a neighbourhood.
    """
    members = lookup_join(
        sets.drop("shingles"), SizedTable.stored(components), ["doc_id"]
    )
    members = members.withColumn("component", coalesce("parent", "doc_id"))
    component_sizes = members.groupBy("neighbourhood", "component").count()
    cores = component_sizes.groupBy("neighbourhood").agg(
        F.max(struct("count", "component"))["component"].alias("core")
    )
    members = lookup_join(members, cores, ["neighbourhood"]).join(
        _count_exclusive_elements(sets, num_shards), "draw", "left"
    )
    return members.withColumns(
        {"own": zeroifnull("own"), "in_core": col("component") == col("core")}
    )


def _fringe(standing: DataFrame, percent: int) -> DataFrame:
    """Return the non-core sets whose upper bound on similarity to any other set meets the threshold."""
    max_intersection = col("size") - col("own")
    min_union = col("own") + greatest("least_size", max_intersection)
    return standing.where(
        ~col("in_core") & (100 * max_intersection >= percent * min_union)
    )


def _with_pivot_overlap(sets: DataFrame, medoids: SizedTable) -> DataFrame:
    """Add `in_pivot`, the number of elements a set shares with the *pivot*, the most central set of the core."""
    core_groups = lookup_join(
        sets.where("in_core").drop("shingles"), medoids, ["doc_id"]
    ).groupBy("neighbourhood")
    pivot_keys = core_groups.agg(
        F.max(struct("centrality", "draw")).alias("best")
    ).select("best.draw")
    pivots = lookup_join(sets, pivot_keys, ["draw"], "inner").select(
        "neighbourhood", col("shingles").alias("pivot")
    )
    pivot_overlap = F.size(array_intersect("shingles", "pivot")).cast("bigint")
    return (
        lookup_join(sets, pivots, ["neighbourhood"], "inner")
        .withColumn("in_pivot", pivot_overlap)
        .drop("pivot")
    )


def _find_edges_to_core(sets: DataFrame, percent: int, block_size: int) -> DataFrame:
    """Compare each fringe set with the bands of the core that could contain a match.

    An edge requires (100 + percent) * intersection size >= percent * (sum of set sizes). The intersection size is
    at most one set's overlap with the pivot plus the other's non-exclusive elements outside the pivot. The condition
    therefore separates into a *score* for the fringe set and a *required score* for the core set, and the core is
    bucketed into bands by required score.
    """
    max_non_pivot_overlap = greatest(col("size") - col("own") - col("in_pivot"), lit(0))
    required_score = percent * col("size") - (100 + percent) * max_non_pivot_overlap
    fringe_score = (100 + percent) * col("in_pivot") - percent * col("size")
    band = floor(BANDS_PER_DOUBLING * log2(greatest(required_score, lit(1))))
    keys = ["neighbourhood", "band"]

    core = sets.where("in_core").withColumn("band", band)
    bands = core.groupBy(*keys).agg(
        F.min(required_score).alias("least_need"),
        _num_blocks(block_size).alias("columns"),
    )
    bands = bands.groupBy("neighbourhood").agg(
        collect_list(struct("band", "least_need", "columns")).alias("bands")
    )
    fringe = lookup_join(
        sets.where(~col("in_core")), bands, ["neighbourhood"], "inner"
    ).select("*", inline("bands"))
    fringe = fringe.where(fringe_score >= col("least_need"))
    grids = SizedTable.of(
        fringe.groupBy(*keys, "columns").agg(_num_blocks(block_size).alias("rows"))
    )

    fringe, core = (
        lookup_join(side.select(core.columns), grids, keys, "inner")
        for side in (fringe, core)
    )
    replicated_fringe = fringe.withColumns(
        {"row": _assign_block("rows"), "column": _explode_block_ids("columns")}
    )
    replicated_core = core.withColumns(
        {"row": _explode_block_ids("rows"), "column": _assign_block("columns")}
    )
    return _compare_tiles(
        replicated_fringe.unionByName(replicated_core),
        ["band", "row", "column"],
        percent,
    )


def _count_exclusive_elements(sets: DataFrame, num_shards: int) -> DataFrame:
    """Count each set's elements that occur in no other set of its neighbourhood, as `own` keyed by `draw`."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_row_count(batches, ROWS_PER_COUNT_BATCH):
            sizes = list_lengths(chunk["shingles"])
            salts = mix64(chunk["neighbourhood"].to_numpy().view(np.uint64))
            keys = list_values(chunk["shingles"]) ^ np.repeat(
                salts.view(np.int64), sizes
            )
            keys, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            row_hashes, order = np.repeat(chunk["draw"].to_numpy(), sizes)[
                first_indices
            ], np.argsort(keys % num_shards)
            shard_ids, lengths = np.unique(keys % num_shards, return_counts=True)
            list_columns = [
                to_lists(values[order], lengths)
                for values in (keys, row_hashes, counts)
            ]
            yield pa.record_batch(
                [shard_ids, *list_columns], ["shard", "keys", "owners", "counts"]
            )

    def count_exclusive(shard: pa.Table) -> pa.Table:
        keys, row_hashes, counts = (
            list_values(shard[name].combine_chunks())
            for name in ("keys", "owners", "counts")
        )
        _, first_indices, chunk_counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        unique_hashes, exclusive_counts = np.unique(
            row_hashes[
                first_indices[(chunk_counts == 1) & (counts[first_indices] == 1)]
            ],
            return_counts=True,
        )
        return pa.table({"draw": unique_hashes, "own": exclusive_counts})

    num_shards = max(
        num_shards, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    schema = (
        "shard bigint, keys array<bigint>, owners array<bigint>, counts array<bigint>"
    )
    partial_counts = sets.select("draw", "neighbourhood", "shingles").mapInArrow(
        pre_aggregate, schema
    )
    shard_counts = partial_counts.groupBy("shard").applyInArrow(
        count_exclusive, "draw bigint, own bigint"
    )
    return shard_counts.groupBy("draw").agg(F.sum("own").alias("own"))
