"""Candidate generation for the Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by its MinHash tokens. All sets start at the root of each tree. A node samples a few
token positions and, for each one, partitions its sets into child nodes by their token at that position.
Similar sets therefore tend to share nodes, while dissimilar sets separate. A node stops branching

* when it is small: its sets are then compared pairwise by their sketches; or
* when it is dense: its sets are so similar that branching barely shrinks it, so all are candidates.

The output has only enough edges to connect the candidates, rather than every pair in a node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.arrow import list_lengths, to_lists
from wakeline.llm.batches import (
    positions_within_segments,
    chunk_by_row_count,
    find_run_starts,
    align_batches_to_groups,
)
from wakeline.llm.components import LINKS, build_star_edges
from wakeline.llm.words import HASH_MULTIPLIER, mix64
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table

NUM_MINHASH_TOKENS = 128
LEVELS_PER_SHUFFLE = 4
SETS_PER_BATCH = 1024
# Expected children shared by a pair at the similarity threshold. Above 1, a shared path can survive to any depth.
EXPECTED_SHARED_CHILDREN = 1.2
# A node is dense if its sets collide as if their similarity were at least this fraction of the threshold.
DENSE_FRACTION = 0.8


@dataclass(frozen=True)
class ChosenPathForest:
    """Parameters for a forest of independent trees, sized to find a pair at `similarity` with probability `recall`."""

    similarity: float
    recall: float
    leaf_size: int

    def __post_init__(self):
        require_positive_int("leaf_size", self.leaf_size)
        if not (0.7 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must lie in [0.7, 1] and the recall in (0, 1)"
            )

    @property
    def branching(self) -> float:
        return EXPECTED_SHARED_CHILDREN / self.similarity

    @property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        Models a pair's shared paths as a branching process, evaluated to a greater depth than any corpus needs.
        """
        agreement, (frac_part, int_part) = np.arange(
            NUM_MINHASH_TOKENS + 1
        ) / NUM_MINHASH_TOKENS, math.modf(self.branching)
        miss_prob = np.zeros(NUM_MINHASH_TOKENS + 1)
        for _ in range(8 * LEVELS_PER_SHUFFLE):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**int_part * (
                1 - frac_part + frac_part * child_miss_prob
            )
        pmf, num_trees = _binomial_pmf(self.similarity), 1
        while pmf @ miss_prob**num_trees > 0.9 * (1 - self.recall):
            num_trees += 1
        return num_trees

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens between two sketches. Uses the last 10% of the false-negative budget."""
        pmf = _binomial_pmf(self.similarity + (1 - self.similarity) / 4)
        return int(np.searchsorted(np.cumsum(pmf), 0.1 * (1 - self.recall)))


def compute_minhash_signatures(
    hashes: np.ndarray, sizes: np.ndarray
) -> dict[str, pa.Array]:
    """Compute the `tokens` and `sketch` columns for sets stored consecutively in a flat hash array.

    `tokens` holds a 16-bit hash of the set's minimum under each of `NUM_MINHASH_TOKENS` permutations.
    `sketch` holds the two lowest bits of each token.
    """
    multiplier = np.uint32(0x915F77F5)
    non_empty = sizes > 0
    values = (hashes >> 32).astype(np.uint32) | 1
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    min_hashes = np.zeros((NUM_MINHASH_TOKENS, len(starts)), np.uint32)
    for row in min_hashes:
        values *= multiplier
        np.minimum.reduceat(values, starts, out=row)
    tokens = np.zeros((len(sizes), NUM_MINHASH_TOKENS), "<u2")
    tokens[non_empty] = mix64(min_hashes.T.astype(np.uint64)) >> 48
    columns = {
        "tokens": tokens,
        "sketch": np.packbits(np.hstack([tokens & 1, tokens & 2]), axis=1),
    }
    return {
        name: pa.array([row.tobytes() for row in rows], pa.binary())
        for name, rows in columns.items()
    }


def find_candidate_edges(signatures: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return edges (`doc_id`, `parent`) connecting candidate matches in `signatures` (`doc_id`, `tokens`, `sketch`)."""
    num_trees = forest.trees
    # Space root IDs evenly, since a node's high-order bits determine its number of children.
    roots = [
        lit((2 * tree + 1) * 2**63 // num_trees - 2**63).cast("bigint").alias("node")
        for tree in range(num_trees)
    ]
    frontier = signatures.withColumn(
        "nodes", array(*(struct(root, lit(math.inf).alias("size")) for root in roots))
    )
    dense_ratio = (DENSE_FRACTION * forest.similarity) ** LEVELS_PER_SHUFFLE
    is_active = isnotnull("size") & isnull("anchor")
    terminal_dfs = []
    while True:
        children = _expand_nodes(frontier, forest.branching)
        size = count("*").cast("double")
        anchor = when(size >= dense_ratio * F.max("parent_size"), F.min("doc_id"))
        node_stats = children.groupBy("node").agg(
            size.alias("size"), anchor.alias("anchor")
        )
        large_nodes = SizedTable.of(node_stats.where(col("size") > forest.leaf_size))
        assignments = materialize_table(
            lookup_join(children.drop("parent_size"), large_nodes, ["node"])
        )
        terminal_dfs.append(assignments.where(~is_active))
        if large_nodes.rows.where(is_active).isEmpty():
            break
        active_nodes = (
            assignments.where(is_active)
            .groupBy("doc_id")
            .agg(collect_list(struct("node", "size")).alias("nodes"))
        )
        frontier = materialize_table(
            lookup_join(signatures, active_nodes, ["doc_id"], "inner")
        )

    assignments = reduce(DataFrame.union, terminal_dfs)
    leaf_edges = _compare_leaves(
        _deduplicate_leaves(assignments.where(isnull("size"))),
        signatures,
        forest.least_agreement,
    )
    return leaf_edges.union(assignments.select("doc_id", "anchor").dropna()).distinct()


def _binomial_pmf(p: float) -> np.ndarray:
    return np.array(
        [
            math.comb(NUM_MINHASH_TOKENS, k)
            * p**k
            * (1 - p) ** (NUM_MINHASH_TOKENS - k)
            for k in range(NUM_MINHASH_TOKENS + 1)
        ]
    )


def _unpack_binary_column(column: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(column), -1)


def _expand_nodes(frontier: DataFrame, branching_factor: float) -> DataFrame:
    """Route each set `LEVELS_PER_SHUFFLE` levels down from its current `nodes`.

    A node's ID is the hash of its path and determines which token positions it samples.
    """

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_by_row_count(batches, SETS_PER_BATCH):
            tokens = _unpack_binary_column(batch["tokens"], "<u2")
            parents = batch["nodes"].flatten()
            row_idx = np.repeat(np.arange(len(batch)), list_lengths(batch["nodes"]))
            parent_idx = np.arange(len(parents))
            nodes = parents.field("node").to_numpy().view(np.uint64)
            for _ in range(LEVELS_PER_SHUFFLE):
                child_counts = (branching_factor + (nodes >> 40) / 2**24).astype(
                    np.int64
                )
                parent_idx = np.repeat(parent_idx, child_counts)
                branch_hashes = mix64(
                    np.repeat(nodes, child_counts)
                    + (positions_within_segments(child_counts) + 1).view(np.uint64)
                    * HASH_MULTIPLIER
                )
                nodes = mix64(
                    branch_hashes
                    ^ tokens[row_idx[parent_idx], branch_hashes % NUM_MINHASH_TOKENS]
                )
            columns = [
                batch["doc_id"].take(row_idx[parent_idx]),
                nodes.view(np.int64),
                parents.field("size").take(parent_idx),
            ]
            yield pa.record_batch(columns, ["doc_id", "node", "parent_size"])

    schema = "doc_id bigint, node bigint, parent_size double"
    return frontier.select("doc_id", "tokens", "nodes").mapInArrow(
        expand_partition, schema
    )


def _deduplicate_leaves(leaves: DataFrame) -> DataFrame:
    """Deduplicate leaves with identical members and drop singletons (the majority), returning `node` and `doc_id`."""

    def collect_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "node"):
            sizes = np.diff(
                find_run_starts(batch["node"].to_numpy()), append=len(batch)
            )
            members = to_lists(
                batch["doc_id"].filter(np.repeat(sizes > 1, sizes)), sizes[sizes > 1]
            )
            yield pa.record_batch({"members": members})

    sorted_leaves = (
        leaves.select("node", "doc_id")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
    )
    distinct_leaves = sorted_leaves.mapInArrow(
        collect_members, "members array<bigint>"
    ).distinct()
    return distinct_leaves.withColumn("node", xxhash64("members")).select(
        "node", explode("members").alias("doc_id")
    )


def _compare_leaves(
    leaves: DataFrame, signatures: DataFrame, min_matches: int
) -> DataFrame:
    """Compare each leaf's members pairwise and connect those with at least `min_matches` matching sketch tokens."""

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "node"):
            doc_ids = batch["doc_id"].to_numpy()
            nodes = batch["node"].to_numpy()
            sketches = _unpack_binary_column(batch["sketch"], "<u8").T.copy()
            remaining_in_node = (
                np.searchsorted(nodes, nodes, "right") - np.arange(len(nodes)) - 1
            )
            row_idx, pairs = np.arange(len(nodes)), []
            for offset in range(1, remaining_in_node.max() + 1):
                row_idx = row_idx[remaining_in_node[row_idx] >= offset]
                low_diff, high_diff = np.split(
                    sketches.take(row_idx, axis=1)
                    ^ sketches.take(row_idx + offset, axis=1),
                    2,
                )
                match_idx = row_idx[
                    NUM_MINHASH_TOKENS
                    - np.bitwise_count(low_diff | high_diff).sum(axis=0)
                    >= min_matches
                ]
                pairs.append([doc_ids[match_idx], doc_ids[match_idx + offset]])
            yield build_star_edges(*np.hstack(pairs))

    leaf_sketches = leaves.join(signatures.select("doc_id", "sketch"), "doc_id")
    return (
        leaf_sketches.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(compare_sketches, LINKS)
    )
