"""Build a trie of conversations to find shared prefixes and count the words that deduplicating them would save.

1. Deduplicate identical conversations into one *sequence*. Their count is its weight, and their ids are its end list.
2. Anti-join the sequences with the proper prefixes to find the trie's leaves.
3. Treat every prefix of a sequence as a node, and compute its statistics as sums over the weighted prefixes.

Turns and prefixes are identified by 128-bit hashes. A prefix hash is the cumulative XOR of one hash per turn and
position, so no conversation is ever collected in one place, regardless of length, and depth adds no extra passes.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    min_by,
    regexp_count,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.operators.ordered import (
    MergeableAggregate,
    OrderedGroups,
    WindowFrame,
    total,
)
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table

TURN = ("turn_a", "turn_b")
NODE = ("node_a", "node_b")
PARENT = ("parent_a", "parent_b")
# End lists are stored in blocks, one per row. The ids in a block differ only in this many low bits.
END_BLOCK_BITS = 10
DIGESTS_PER_BATCH = 4096

_ROOT_TURN_SENTINEL = -(2**63)


class Trie(NamedTuple):
    """`nodes` has one row per node. `ends` holds the `conv_ids` of the conversations ending at each node, in blocks.

    In addition to its `NODE` hash and the hash of its last `TURN`, each node has:

    * `conv_id`, the minimum id of the `n_convs` conversations with this prefix, and its parent's as `parent_conv_id`;
    * `depth`, its number of turns, and `n_children`;
    * `n_leaves`, the number of leaves in its subtree, which includes the node itself;
    * `saved_tokens`, the sum over that subtree of each node's last-turn word count times (`n_convs` - 1).
    """

    nodes: DataFrame
    ends: DataFrame


def build_conversation_trie(conversations: DataFrame) -> Trie:
    """Build a trie from rows of `conv_id`, `turn`, `role` and `text`. See `build_conversation_paths` for edge cases."""
    return build_trie(build_conversation_paths(conversations))


def build_conversation_paths(conversations: DataFrame) -> DataFrame:
    """Return an empty root row at `depth` 0 per `conv_id`, plus one row per turn with its `TURN` hash and `words`.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text is treated as
    empty, texts are not truncated, and duplicate rows count as repeated turns. Rows with a null `conv_id` are dropped
    and extra columns are ignored. Only the texts of tied turns have to be sorted.
    """
    turns = _hash_turns(conversations)
    tied_turns = turns.groupBy("conv_id", "turn").count().where(col("count") > 1)
    steps = lookup_join(turns, tied_turns, ["conv_id", "turn"]).select(
        "conv_id",
        "turn",
        when(isnotnull("count"), struct("role", "text")).alias("tie"),
        *TURN,
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    numbered = OrderedGroups.of(
        materialize_table(steps), ["conv_id"], ["turn", "tie"]
    ).running(depth=total(lit(1)))
    steps = materialize_table(numbered.rows.drop("turn", "tie"))
    root_values = dict.fromkeys(("depth", "words", *TURN), lit(0))
    return steps.unionByName(steps.where(col("depth") == 1).withColumns(root_values))


def build_trie(paths: DataFrame) -> Trie:
    """Build a trie from the output of `build_conversation_paths`. Empty input produces no nodes, not even a root."""
    prefixes = materialize_table(_compute_prefixes(paths))
    block = shiftright("conv_id", END_BLOCK_BITS).alias("block")
    ends = (
        prefixes.where("is_end")
        .groupBy(*NODE, block)
        .agg(sort_array(collect_list("conv_id")).alias("conv_ids"))
    )
    ends = materialize_table(ends)
    # Deduplicate: from here on, a sequence's minimum id represents all of its conversations.
    sequences = ends.groupBy(*NODE).agg(
        F.min(get("conv_ids", 0)).alias("conv_id"),
        F.sum(size("conv_ids")).alias("weight"),
    )
    sequences = SizedTable.of(sequences)
    weighted_prefixes = lookup_join(
        prefixes, sequences.part(lit(True), "conv_id", "weight"), ["conv_id"], "inner"
    )

    proper_prefixes = weighted_prefixes.where(~col("is_end")).select(*NODE).distinct()
    leaves = sequences.rows.join(proper_prefixes, list(NODE), "left_anti").select(
        "conv_id", lit(True).alias("leaf")
    )
    sequence_stats = (
        sequences.rows.drop(*NODE)
        .join(leaves, "conv_id", "left")
        .join(_compute_branches(weighted_prefixes), "conv_id", "left")
    )

    # Without sharing, every conversation counts its remaining words. With it, each node's count once, on its branch.
    saved_words = col("weight") * col("words_on") - least(
        "words_on", zeroifnull("branch_words")
    )
    parent_conv_id = when(col("depth") > col("branch_depth"), col("conv_id")).otherwise(
        col("branch_parent")
    )
    nodes = lookup_join(prefixes, sequence_stats, ["conv_id"], "inner").groupBy(
        *NODE, *TURN, "depth"
    )
    nodes = nodes.agg(
        F.min("conv_id").alias("conv_id"),
        min_by(parent_conv_id, "conv_id").alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        count_if(~col("is_end") & (col("depth") + 1 >= col("branch_depth"))).alias(
            "n_children"
        ),
        count("leaf").alias("n_leaves"),
        F.sum(saved_words).alias("saved_tokens"),
    )
    return Trie(nodes, ends)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the digest of each end list as comma-separated, ascending decimal ids.

    SHA-256 is sequential, so all blocks of a list are streamed through one task without buffering the whole list.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        blocks = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for node, node_blocks in groupby(blocks, key=lambda block: block[:2]):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(node_blocks):
                digest.update(f",{ids}".encode() if index else ids.encode())
            yield *node, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), [*NODE, "ends_sha256"])

    blocks = trie.ends.withColumn(
        "conv_ids", array_join(col("conv_ids").cast("array<string>"), ",")
    )
    blocks = (
        blocks.repartition(*NODE)
        .sortWithinPartitions(*NODE, "block")
        .select(*NODE, "conv_ids")
    )
    digests = blocks.mapInArrow(
        iter_digest_batches, "{} bigint, {} bigint, ends_sha256 string".format(*NODE)
    )
    return trie.nodes.join(digests, list(NODE), "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn. Both are null for the root."""
    turns = lookup_join(
        _hash_turns(conversations), nodes.select(*TURN).distinct(), TURN, "left_semi"
    )
    return lookup_join(nodes, turns.select(*TURN, "role", "text").distinct(), TURN)


def _hash_turns(conversations: DataFrame) -> DataFrame:
    turns = conversations.where(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"),
        coalesce(col("turn").cast("bigint"), lit(_ROOT_TURN_SENTINEL)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    return turns.withColumns(
        {turn_col: xxhash64(lit(turn_col), "role", "text") for turn_col in TURN}
    )


def _compute_prefixes(paths: DataFrame) -> DataFrame:
    """Compute each row's `NODE` and `PARENT` hashes, `is_end` flag and `words_on` (words in this and later turns)."""
    step_hashes = {
        node_col: xxhash64(lit(node_col), col("depth").cast("bigint"), *TURN)
        for node_col in NODE
    }
    cumulative = OrderedGroups.of(paths, ["conv_id"], ["depth"]).running(
        **{
            node_col: _cumulative_xor(step_hash)
            for node_col, step_hash in step_hashes.items()
        },
        words_through=total("words"),
        all_words=total("words", WindowFrame.WHOLE),
        rows=total(lit(1), WindowFrame.WHOLE),
    )
    return cumulative.rows.select(
        "conv_id",
        "depth",
        *TURN,
        *NODE,
        *(
            col(node_col).bitwiseXOR(step_hashes[node_col]).alias(parent_col)
            for node_col, parent_col in zip(NODE, PARENT)
        ),
        (col("depth") + 1 == col("rows")).alias("is_end"),
        (col("all_words") - col("words_through") + col("words")).alias("words_on"),
    )


def _cumulative_xor(value: Column) -> MergeableAggregate:
    """Return an aggregate that computes the running XOR of `value`."""
    return MergeableAggregate(
        value,
        WindowFrame.SO_FAR,
        bit_xor,
        lambda v, _: bit_xor(v),
        lambda a, b: zeroifnull(a).bitwiseXOR(b),
    )


def _compute_branches(weighted_prefixes: DataFrame) -> DataFrame:
    """Compute each sequence's *branch*: the nodes where it has the minimum id, which form a suffix of its path.

    Return its start depth (`branch_depth`), word count (`branch_words`) and parent's minimum id (`branch_parent`).
    """
    nodes = weighted_prefixes.groupBy(*NODE, *PARENT, "depth")
    nodes = nodes.agg(
        F.min("conv_id").alias("conv_id"),
        min_by("words_on", "conv_id").alias("words_on"),
    )
    nodes = materialize_table(nodes)
    branches = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("branch_depth"),
        F.max("words_on").alias("branch_words"),
        *(
            min_by(parent_col, "depth").alias(node_col)
            for parent_col, node_col in zip(PARENT, NODE)
        ),
    )
    parents = SizedTable.stored(
        nodes.select(*NODE, col("conv_id").alias("branch_parent"))
    )
    return lookup_join(branches, parents, NODE).drop(*NODE)
