"""Group near-duplicate documents by the similarity of their word shingle sets.

1. Documents with identical sets are linked directly and reduced to one representative.
2. Chosen Path trees (`chosen_path`) connect candidates into neighbourhoods. Merging the candidates from all trees
   first means that each full set is shuffled once rather than once per tree.
3. Edges are verified against the full sets within each neighbourhood (`confirming`).
4. The connected components of all edges form the groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.arrow import to_lists
from wakeline.llm.batches import (
    map_texts,
    positions_within_segments,
    chunk_by_text_size,
)
from wakeline.llm.chosen_path import (
    ChosenPathForest,
    find_candidate_edges,
    compute_minhash_signatures,
)
from wakeline.llm.components import connected_components
from wakeline.llm.confirming import find_verified_edges
from wakeline.llm.words import HASH_MULTIPLIER, mix64, hash_whitespace_tokens
from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = 128,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` (true for that document).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`. Words are split
    on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A pair at the threshold is
    found with probability `recall`, and more similar pairs with higher probability. There are no false positives.
    About `leaf_size` documents are compared exhaustively at a time.

    Text shorter than `shingle_words` forms a single shingle, and long text is not truncated. Text that is null or
    has no words is never linked. Rows with a null id are also never linked; they are kept and have no component.
    Rows that share an id count as one document, but each produces a result. Empty input produces empty output.
    Other columns are ignored.
    """
    require_positive_int("shingle_words", shingle_words)
    forest = ChosenPathForest(percent / 100, recall, leaf_size)
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    signatures = materialize_table(_compute_signatures(docs, shingle_words))

    eligible = signatures.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    representatives = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("parent"), count("*").alias("copies")
    )
    eligible = lookup_join(
        eligible,
        representatives.where(col("copies") > 1).drop("copies"),
        ["fingerprint"],
    )
    is_duplicate = coalesce(col("doc_id") != col("parent"), lit(False))
    distinct_sets = materialize_table(
        eligible.where(~is_duplicate).select("doc_id", "tokens", "sketch")
    )

    candidate_components = connected_components(
        find_candidate_edges(distinct_sets, forest)
    )
    verified_edges = find_verified_edges(
        _get_candidate_shingle_sets(docs, candidate_components, shingle_words),
        percent,
        -(-leaf_size // 2),
    )
    groups = connected_components(
        verified_edges.union(eligible.where(is_duplicate).select("doc_id", "parent"))
    )
    return lookup_join(
        signatures.select("doc_id", "n_shingles"), SizedTable.stored(groups), ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("parent", "doc_id").alias("component_id"),
        isnull("parent").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep one unmodified row per group from `find_near_duplicate_groups`, also deduplicating repeated rows."""
    keep_flags = (
        find_near_duplicate_groups(docs, **kwargs)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id")
    )
    keep_flags = keep_flags.agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates = SizedTable.of(keep_flags.where(~col("kept") | (col("rows") > 1)))
    deduplicated = lookup_join(
        docs, duplicates.part(lit(True), "doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.part(col("kept"), "doc_id")
    if not repeated_ids.rows.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(docs, repeated_ids, ["doc_id"], "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduplicated.to(docs.schema)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text."""
    word_hashes, word_counts = hash_whitespace_tokens(texts)
    positions = positions_within_segments(word_counts)
    remaining = np.repeat(word_counts, word_counts) - positions
    shingles = word_hashes.copy()
    for offset in range(1, shingle_words):
        shingles *= HASH_MULTIPLIER
        shingles[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
    shingles = mix64(shingles[(remaining >= shingle_words) | (positions == 0)])

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    ends = np.cumsum(shingle_counts)
    for text_shingles in np.split(shingles, ends):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[ends] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, ends), prepend=0
    )


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size, 128-bit fingerprint and MinHash signature of each document's shingle set."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            shingles, sizes = compute_shingle_sets(chunk["text"], shingle_words)
            prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
            prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingles), np.cumsum(
                mix64(shingles)
            )
            ends = np.cumsum(sizes)
            fingerprints = [
                pair.tobytes() for pair in prefix_sums[ends] - prefix_sums[ends - sizes]
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
            }
            yield pa.record_batch(columns | compute_minhash_signatures(shingles, sizes))

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, tokens binary, sketch binary"
    return docs.mapInArrow(compute_batch_signatures, schema)


def _get_candidate_shingle_sets(
    docs: DataFrame, candidate_components: DataFrame, shingle_words: int
) -> DataFrame:
    """Return `doc_id`, `neighbourhood` and `shingles` for documents that belong to a candidate pair."""

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, sizes = compute_shingle_sets(texts, shingle_words)
        return to_lists(shingles.view(np.int64), sizes)

    endpoints = explode(array("doc_id", "parent")).alias("doc_id")
    members = candidate_components.select(
        endpoints, col("parent").alias("neighbourhood")
    ).distinct()
    texts = lookup_join(docs, members, ["doc_id"], "inner")
    return texts.select(
        "doc_id",
        "neighbourhood",
        map_texts(compute_shingle_lists, "array<bigint>", "text").alias("shingles"),
    )
