"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from wakeline.operators.skew import SizedTable, lookup_join
from wakeline.session import materialize_table

LINKS = "doc_id bigint, parent bigint"
EDGES_PER_TASK = 500_000


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a minimal set with the same connectivity, linking each id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(ids))
    return pa.record_batch(
        {"doc_id": ids[has_parent], "parent": ids[roots[has_parent]]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`doc_id`, `parent`) edges, return each id with the minimum id of its component as `parent`.

    The minimum id itself has no output row. In each iteration, tasks contract about `links_per_task` edges each.
    Every id is then repointed from its minimum parent to that parent's minimum parent (pointer jumping), and its
    other parents are linked to the minimum one. The number of iterations is logarithmic in the component size,
    and no component has to be collected in one place.
    """
    edges = materialize_table(edges)
    num_edges = edges.count()
    while True:
        star_edges = materialize_table(
            edges.coalesce(math.ceil(num_edges / links_per_task) or 1).mapInArrow(
                _contract_edges, LINKS
            )
        )
        min_parents = SizedTable.of(
            star_edges.groupBy("doc_id").agg(F.min("parent").alias("least"))
        )
        grandparents = min_parents.part(
            lit(True), col("doc_id").alias("least"), col("least").alias("above")
        )
        is_min_parent = col("parent") == col("least")
        updated_edges = materialize_table(
            lookup_join(
                lookup_join(star_edges, min_parents, ["doc_id"]),
                grandparents,
                ["least"],
            ).select(
                when(is_min_parent, col("doc_id"))
                .otherwise(col("parent"))
                .alias("doc_id"),
                coalesce("above", "least").alias("parent"),
                (~is_min_parent | isnotnull("above")).alias("changed"),
            )
        )
        num_edges, num_changed = updated_edges.agg(
            count("*"), count_if("changed")
        ).first()
        edges = updated_edges.drop("changed")
        if not num_changed:
            return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(
            np.stack([batch["doc_id"].to_numpy(), batch["parent"].to_numpy()])
        )
        num_buffered += len(batch)
        if num_buffered > 2 * EDGES_PER_TASK:
            yield build_star_edges(*np.hstack(buffer))
            buffer, num_buffered = [], 0
    if buffer:
        yield build_star_edges(*np.hstack(buffer))
