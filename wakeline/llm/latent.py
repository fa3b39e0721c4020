"""Latent semantic analysis of short passages, using TF-IDF weights and a distributed randomised SVD.

A passage is a row of `PASSAGE_WORDS` term ids, deduplicated and padded with `NO_TERM`. The vocabulary is limited to
query words, since no other word can contribute to a passage's similarity to a query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.arrow import to_matrix
from wakeline.llm.batches import (
    positions_within_segments,
    find_run_starts,
    sum_over_batches,
    chunk_by_text_size,
)
from wakeline.llm.words import WordHashes, hash_normalized_words
from wakeline.session import share

PASSAGE_WORDS = 32
NO_TERM = 0
# Above this limit, terms share matrix columns but keep their own weights. This bounds the executors' result size.
MAX_COLUMNS = 2**15
BUCKET_BITS = 22
OVERSAMPLING = 10
POWER_ITERATIONS = 1
DENSE_ROWS, FOLDED_ROWS = 16, 32


@dataclass
class Vocabulary:
    """A set of terms, keyed by the leading bits of their hashes."""

    buckets: np.ndarray

    @classmethod
    def of(cls, words: WordHashes) -> "Vocabulary":
        return cls(np.unique(words.hashes >> (64 - BUCKET_BITS)))

    def __len__(self) -> int:
        return len(self.buckets) + 1

    def __getstate__(self) -> dict:
        """Pickle only the buckets. The lookup table is far larger, so it is rebuilt on demand."""
        return {"buckets": self.buckets}

    @cached_property
    def _numbers(self) -> np.ndarray:
        id_lookup = np.full(2**BUCKET_BITS, NO_TERM, np.min_scalar_type(len(self)))
        id_lookup[self.buckets] = np.arange(1, len(self))
        return id_lookup

    def terms(self, words: WordHashes) -> np.ndarray:
        return self._numbers.take((words.hashes >> (64 - BUCKET_BITS)).view(np.int64))

    def within(self, superset: "Vocabulary") -> np.ndarray:
        """Map each term to its id in `superset`, which must contain every term of this vocabulary."""
        return np.append(NO_TERM, 1 + np.searchsorted(superset.buckets, self.buckets))

    def passages(
        self, words: WordHashes, evenly: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into passages and return them with the count per text. `evenly` avoids a short last passage."""
        counts = -(-words.counts // PASSAGE_WORDS)
        lengths = np.repeat(words.counts, counts)
        passage_indices = positions_within_segments(counts)
        if evenly:
            lengths = (lengths + passage_indices) // np.repeat(counts, counts)
        else:
            lengths = lengths - passage_indices * PASSAGE_WORDS
        rows = np.full((len(lengths), PASSAGE_WORDS), NO_TERM, np.int32)
        rows[np.arange(PASSAGE_WORDS) < lengths[:, None]] = self.terms(words)
        rows.sort(axis=1)
        rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
        return rows, counts


def pack_passages(rows: np.ndarray) -> pa.RecordBatch:
    """Pack passages into a single row, with their count in `passages` and their compressed term ids in `packed`."""
    return pa.record_batch(
        {
            "passages": [len(rows)],
            "packed": [pa.compress(rows.tobytes(), "zstd", asbytes=True)],
        }
    )


def _unpack_passages(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, packed in zip(batch["passages"].to_pylist(), batch["packed"]):
        terms = pa.decompress(packed.as_buffer(), 4 * PASSAGE_WORDS * count, "zstd")
        yield np.frombuffer(terms, np.int32).reshape(count, PASSAGE_WORDS)


def extract_corpus_passages(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Split all texts into passages in `pack_passages` format, so that later passes need not tokenise them again."""
    vocabulary_bc = share(docs.sparkSession, vocabulary)

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            rows, _ = vocabulary_bc.value.passages(hash_normalized_words(chunk["text"]))
            if len(rows):
                yield pack_passages(rows)

    return docs.select("text").mapInArrow(
        split_into_passages, "passages bigint, packed binary"
    )


def inverse_frequencies(corpus: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF over all passages from `extract_corpus_passages`."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(vocab_size + 1)
        for rows in _unpack_passages(batch):
            totals += np.append(
                np.bincount(rows.ravel(), minlength=vocab_size), len(rows)
            )
        return totals

    totals = sum_over_batches(corpus, count_doc_freqs, (vocab_size + 1,))
    weights = (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)
    weights[NO_TERM] = 0
    return weights


def compute_top_singular_vectors(
    passages: DataFrame,
    weights: np.ndarray,
    rank: int,
    seed: int = 0,
    terms: np.ndarray | None = None,
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of the TF-IDF matrix with one row per passage.

    `passages` needs either a `terms` column or the `pack_passages` columns, plus `length`, each row's target L2 norm.
    If it uses a larger vocabulary than `weights`, the `terms` argument maps each weight to its term id in the larger one.

    Uses the randomised subspace iteration of Halko, Martinsson and Tropp (2011). The matrix is never collected; the
    executors multiply it with a broadcast basis.
    """
    num_cols, terms = min(len(weights), MAX_COLUMNS), (
        np.arange(len(weights)) if terms is None else terms
    )

    def iter_passage_groups(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        norms = batch["length"].to_numpy()
        id_lookup = np.full(terms.max() + 2, NO_TERM, np.int32)
        id_lookup[terms] = np.arange(len(terms))
        is_packed = "packed" in batch.column_names
        for rows, target_norm in (
            zip(_unpack_passages(batch), norms)
            if is_packed
            else [(to_matrix(batch["terms"]), norms)]
        ):
            yield id_lookup.take(rows, mode="clip"), target_norm

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        basis_bc = share(passages.sparkSession, np.ascontiguousarray(basis, np.float32))

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            product = np.zeros_like(basis_bc.value)
            for rows, target_norm in iter_passage_groups(batch):
                values = weights.take(rows)
                scales = (
                    target_norm / np.linalg.norm(values, axis=1).clip(1e-9)
                ).astype(np.float32)
                for active_cols, dense in _iter_dense_blocks(
                    rows % num_cols, values * scales[:, None]
                ):
                    product[active_cols] += dense @ (
                        dense.T @ basis_bc.value.take(active_cols, axis=0)
                    )
            return product

        return sum_over_batches(passages, multiply_batch, basis.shape)

    basis = np.random.default_rng(seed).standard_normal(
        (num_cols, min(rank + OVERSAMPLING, num_cols))
    )
    for _ in range(1 + POWER_ITERATIONS):
        basis, _ = np.linalg.qr(multiply_by_gram_matrix(basis))
    _, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram_matrix(basis))
    return (basis @ eigenvectors[:, ::-1][:, :rank]).astype(np.float32)


def _iter_dense_blocks(
    col_indices: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the nonzero columns and their values, by column, for each block of `DENSE_ROWS` sparse matrix rows."""
    flat_indices = np.flatnonzero(values)
    keys = np.sort(
        (
            flat_indices // (DENSE_ROWS * values.shape[1]) * MAX_COLUMNS
            + col_indices.take(flat_indices)
        )
        << 32
        | flat_indices
    )
    flat_indices, keys = keys & 0xFFFFFFFF, keys >> 32
    is_new_key = np.diff(keys, prepend=-1) > 0
    block_ids, active_cols = np.divmod(keys[is_new_key], MAX_COLUMNS)
    dense = np.zeros((len(active_cols), DENSE_ROWS), np.float32)
    rows = flat_indices // values.shape[1] % DENSE_ROWS
    np.add.at(
        dense.ravel(),
        (np.cumsum(is_new_key) - 1) * DENSE_ROWS + rows,
        values.take(flat_indices).astype(np.float32),
    )
    block_starts = find_run_starts(block_ids)[1:]
    return zip(np.split(active_cols, block_starts), np.split(dense, block_starts))


@dataclass(frozen=True)
class LatentSpace:
    """Term weights and the latent direction of each matrix column."""

    weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray, singular_vectors: np.ndarray) -> "LatentSpace":
        """Build a space with unit-length directions, since truncation shrinks rare terms more as the corpus grows."""
        return cls(
            weights,
            singular_vectors
            / np.linalg.norm(singular_vectors, axis=1, keepdims=True).clip(1e-12),
        )

    def fold_in(self, rows: np.ndarray) -> np.ndarray:
        """Project each passage into the latent space as the weighted sum of its terms' directions."""
        vectors = np.empty((len(rows), 1, self.directions.shape[1]), np.float32)
        for start in range(0, len(rows), FOLDED_ROWS):
            terms = rows[start : start + FOLDED_ROWS]
            directions = self.directions.take(terms % len(self.directions), axis=0)
            vectors[start : start + FOLDED_ROWS] = (
                self.weights[terms][:, None] @ directions
            )
        return vectors[:, 0]
