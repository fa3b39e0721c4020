"""Find all word pairs at edit distance 1 using the pivotal prefix filter of Deng, Li and Feng (2014).

Bigrams are ranked by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are two
non-overlapping prefix bigrams. A single edit cannot change both pivots. For two words at edit distance 1, the word
whose prefix ends at the lower rank therefore has a pivot in the other word's prefix.

The inverted index has a posting for each prefix gram. The edit is either before or after a shared gram, which fixes
the gram's offset from the opposite end and leaves the text on that side identical. Each posting therefore has a *gap*,
the range of possible edit positions, and a `bucket` that hashes the gram, the gap and the text outside the gap.
Oversized buckets are split by bisecting the gap, which preserves all pairs. Pivots are then paired with the other
postings in their bucket, and the candidates are verified.

Each word is indexed with `size` set to its length, and again with its length plus one to match longer words. Gap and
edit positions are relative to a word of length `size`.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.llm.batches import (
    positions_within_segments,
    find_run_starts,
    sum_over_batches,
    align_batches_to_groups,
)
from wakeline.llm.words import mix64
from wakeline.operators.skew import find_hot_groups
from wakeline.session import materialize_table, share

PREFIX_GRAMS, PIVOTS = 3, 2
MIN_WORD_LENGTH = PREFIX_GRAMS + 1
# An edit can add two occurrences of a gram before the one that matches a pivot, so a prefix includes repeats of its
# last gram: the first five occurrences, after at most two other grams.
MAX_PREFIX_GRAMS = 7
# Latin-1 bigrams have unique ids. Other bigrams may collide, which only adds candidates.
NUM_GRAM_IDS = 2**16
MAX_PAIRED_POSTINGS = 8
CODE_POINTS_PER_BATCH = 2**19

# Each pivot covers only the edit positions in [`edits_from`, `edits_to`), which prevents duplicate pairs.
_POSTINGS_SCHEMA = "word string, n bigint, size int, last_rank int, edits_from int, edits_to int, bucket bigint, low int, high int"
_PAIRS_SCHEMA = "word string, n bigint, near string, near_n bigint"


class CodePoints(NamedTuple):
    """A batch of words stored as a flat array of code points, with per-word offsets and lengths."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
        )[0].as_py()
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(
            np.frombuffer(joined.encode("utf-32-le"), np.int32),
            np.cumsum(lengths) - lengths,
            lengths,
        )

    def grams(self) -> np.ndarray:
        """Return the bigram ids of all words as a flat array, in word order."""
        return (
            np.delete(256 * self.codes[:-1] + self.codes[1:], self.starts[1:] - 1)
            % NUM_GRAM_IDS
        )

    def hashes(
        self, word_indices: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Hash a substring of each selected word: `counts` code points (at least one) starting at `offsets`."""
        positions = positions_within_segments(counts)
        codes = self.codes[
            np.repeat(self.starts[word_indices] + offsets, counts) + positions
        ]
        return np.add.reduceat(
            mix64((codes + (positions + 1 << 32)).view(np.uint64)),
            np.cumsum(counts) - counts,
        )


class _Gaps(NamedTuple):
    """The bucket and gap [`low`, `high`) for each `row` of a batch."""

    row: np.ndarray
    bucket: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, postings: pa.RecordBatch) -> Self:
        return cls(
            np.arange(len(postings)),
            *(postings[name].to_numpy().astype(np.int64) for name in cls._fields[1:]),
        )

    def take(self, selection: np.ndarray) -> Self:
        return _Gaps(*(values[selection] for values in self))

    def around(
        self,
        start: np.ndarray,
        end: np.ndarray,
        code_points: CodePoints,
        length_diff: np.ndarray,
    ) -> Self:
        """Split each gap into [`low`, `start`) and [`end`, `high`), hashing the excluded text into each bucket."""
        before = (
            _Gaps(self.row, self.bucket, self.low, start),
            start - length_diff[self.row],
            self.high - start,
        )
        after = _Gaps(self.row, self.bucket, end, self.high), self.low, end - self.low
        parts = []
        for gaps, offsets, counts in (before, after):
            gap_key = mix64(gaps.bucket.view(np.uint64)) + (
                (gaps.low << 32) + gaps.high
            ).view(np.uint64)
            bucket = (
                mix64(gap_key) + code_points.hashes(gaps.row, offsets, counts)
            ).view(np.int64)
            parts.append(gaps._replace(bucket=bucket).take(gaps.low < gaps.high))
        return _Gaps(*map(np.concatenate, zip(*parts)))

    def halved(self, code_points: CodePoints, length_diff: np.ndarray) -> Self:
        midpoint = (self.low + self.high) // 2
        return self.around(midpoint, midpoint, code_points, length_diff)

    def as_postings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        gap_columns = {
            "bucket": self.bucket,
            "low": self.low.astype(np.int32),
            "high": self.high.astype(np.int32),
        }
        return pa.record_batch(
            dict(zip(batch.column_names, batch.take(self.row).columns)) | gap_columns
        )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Find the unique pairs of distinct `word` values that differ by one inserted, deleted or substituted code point.

    Returns `word` and `near`, with their `n` values as `n` and `near_n`. Words must have at least
    `MIN_WORD_LENGTH` code points.
    """
    words = words.select("word", "n")
    frequencies = sum_over_batches(
        words,
        lambda batch: np.bincount(
            CodePoints.of(batch["word"]).grams(), minlength=NUM_GRAM_IDS
        ),
        (NUM_GRAM_IDS,),
    )
    shared_frequencies = share(words.sparkSession, frequencies)
    postings = words.mapInArrow(
        lambda batches: (
            _build_postings(batch, shared_frequencies.value) for batch in batches
        ),
        _POSTINGS_SCHEMA,
    )

    cold_postings = []
    is_splittable = col("high") - col("low") > 1
    while hot_buckets := find_hot_groups(postings.where(is_splittable), ["bucket"]):
        cold_postings.append(postings.where(~hot_buckets.contains_row))
        postings = materialize_table(
            postings.where(hot_buckets.contains_row).mapInArrow(
                _bisect_gaps, _POSTINGS_SCHEMA
            )
        )
    index = (
        reduce(DataFrame.union, cold_postings, postings)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return index.mapInArrow(_probe, _PAIRS_SCHEMA)


def choose_pivots(positions: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the positions of the `PIVOTS` non-overlapping grams with the minimum total cost in each row.

    Each row of `positions` must be sorted in ascending order.
    """
    can_follow = positions[:, :, None] >= positions[:, None, :] + 2
    # Dynamic programming: track the minimum cost of a selection ending at each gram, and its predecessor.
    min_costs, backpointers = costs, []
    for _ in range(PIVOTS - 1):
        predecessor_costs = np.where(can_follow, min_costs[:, None, :], np.inf)
        min_costs = costs + predecessor_costs.min(axis=2)
        backpointers.append(predecessor_costs.argmin(axis=2))
    selected = [min_costs.argmin(axis=1)[:, None]]
    for backpointer in reversed(backpointers):
        selected.insert(0, np.take_along_axis(backpointer, selected[0], axis=1))
    return np.take_along_axis(positions, np.hstack(selected), axis=1)


def _build_postings(words: pa.RecordBatch, frequencies: np.ndarray) -> pa.RecordBatch:
    code_points = CodePoints.of(words["word"])
    grams = code_points.grams()
    counts = code_points.lengths - 1
    gram_to_word = np.repeat(np.arange(len(words)), counts)
    positions = positions_within_segments(counts)
    ranks = np.argsort(np.argsort(frequencies, kind="stable"))[grams]
    rank_order = np.argsort(gram_to_word * NUM_GRAM_IDS + ranks, kind="stable")

    prefix = np.sort(rank_order[positions < PREFIX_GRAMS].reshape(-1, PREFIX_GRAMS))
    last_ranks = ranks[prefix].max(axis=1)
    pivots = choose_pivots(positions[prefix], frequencies[grams[prefix]])
    indexed_grams = rank_order[
        (positions < MAX_PREFIX_GRAMS) & (ranks[rank_order] <= last_ranks[gram_to_word])
    ]

    word_indices = np.tile(gram_to_word[indexed_grams], 2)
    position = np.tile(positions[indexed_grams], 2)
    length_diff = np.repeat([0, 1], len(indexed_grams))
    size, (first_pivot, second_pivot) = (
        code_points.lengths[word_indices] + length_diff,
        pivots[word_indices].T,
    )
    # The first pivot covers every edit that leaves it intact. The second covers edits that change the first.
    edits_from = np.where(position == second_pivot, first_pivot + length_diff, 0)
    edits_to = np.select(
        [position == first_pivot, position == second_pivot], [size, first_pivot + 2], 0
    )
    int_columns = {
        "size": size,
        "last_rank": last_ranks[word_indices],
        "edits_from": edits_from,
        "edits_to": edits_to,
    }
    batch = words.take(word_indices)
    for name, values in int_columns.items():
        batch = batch.append_column(name, pa.array(values, pa.int32()))
    initial_gaps = _Gaps(np.arange(len(word_indices)), size, np.zeros_like(size), size)
    posting_code_points = code_points._replace(
        starts=code_points.starts[word_indices],
        lengths=code_points.lengths[word_indices],
    )
    return initial_gaps.around(
        position + length_diff, position + 2, posting_code_points, length_diff
    ).as_postings(batch)


def _bisect_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in batches:
        code_points = CodePoints.of(postings["word"])
        yield _Gaps.of(postings).halved(
            code_points, postings["size"].to_numpy() - code_points.lengths
        ).as_postings(postings)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in align_batches_to_groups(batches, "bucket"):
        code_points = CodePoints.of(postings["word"])
        words = postings.select(["word", "n"])
        for pivots, candidate_rows in _generate_candidates(postings, code_points):
            ends = np.cumsum(code_points.lengths[candidate_rows])
            for chunk in np.split(
                np.arange(len(candidate_rows)),
                find_run_starts(ends // CODE_POINTS_PER_BATCH),
            )[1:]:
                verified = chunk[
                    _verify_candidates(
                        postings, code_points, pivots.take(chunk), candidate_rows[chunk]
                    )
                ]
                columns = (
                    words.take(pivots.row[verified]).columns
                    + words.take(candidate_rows[verified]).columns
                )
                yield pa.record_batch(columns, ["word", "n", "near", "near_n"])


def _generate_candidates(
    postings: pa.RecordBatch, code_points: CodePoints
) -> Iterator[tuple[_Gaps, np.ndarray]]:
    """Yield pivots paired with the row indices of postings in the same bucket with an equal or higher `last_rank`."""
    size, last_rank, edits_from, edits_to = (
        column.to_numpy() for column in postings.columns[2:6]
    )
    gaps = _Gaps.of(postings)
    length_diff = size - code_points.lengths
    while len(gaps.row):
        gaps = gaps.take(np.argsort(gaps.bucket))
        starts = find_run_starts(gaps.bucket)
        counts = np.diff(starts, append=len(gaps.row))
        is_pivot = np.maximum(gaps.low, edits_from[gaps.row]) < np.minimum(
            gaps.high, edits_to[gaps.row]
        )
        # A bucket with a one-character gap needs no splitting: its words are all within one edit of each other.
        is_oversized = (counts > MAX_PAIRED_POSTINGS) & (
            (gaps.high - gaps.low)[starts] > 1
        )

        pivot_indices = np.flatnonzero(is_pivot & ~np.repeat(is_oversized, counts))
        pair_counts = np.repeat(counts, counts)[pivot_indices]
        candidate_rows = gaps.row[
            np.repeat(np.repeat(starts, counts)[pivot_indices], pair_counts)
            + positions_within_segments(pair_counts)
        ]
        pivots = gaps.take(np.repeat(pivot_indices, pair_counts))
        is_candidate = (pivots.row != candidate_rows) & (
            length_diff[pivots.row] + length_diff[candidate_rows] < 2
        )
        is_candidate &= last_rank[pivots.row] <= last_rank[candidate_rows]
        yield pivots.take(is_candidate), candidate_rows[is_candidate]

        gaps = gaps.take(
            np.repeat(is_oversized & np.logical_or.reduceat(is_pivot, starts), counts)
        )
        gaps = gaps.halved(code_points, length_diff)


def _verify_candidates(
    postings: pa.RecordBatch,
    code_points: CodePoints,
    pivots: _Gaps,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs at edit distance 1 whose first mismatch is within the pivot's edit range and gap."""
    pair = np.stack([pivots.row, candidate_rows])
    min_length = code_points.lengths[pair].min(axis=0)
    extra_length = code_points.lengths[pair] - min_length
    positions = positions_within_segments(min_length)
    starts = np.cumsum(min_length) - min_length

    def find_mismatches(offsets: np.ndarray | int) -> np.ndarray:
        left, right = (
            code_points.codes[np.repeat(start, min_length) + positions]
            for start in code_points.starts[pair] + offsets
        )
        return left != right

    edit_position = np.minimum(
        np.minimum.reduceat(
            np.where(find_mismatches(0), positions, min_length.max()), starts
        ),
        min_length,
    )
    last_suffix_mismatch = np.maximum.reduceat(
        np.where(find_mismatches(extra_length), positions, -1), starts
    )
    is_single_edit = np.where(
        extra_length.any(axis=0),
        last_suffix_mismatch < edit_position,
        last_suffix_mismatch == edit_position,
    )

    last_rank, edits_from, edits_to = (
        column.to_numpy() for column in postings.columns[3:6]
    )
    low = np.maximum(pivots.low, edits_from[pivots.row])
    high = np.minimum(pivots.high, edits_to[pivots.row])
    # Pairs with equal `last_rank` are found in both directions. Break the tie by length, then lexicographically.
    edit_codes = code_points.codes[
        code_points.starts[pair] + np.minimum(edit_position, min_length - 1)
    ]
    pivot_key, candidate_key = (
        (2 * last_rank[pair].astype(np.int64) + extra_length) << 32
    ) + edit_codes
    return (
        is_single_edit
        & (low <= edit_position)
        & (edit_position < high)
        & (pivot_key < candidate_key)
    )
