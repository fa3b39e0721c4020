"""An exact word n-gram index that finds quotations regardless of the number of indexed items."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wakeline.llm.batches import positions_within_segments
from wakeline.llm.words import HASH_MULTIPLIER, WordHashes

BUCKET_BITS = 22


@dataclass(frozen=True)
class RunIndex:
    """Sorted n-gram `hashes` and their `items`. The `occupied` bucket mask lets most lookups skip the binary search."""

    widths: frozenset[int]
    hashes: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, items: WordHashes, ngram_size: int) -> "RunIndex":
        """Index every n-gram of `ngram_size` words in each item. Shorter items are indexed as a single n-gram."""
        item_indices = np.repeat(
            np.arange(len(items.counts), dtype=np.uint64), items.counts
        )
        lengths = np.repeat(items.counts, items.counts)
        positions = positions_within_segments(items.counts)
        item_widths = np.minimum(lengths, ngram_size)
        widths = frozenset(np.unique(item_widths).tolist())
        entries = []
        for width, ngrams in _ngram_hashes(items.hashes, widths):
            starts = np.flatnonzero(
                (item_widths == width) & (positions + width <= lengths)
            )
            entries.append(np.column_stack([ngrams[starts], item_indices[starts]]))
        hashes, item_indices = np.unique(np.concatenate(entries), axis=0).T.copy()
        occupied = np.zeros(2**BUCKET_BITS, bool)
        occupied[_bucket_ids(hashes)] = True
        return cls(widths, hashes, item_indices, occupied)

    def find(self, words: WordHashes) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, word offset, item indices) for every n-gram whose hash is in the index."""
        ends = np.cumsum(words.counts)
        for width, ngrams in _ngram_hashes(words.hashes, self.widths):
            starts = np.flatnonzero(self.occupied.take(_bucket_ids(ngrams)))
            lows, highs = (
                np.searchsorted(self.hashes, ngrams[starts], side)
                for side in ("left", "right")
            )
            text_indices = np.searchsorted(ends, starts, "right")
            hits = np.column_stack(
                [
                    text_indices,
                    starts - (ends - words.counts)[text_indices],
                    lows,
                    highs,
                ]
            )
            for text_index, offset, low, high in hits[
                (lows < highs) & (starts + width <= ends[text_indices])
            ].tolist():
                yield text_index, offset, self.items[low:high].tolist()


def _ngram_hashes(
    word_hashes: np.ndarray, widths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hash of the n-gram of that width at every start position."""
    rolling_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * HASH_MULTIPLIER + word_hashes[width - 1 :]
        )
        if width in widths:
            yield width, rolling_hashes


def _bucket_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)
