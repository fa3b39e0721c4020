"""Vectorized word splitting and hashing for text arrays, without allocating a Python object per word."""

import hashlib
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_NOT_SPACE = np.array([not bytes([code]).isspace() for code in range(256)])
_ALPHANUMERIC = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
# UTF-8 prefixes and byte lengths of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


class WordHashes(NamedTuple):
    """The 64-bit hashes of all words in a batch of texts, in order, and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.counts))[:-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def text_bytes(texts: pa.Array, suffix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text and return the concatenated UTF-8 bytes and offsets. Nulls are treated as empty."""
    suffixed = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    _, offsets, data = suffixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(suffixed) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def hash_whitespace_tokens(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    data, offsets = text_bytes(pc.ascii_lower(texts), " " * 8)
    return _hash_runs(data, offsets, _NOT_SPACE.take(data))


def hash_normalized_words(texts: pa.Array) -> WordHashes:
    """Hash each run of letters and digits, ignoring case and surrounding punctuation."""
    data, offsets = text_bytes(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), " " * 8
    )
    word_mask = _ALPHANUMERIC.take(data)
    for prefix, length in _MULTIBYTE_PUNCTUATION:
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        word_mask[starts[:, None] + np.arange(length)] = False
    return _hash_runs(data, offsets, word_mask)


def _hash_runs(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordHashes:
    """Hash each run of bytes selected by `word_mask`, eight bytes at a time. Every text must end in eight spaces."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def read_block(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        return uint64_view[starts[indices] + offset] & _LEADING_BYTE_MASKS.take(
            lengths[indices] - offset, mode="clip"
        )

    hashes = mix64(
        lengths.view(np.uint64) * HASH_MULTIPLIER ^ read_block(slice(None), 0)
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[remaining] = mix64(hashes[remaining] ^ read_block(remaining, offset))
        remaining = remaining[lengths[remaining] > offset + 8]
    for index in remaining:
        digest = hashlib.blake2b(
            data[starts[index] : starts[index] + lengths[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest)
    return WordHashes(hashes, np.diff(np.searchsorted(starts, offsets)))


def common_subsequence_length(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for word in text:
        if matches := unmatched & position_masks.get(word, 0):
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(pattern) - unmatched.bit_count()
