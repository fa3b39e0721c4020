"""Bit-level text prediction using logistic context mixing, following Mahoney (2005).

* A *predictor* hashes a context (the last few bytes or the current word prefix) to a slot in its table. The slot
  counts the nibbles seen after that context, which gives the odds for each of their four bits.
* A *mixer* computes a weighted sum of the predictors' log-odds and takes a gradient step after every bit. A gate
  selects the weight set from the bit's position in its byte and the byte's position in its word.
* An *adaptive map* refines the result with a learned correction for each band of the mixer's log-odds.

Gates learn independently, so the bytes of one text under one gate form a *lane*, and all lanes in a batch of texts
are processed in lockstep. Each text is terminated by a byte that never occurs in UTF-8.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.arguments import require_positive_int
from wakeline.llm.batches import positions_within_segments, find_run_starts
from wakeline.llm.words import HASH_MULTIPLIER, text_bytes

END_OF_TEXT = 0xFF
HISTORY_BYTES = 8
# A slot has one cell per nibble value. A context uses one slot, plus one for each value of the high nibble.
CELLS_PER_SLOT = 16
# A slot index and a byte are packed into a 32-bit sort key.
MAX_SLOTS = 2**24
NUM_GATES = HISTORY_BYTES // 2 + 1
# Smoothing pseudocount added to each outcome of a bit.
PRIOR_COUNT = 0.25
# Quantization step for log-odds, which the tables store as signed bytes.
LOG_ODDS_STEP = np.float32(1 / 16)
MAX_LOG_ODDS = 11.99
NUM_BANDS = 12

_SYMBOLS_PER_BATCH = 2**15
_BITS_PER_BATCH = 2**14
# For each byte, the offsets of its two nibbles' cells from the context's first cell, packed into one int64.
_CELL_PAIRS = (
    np.array([(byte >> 4, CELLS_PER_SLOT + byte) for byte in range(256)], np.int32)
    .view(np.int64)
    .ravel()
)


@dataclass(frozen=True)
class MixingSettings:
    """Model settings, with one predictor per context length in `orders` (in bytes) and one for the current word.

    `mixer_rate` and `map_rate` are the learning rates of the weights and corrections. Both weights and corrections
    reset after `lane_bytes` bytes under one gate, so long texts can also be scored in parallel. Contexts do not reset.
    """

    orders: tuple[int, ...] = (2, 4, 6)
    mixer_rate: float = 0.005
    map_rate: float = 0.02
    lane_bytes: int = 512

    def __post_init__(self) -> None:
        require_positive_int("lane_bytes", self.lane_bytes)
        if not all(1 <= order <= HISTORY_BYTES for order in self.orders):
            raise ValueError(
                f"Orders must lie between 1 and {HISTORY_BYTES}, not {self.orders}"
            )

    def even_weights(self) -> np.ndarray:
        """Return uniform weights, indexed by predictor, gate and bit."""
        return np.full(
            (len(self.orders) + 1, NUM_GATES, 8), 1 / (len(self.orders) + 1), np.float32
        )


class Symbols(NamedTuple):
    """Bytes to predict, each with the previous eight (latest in the high byte) and how many of them are in its word."""

    byte: np.ndarray
    history: np.ndarray
    word_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> tuple[Self, np.ndarray]:
        """Return the symbols of the ASCII-lowercased texts and the count per text. History is left-padded with spaces."""
        padded, offsets = text_bytes(pc.ascii_lower(texts), " " * HISTORY_BYTES)
        padded = np.concatenate([padded[-HISTORY_BYTES:], padded])
        counts = np.diff(offsets) - (HISTORY_BYTES - 1)
        positions = np.arange(len(padded), dtype=np.int32)
        bytes_since_space = positions - np.maximum.accumulate(
            positions * (padded <= ord(" "))
        )
        is_symbol = np.ones(len(padded) - HISTORY_BYTES, bool)
        is_symbol[offsets[1:, None] - np.arange(1, HISTORY_BYTES)] = False
        byte = padded[HISTORY_BYTES:][is_symbol]
        byte[np.cumsum(counts) - 1] = END_OF_TEXT
        history = np.ndarray(len(is_symbol), "<u8", padded, strides=(1,))[is_symbol]
        word_bytes = np.minimum(
            bytes_since_space[HISTORY_BYTES - 1 : -1], HISTORY_BYTES
        ).astype(np.uint8)[is_symbol]
        return cls(byte, history, word_bytes), counts

    def slots(
        self, order: int | None, num_slots: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the first slot of each byte's context, in chunks. If `order` is None, the context is the current word."""
        for start in range(0, len(self.byte), _SYMBOLS_PER_BATCH):
            chunk = slice(start, start + _SYMBOLS_PER_BATCH)
            hashed = self.history[chunk] >> (64 - 8 * (order or self.word_bytes[chunk]))
            hashed *= HASH_MULTIPLIER
            hashed >>= 32
            hashed *= num_slots - CELLS_PER_SLOT
            hashed >>= 32
            yield chunk, hashed.view(np.int64)


def _cells(slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the cell indices for both nibbles of each byte. They are close in memory, so one pass accesses both."""
    pairs = slots * np.int64(CELLS_PER_SLOT << 32 | CELLS_PER_SLOT)
    pairs += offsets
    return pairs.view(np.int32).reshape(-1, 2)


def count_nibbles(
    texts: pa.Array, settings: MixingSettings, tables: Sequence[np.ndarray]
) -> None:
    """Add the texts' nibble counts to each predictor's flat table. Sorting first is cheaper than random access."""
    symbols, _ = Symbols.of(texts)
    keys = np.empty(len(symbols.byte), np.uint32)
    for order, table in zip((*settings.orders, None), tables):
        for chunk, slots in symbols.slots(order, len(table) // CELLS_PER_SLOT):
            keys[chunk] = slots << 8
        keys |= symbols.byte
        keys.sort()
        starts = find_run_starts(keys)
        distinct_keys = keys[starts]
        counts = np.diff(starts, append=len(keys)).astype(table.dtype)
        cells = _cells(distinct_keys >> 8, _CELL_PAIRS.take(distinct_keys & 0xFF))
        np.add.at(table, cells.ravel(), np.repeat(counts, 2))


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert whole slots of counts to the log-odds that a bit is set, stored at binary index 1b for bit prefix b."""
    counts = counts.reshape(-1, CELLS_PER_SLOT).astype(np.float32)
    logits = np.zeros(counts.shape, np.int8)
    while width := counts.shape[1] // 2:
        zeros, ones = counts[:, ::2], counts[:, 1::2]
        scaled_logits = (
            np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT)) / LOG_ODDS_STEP
        )
        logits[:, width : 2 * width], counts = (
            np.rint(scaled_logits).clip(-127, 127),
            zeros + ones,
        )
    return logits.ravel()


class ScratchBuffer:
    """Reusable worker buffer for one large array at a time, since allocating pages costs more than filling them."""

    def __init__(self):
        self._memory = np.empty(0, np.uint32)

    def take(self, shape: tuple[int, ...]) -> np.ndarray:
        if len(self._memory) < (size := math.prod(shape)):
            self._memory = np.empty(size + size // 16, np.uint32)
        return self._memory[:size].reshape(shape)


class MixingResult(NamedTuple):
    """The code length of each text, in bits."""

    bits: np.ndarray


@dataclass
class Mixer:
    """A context mixing model, with one `log_odds` table per predictor and the initial weights for every lane."""

    settings: MixingSettings
    tables: list[np.ndarray]
    weights: np.ndarray

    def __getstate__(self) -> dict:
        """Omit cached state when pickling. `_paths` is four times the size of the tables, so it is rebuilt instead."""
        return {name: getattr(self, name) for name in ("settings", "tables", "weights")}

    @cached_property
    def _paths(self) -> list[np.ndarray]:
        """The log-odds of a nibble's four bits for each predictor and cell, packed into one value for a single lookup."""
        nodes = (CELLS_PER_SLOT + np.arange(CELLS_PER_SLOT)[:, None]) >> np.arange(
            4, 0, -1
        )
        return [
            table.reshape(-1, CELLS_PER_SLOT)
            .take(nodes, axis=1)
            .view(np.uint32)
            .ravel()
            for table in self.tables
        ]

    @cached_property
    def _scratch(self) -> ScratchBuffer:
        return ScratchBuffer()

    def run(self, texts: pa.Array) -> MixingResult:
        """Score each text independently, applying an online update after every predicted bit."""
        symbols, counts = Symbols.of(texts)
        lanes = _Lanes.of(
            (symbols.word_bytes + 1) // 2, counts, self.settings.lane_bytes
        )
        symbols = Symbols(*(values.take(lanes.places) for values in symbols))
        inputs = self._inputs(symbols)
        signs = 2 * np.unpackbits(symbols.byte).view(np.int8) - 1

        # Log-odds are halved here, so that sign - tanh(log_odds / 2) gives 2 * (bit - probability).
        scale = LOG_ODDS_STEP / 2
        limit = np.float32(MAX_LOG_ODDS / 2)
        mixer_rate = self.settings.mixer_rate * scale**2
        map_rate = self.settings.map_rate / 4
        weights = self.weights[:, lanes.gates].reshape(len(inputs), -1) * scale
        corrections = np.zeros(weights.shape[1] * NUM_BANDS, np.float32)
        bits_saved = np.zeros(weights.shape[1], np.float32)
        band_offsets = np.arange(0, len(corrections), NUM_BANDS)
        start = 0
        for width in (8 * lanes.active).tolist():
            logits = inputs[:, start : start + width].astype(np.float32)
            active_weights = weights[:, :width]
            sign = signs[start : start + width].astype(np.float32)
            start = start + width
            mixed = np.einsum("ij,ij->j", active_weights, logits)
            mixed.clip(-limit, limit, out=mixed)
            logits *= (sign - np.tanh(mixed)) * mixer_rate
            active_weights += logits

            bands = band_offsets[:width] + (mixed + NUM_BANDS // 2).astype(np.int32)
            correction = corrections.take(bands, mode="wrap")
            mixed += correction
            error = sign - np.tanh(mixed.clip(-limit, limit, out=mixed), out=mixed)
            correction += map_rate * error
            corrections[bands] = correction
            bits_saved[:width] += np.log2(2 - np.abs(error, out=error), out=error)

        lane_bits = 8 * lanes.lengths - bits_saved.reshape(-1, 8).sum(
            axis=1, dtype=float
        )
        return MixingResult(np.bincount(lanes.texts, lane_bits, len(counts)))

    def derivatives(self, texts: pa.Array) -> np.ndarray:
        """Return the loss's negative gradient and Hessian row for each initial weight, by gate, bit and predictor.

        A bit's curvature is approximated as half its absolute error. This is unbiased for a calibrated mixer and,
        unlike the true curvature, does not vanish on confidently wrong predictions, where a step would overshoot.
        """
        symbols, _ = Symbols.of(texts)
        gates = (symbols.word_bytes + 1) // 2
        num_predictors = len(self.tables)
        gate_order = np.argsort(gates, kind="stable")
        gate_ends = (8 * np.cumsum(np.bincount(gates))).tolist()
        symbols = Symbols(*(values.take(gate_order) for values in symbols))
        inputs = self._inputs(symbols)
        signs = 2 * np.unpackbits(symbols.byte).view(np.int8) - 1
        sums = np.zeros((NUM_GATES, 8, num_predictors, 1 + num_predictors))
        for gate, (start, end) in enumerate(zip([0, *gate_ends], gate_ends)):
            weights = np.ascontiguousarray(self.weights[:, gate].T[:, None]) * (
                LOG_ODDS_STEP / 2
            )
            for chunk_start in range(start, end, _BITS_PER_BATCH):
                chunk = slice(chunk_start, min(chunk_start + _BITS_PER_BATCH, end))
                logits = (
                    inputs[:, chunk]
                    .reshape(num_predictors, -1, 8)
                    .transpose(2, 0, 1)
                    .astype(np.float32, order="C")
                )
                terms = np.empty((8, 1 + num_predictors, logits.shape[2]), np.float32)
                np.subtract(
                    signs[chunk].reshape(-1, 1, 8).T,
                    np.tanh(weights @ logits),
                    out=terms[:, :1],
                )
                np.multiply(logits, np.abs(terms[:, :1]), out=terms[:, 1:])
                sums[gate] += logits @ terms.mT
        return sums * (LOG_ODDS_STEP / 2) ** np.array([1, *[2] * num_predictors])

    def _inputs(self, symbols: Symbols) -> np.ndarray:
        """Return one row per predictor, holding its log-odds for each bit of each symbol."""
        inputs = self._scratch.take((len(self.tables), len(symbols.byte), 2))
        offsets = _CELL_PAIRS.take(symbols.byte)
        for order, paths, row in zip(
            (*self.settings.orders, None), self._paths, inputs
        ):
            for chunk, slots in symbols.slots(order, len(paths) // CELLS_PER_SLOT):
                paths.take(_cells(slots, offsets[chunk]), out=row[chunk], mode="wrap")
        return inputs.view(np.int8).reshape(len(inputs), -1)


class _Lanes(NamedTuple):
    """Each lane's text index, gate and length, sorted longest first so a step uses the first `active[step]` lanes.

    `places` holds the symbol indices, ordered by step and then by lane.
    """

    texts: np.ndarray
    gates: np.ndarray
    lengths: np.ndarray
    active: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, gates: np.ndarray, symbol_counts: np.ndarray, lane_bytes: int) -> Self:
        gate_order = np.argsort(gates, kind="stable")
        text_gate_keys = (
            np.repeat(
                np.arange(len(symbol_counts), dtype=np.int32) * NUM_GATES, symbol_counts
            )
            + gates
        ).take(gate_order)
        run_starts = find_run_starts(text_gate_keys)
        lanes_per_run = -(
            -np.diff(run_starts, append=len(text_gate_keys)) // lane_bytes
        )
        starts = np.repeat(
            run_starts, lanes_per_run
        ) + lane_bytes * positions_within_segments(lanes_per_run)
        lengths = np.diff(starts, append=len(text_gate_keys))
        longest_first = np.argsort(-lengths)
        starts, lengths = starts[longest_first], lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
        symbol_indices = np.concatenate(
            [
                gate_order.take(starts[:num_lanes] + step)
                for step, num_lanes in enumerate(active_counts.tolist())
            ]
        )
        return cls(
            *np.divmod(text_gate_keys[starts], NUM_GATES),
            lengths,
            active_counts,
            symbol_indices,
        )
