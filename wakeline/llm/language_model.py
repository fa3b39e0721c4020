"""Text scoring in bits per byte under a language model trained on the corpus.

The model is a mixture of bit predictors (`context_mixing`) whose tables hold context counts from all training texts.
A unigram model with add-one smoothing is the baseline. Its exact word counts stay in a DataFrame of any size: the
most frequent words are broadcast, and the rest are looked up with a join. Words are represented as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    ifnull,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from wakeline.arguments import require_positive_int
from wakeline.functions.arrow import to_lists
from wakeline.llm.batches import sum_over_batches, chunk_by_text_size
from wakeline.llm.context_mixing import (
    CELLS_PER_SLOT,
    MAX_SLOTS,
    Mixer,
    MixingSettings,
    ScratchBuffer,
    count_nibbles,
    log_odds,
)
from wakeline.llm.words import hash_whitespace_tokens
from wakeline.operators.skew import skew_join
from wakeline.session import materialize_table, share

WORDS_PER_BATCH = 2**22
# Flush threshold that keeps a task's 32-bit counters from overflowing.
BYTES_PER_COUNT_BATCH = 2**31
SLOTS_PER_SHARD = 2**12
# Like vocabulary size, the number of distinct contexts grows roughly with the square root of the word count.
SLOTS_PER_SQRT_WORDS = 40
# L2 penalty that shrinks the mixer's initial weights toward uniform where training data is sparse.
WEIGHT_PENALTY = 50.0

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_bytes bigint, bits double, n_words bigint, known bigint, log_counts double, rare array<bigint>"


@dataclass(frozen=True)
class TrainingSettings:
    """Training parameters and per-task memory limits for the model.

    A predictor's table grows with the corpus up to `most_slots`, at 80 bytes per slot in each task. Contexts that
    hash to the same slot share its counts; none are dropped. The mixer's initial weights are tuned on all texts,
    untruncated, with one step for each of the `tuning_passes`. Words with a relative frequency above
    `1 / common_words` are broadcast, so a task never holds more than `common_words` of them.
    """

    mixing: MixingSettings = MixingSettings()
    most_slots: int = 2**20
    tuning_passes: int = 1
    common_words: int = 2**22

    def __post_init__(self) -> None:
        require_positive_int("tuning_passes", self.tuning_passes)
        require_positive_int("common_words", self.common_words)
        if not 0 < self.most_slots <= MAX_SLOTS:
            raise ValueError(
                f"most_slots must lie between 1 and {MAX_SLOTS}, not {self.most_slots}"
            )

    def table_slots(self, num_tokens: int) -> list[int]:
        """Return each predictor's slot count, rounded up to whole shards. Low orders have few contexts in any corpus."""
        target_slots = min(
            SLOTS_PER_SQRT_WORDS * math.sqrt(num_tokens + 1), self.most_slots
        )
        required_slots = [
            *(
                min(target_slots, CELLS_PER_SLOT * 90**order)
                for order in self.mixing.orders
            ),
            target_slots,
        ]
        return [
            SLOTS_PER_SHARD * math.ceil(slots / SLOTS_PER_SHARD)
            for slots in required_slots
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted `mixer` and the training vocabulary (`word`, `count`). End-of-text also counts as a token."""

    settings: TrainingSettings
    mixer: Mixer
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Fit a language model on every `text`, untruncated. Nulls are treated as empty, and rows are not deduplicated.

    Empty input yields an untrained model, under which each byte costs about eight bits.
    """
    docs = docs.select("text")
    vocabulary = materialize_table(_count_words(docs))
    num_texts = docs.count()
    vocab_size, num_words = vocabulary.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    # Split by hash so that duplicate texts land in the same fold.
    folds = [
        docs.where(pmod(xxhash64(ifnull("text", lit(""))), 2) == fold)
        for fold in (0, 1)
    ]

    tables, *fold_tables = _collect_log_odds(
        folds, settings.mixing, settings.table_slots(num_words + num_texts)
    )
    # Tune out of fold: on texts its tables were built from, the mixer would overfit to the longest context.
    mixer = Mixer(
        settings.mixing,
        tables,
        _fit_initial_weights(folds, fold_tables[::-1], settings),
    )
    return LanguageModel(
        settings,
        mixer,
        vocabulary,
        num_texts,
        num_words + num_texts,
        vocab_size + bool(num_texts),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, cost in `bits` including end-of-text, `bits_per_byte` and `score`.

    `score` is the text's log10 probability under the mixer, and end-of-text counts as a byte in `bits_per_byte`. Also
    returns `n_tokens`, of which `n_known` were seen in training, and their add-one log10 probability `base_score`.

    ASCII letters are lowercased. Null texts are scored as empty (end-of-text only), and long texts are not truncated.
    Identical texts get identical results, including in duplicate rows and rows with a null id. Other columns are
    ignored, and empty input yields empty output. The text column is never shuffled.
    """
    is_common = col("count") > model.tokens / model.settings.common_words
    common_vocab = model.vocabulary.where(is_common).toArrow().sort_by("word")
    # Append a zero-count sentinel for hashes that sort after the last common word.
    words = np.append(common_vocab["word"], np.iinfo(np.int64).max)
    counts = np.append(common_vocab["count"], 0)
    model_bc = share(docs.sparkSession, (model.mixer, words, np.log10(counts + 1)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            yield _score_chunk(chunk, *model_bc.value)

    partial_scores = docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize_table(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", explode("rare").alias("word"))
    rare_stats = skew_join(
        rare_words, model.vocabulary.where(~is_common), ["word"], "inner"
    ).groupBy("row")
    rare_stats = rare_stats.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
    )

    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts") + zeroifnull("rare_log_counts") + math.log10(model.texts + 1)
    )
    return partial_scores.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_bytes",
        "bits",
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
        (col("bits") * -math.log10(2)).alias("score"),
        n_tokens.alias("n_tokens"),
        (col("known") + zeroifnull("rare_known") + min(model.texts, 1)).alias(
            "n_known"
        ),
        (
            log_counts - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    mixer: Mixer,
    common_hashes: np.ndarray,
    log_counts: np.ndarray,
) -> pa.RecordBatch:
    """Return each text's cost in bits, its partial sums over common words, and its remaining rare words."""
    words = hash_whitespace_tokens(chunk["text"])
    hashes = words.hashes.view(np.int64)
    row_indices = np.repeat(np.arange(len(chunk)), words.counts)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    vocab_indices = np.searchsorted(common_hashes, unique_hashes)[inverse]
    is_known = common_hashes[vocab_indices] == hashes
    known_counts = np.bincount(row_indices[is_known], minlength=len(chunk))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).fill_null(0).cast(pa.int64()),
            "bits": mixer.run(chunk["text"]).bits,
            "n_words": words.counts,
            "known": known_counts,
            "log_counts": np.bincount(
                row_indices, log_counts[vocab_indices] * is_known, len(chunk)
            ).astype(float),
            "rare": to_lists(hashes[~is_known], words.counts - known_counts),
        }
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for chunk in chunk_by_text_size(batches):
            buffer.append(hash_whitespace_tokens(chunk["text"]).hashes)
            buffer_size += len(buffer[-1]) + len(chunk)
            if buffer_size >= WORDS_PER_BATCH:
                yield aggregate_counts(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield aggregate_counts(buffer)

    return (
        texts.mapInArrow(count_partition, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_contexts(
    texts: DataFrame, settings: MixingSettings, slots: list[int]
) -> DataFrame:
    """Return per-task `counts` for each shard (`stretch`) of the predictor tables, compressed because they are sparse."""
    table_ends = CELLS_PER_SLOT * np.cumsum(slots)
    scratch_bc = share(texts.sparkSession, ScratchBuffer())

    def compress_shards(cells: np.ndarray) -> pa.RecordBatch:
        counts = [
            pa.compress(shard, "zstd", asbytes=True)
            for shard in cells.reshape(-1, SLOTS_PER_SHARD * CELLS_PER_SLOT)
        ]
        return pa.record_batch({"stretch": np.arange(len(counts)), "counts": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = scratch_bc.value.take((table_ends[-1],))
        cells[:], pending_bytes = 0, 0
        for chunk in chunk_by_text_size(batches):
            count_nibbles(chunk["text"], settings, np.split(cells, table_ends[:-1]))
            pending_bytes += chunk.nbytes
            if pending_bytes >= BYTES_PER_COUNT_BATCH:
                yield compress_shards(cells)
                cells[:], pending_bytes = 0, 0
        if pending_bytes:
            yield compress_shards(cells)

    return texts.mapInArrow(count_partition, "stretch bigint, counts binary")


def _collect_log_odds(
    folds: list[DataFrame], settings: MixingSettings, slots: list[int]
) -> list[list[np.ndarray]]:
    """Collect the predictors' log-odds tables for the full corpus and for each of the two folds."""
    shard_size = SLOTS_PER_SHARD * CELLS_PER_SLOT
    table_ends = CELLS_PER_SLOT * np.cumsum(slots)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, shard_size), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["half"]] += np.frombuffer(
                    pa.decompress(row["counts"], 4 * shard_size, "zstd"), np.uint32
                )
        odds = log_odds(np.stack([totals.sum(axis=0), *totals]))
        yield pa.record_batch(
            {
                "stretch": [row["stretch"]],
                "odds": [pa.compress(odds, "zstd", asbytes=True)],
            }
        )

    first_counts, second_counts = (
        _count_contexts(fold, settings, slots) for fold in folds
    )
    counts = first_counts.withColumn("half", lit(0)).union(
        second_counts.withColumn("half", lit(1))
    )
    tables = np.zeros((3, table_ends[-1] // shard_size, shard_size), np.int8)
    for shard_id, odds in (
        counts.groupBy("stretch")
        .applyInArrow(aggregate_shard, "stretch bigint, odds binary")
        .collect()
    ):
        tables[:, shard_id] = np.frombuffer(
            pa.decompress(odds, 3 * shard_size, "zstd"), np.int8
        ).reshape(3, shard_size)
    return [np.split(cells.ravel(), table_ends[:-1]) for cells in tables]


def _fit_initial_weights(
    folds: list[DataFrame],
    fold_tables: list[list[np.ndarray]],
    settings: TrainingSettings,
) -> np.ndarray:
    """Fit initial weights by Newton steps on the per-bit log loss, predicting each fold from its `fold_tables` entry."""
    weights = uniform_weights = settings.mixing.even_weights()
    for _ in range(settings.tuning_passes):
        derivatives = sum(
            _derivatives(fold, Mixer(settings.mixing, tables, weights))
            for fold, tables in zip(folds, fold_tables)
        )
        descent = (
            derivatives[..., :1]
            - WEIGHT_PENALTY * np.moveaxis(weights - uniform_weights, 0, -1)[..., None]
        )
        step = np.linalg.solve(
            derivatives[..., 1:] + WEIGHT_PENALTY * np.eye(len(uniform_weights)),
            descent,
        )
        weights = weights + np.moveaxis(step[..., 0], -1, 0).astype(np.float32)
    return weights


def _derivatives(texts: DataFrame, mixer: Mixer) -> np.ndarray:
    mixer_bc, (num_predictors, *weight_set_dims) = (
        share(texts.sparkSession, mixer),
        mixer.weights.shape,
    )

    def compute_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            mixer_bc.value.derivatives(chunk["text"])
            for chunk in chunk_by_text_size([batch])
        )

    totals = sum_over_batches(
        texts,
        compute_batch_derivatives,
        (*weight_set_dims, num_predictors, 1 + num_predictors),
    )
    mixer_bc.destroy()
    return totals
