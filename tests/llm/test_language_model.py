import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, query_duckdb
from wakeline.llm import context_mixing
from wakeline.llm.context_mixing import (
    CELLS_PER_SLOT,
    Mixer,
    MixingSettings,
    count_nibbles,
    log_odds,
)
from wakeline.llm.language_model import (
    TrainingSettings,
    fit_language_model,
    score_texts,
)
from wakeline.llm.queries import document_likelihoods
from wakeline.llm.queries_sql import WORD_LIKELIHOODS

TEXTS = [generate_text(seed, 300) for seed in range(200)]
# Keep the common-word vocabulary small so that most words are looked up through the join.
SETTINGS = TrainingSettings(common_words=100)


def get_bit_contexts(text: str, orders: tuple[int, ...]):
    """Yield (bit, gate, contexts) for each bit of the text, using raw rather than hashed contexts."""
    data = b" " * 8 + text.encode().lower() + b"\xff"
    for offset in range(8, len(data)):
        word = data[offset - 8 : offset].rpartition(b" ")[2]
        contexts, bits = [
            *(data[offset - order : offset] for order in orders),
            word,
        ], f"{data[offset]:08b}"
        for bit_idx, bit in enumerate(bits):
            yield int(bit), ((len(word) + 1) // 2, bit_idx), [
                (*context, bits[:bit_idx]) for context in enumerate(contexts)
            ]


def reference_bit_cost(
    text: str,
    training_texts: list[str],
    settings: MixingSettings,
    initial_weights: np.ndarray,
) -> float:
    counts = Counter(
        (context, bit)
        for doc in training_texts
        for bit, _, contexts in get_bit_contexts(doc, settings.orders)
        for context in contexts
    )

    def compute_logit(context: tuple) -> float:
        zeros, ones = (
            counts[context, bit] + context_mixing.PRIOR_COUNT for bit in (0, 1)
        )
        return np.clip(round(16 * math.log(ones / zeros)), -127, 127) / 16

    def clip_logit(logit: float) -> float:
        return np.clip(logit, -context_mixing.MAX_LOG_ODDS, context_mixing.MAX_LOG_ODDS)

    gate_counts = Counter()
    weights = {}
    corrections = {}
    total_bits = 0.0
    for bit, gate, contexts in get_bit_contexts(text, settings.orders):
        if gate_counts[gate] % settings.lane_bytes == 0:
            weights[gate], corrections[gate] = initial_weights[:, *gate].astype(
                float
            ), defaultdict(float)
        gate_counts[gate] += 1
        logits = np.array([compute_logit(context) for context in contexts])
        mixed_logit = clip_logit(weights[gate] @ logits)
        weights[gate] += (
            settings.mixer_rate * (bit - 1 / (1 + math.exp(-mixed_logit))) * logits
        )
        calibrated_prob = 1 / (
            1 + math.exp(-clip_logit(mixed_logit + corrections[gate][mixed_logit // 2]))
        )
        corrections[gate][mixed_logit // 2] += settings.map_rate * (
            bit - calibrated_prob
        )
        total_bits -= math.log2(calibrated_prob if bit else 1 - calibrated_prob)
    return total_bits


def build_local_log_odds_tables(
    texts: list[str], settings: MixingSettings, slots: list[int]
) -> list[np.ndarray]:
    tables = [np.zeros(CELLS_PER_SLOT * size, np.uint32) for size in slots]
    count_nibbles(pa.array(texts), settings, tables)
    return [log_odds(table) for table in tables]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TEXTS).repartition(5), SETTINGS)


def test_vectorized_mixer_matches_sequential_reference():
    settings = MixingSettings(mixer_rate=0.02, map_rate=0.1, lane_bytes=40)
    training_texts = [generate_text(1, 25, "lo"), "Lo le"]
    initial_weights = (
        np.random.default_rng(0)
        .uniform(0.1, 0.5, settings.even_weights().shape)
        .astype(np.float32)
    )
    mixer = Mixer(
        settings,
        build_local_log_odds_tables(training_texts, settings, [2**18] * 4),
        initial_weights,
    )
    texts = [generate_text(1, 25, "lo").upper() * 4, "", "x", "lo le " * 100]
    expected = [
        reference_bit_cost(text, training_texts, settings, initial_weights)
        for text in texts
    ]
    assert mixer.run(pa.array(texts)).bits == pytest.approx(expected, rel=2e-3)


def test_tables_include_all_training_texts_and_scale_with_corpus_size(model):
    expected = build_local_log_odds_tables(
        TEXTS, SETTINGS.mixing, SETTINGS.table_slots(model.tokens)
    )
    assert all(map(np.array_equal, model.mixer.tables, expected))
    sizes = [max(SETTINGS.table_slots(10**power)) for power in (5, 6, 7, 8, 13)]
    assert sizes == sorted(set(sizes)) and sizes[-1] == SETTINGS.most_slots


def test_unseen_text_has_lower_bits_per_byte_than_other_languages_and_noise(
    spark, model
):
    noise = random.Random(0).randbytes(500).hex()
    scores = collect_sorted_by_id(
        score_texts(
            documents(
                spark, [generate_text(999, 300), generate_text(999, 300, "lo"), noise]
            ),
            model,
        )
    )
    assert (
        scores[0].bits_per_byte < 2 and min(row.bits_per_byte for row in scores[1:]) > 4
    )
    assert scores[0].score == pytest.approx(-scores[0].bits * math.log10(2))


def test_weight_tuning_and_online_adaptation_each_reduce_bit_cost(model):
    def compute_bit_cost(settings: MixingSettings, weights: np.ndarray) -> float:
        unseen_texts = pa.array(
            [generate_text(seed, 300) for seed in range(1000, 1020)]
        )
        return Mixer(settings, model.mixer.tables, weights).run(unseen_texts).bits.sum()

    uniform_weights = MixingSettings().even_weights()
    assert (
        compute_bit_cost(MixingSettings(), model.mixer.weights)
        < compute_bit_cost(MixingSettings(), uniform_weights)
        < compute_bit_cost(MixingSettings(mixer_rate=0, map_rate=0), uniform_weights)
    )


def test_word_scores_are_exact_for_common_rare_and_unknown_words(
    spark, model, either_path
):
    texts = [generate_text(seed, 80) + " UNHEARD" * 40 for seed in range(500, 510)] + [
        generate_text(7, 200_000)
    ]
    counts = Counter(word for text in TEXTS for word in [*text.split(), None])
    scores = collect_sorted_by_id(score_texts(documents(spark, texts), model))
    for text, row in zip(texts, scores, strict=True):
        token_freqs = [counts[word] for word in [*text.lower().split(), None]]
        expected = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_freqs
        )
        assert (row.n_bytes, row.n_tokens, row.n_known) == (
            len(text),
            len(token_freqs),
            sum(map(bool, token_freqs)),
        )
        assert row.base_score == pytest.approx(expected)
    assert 1 < scores[-1].bits_per_byte < 2


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, "Some words, some WORDS")
    null, empty, blank, *duplicates = collect_sorted_by_id(
        score_texts(docs, fit_language_model(docs))
    )
    assert null[1:] == empty[1:] and (empty.n_bytes, empty.n_tokens, empty.n_known) == (
        0,
        1,
        1,
    )
    assert (
        blank.base_score == empty.base_score == pytest.approx(math.log10(7 / 23))
        and blank.bits != empty.bits
    )
    assert [row.doc_id for row in duplicates] == [4, 4, None] and len(
        {row[1:] for row in duplicates}
    ) == 1


def test_handles_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), empty_model).collect() == []
    [row] = score_texts(documents(spark, ["anything"]), empty_model).collect()
    assert (row.n_known, row.base_score) == (
        0,
        0,
    ) and row.bits_per_byte == pytest.approx(8, abs=0.1)


def test_job_matches_reference_sql_and_generalizes_to_held_out_texts(spark, medium_dir):
    scores = document_likelihoods(spark, medium_dir)
    assert_same_rows(
        scores.drop("score", "bits_per_byte"),
        query_duckdb(medium_dir, WORD_LIKELIHOODS),
    )
    assert (
        np.median([row.bits_per_byte for row in scores.where("held_out").collect()])
        < 2.8
    )


def test_initial_weights_are_tuned_on_all_texts_without_truncation(spark):
    def fit_weights(suffix: str, num_partitions: int) -> np.ndarray:
        texts = [
            *(generate_text(seed, 3000) for seed in range(5)),
            f"{generate_text(5, 3000)} {suffix}",
        ]
        return fit_language_model(
            documents(spark, texts).repartition(num_partitions)
        ).mixer.weights

    tuned_weights = fit_weights("", 1)
    assert np.abs(tuned_weights - MixingSettings().even_weights()).max() > 0.05
    assert fit_weights("", 3) == pytest.approx(tuned_weights, abs=1e-4)
    assert fit_weights(generate_text(6, 500, "lo"), 1) != pytest.approx(
        tuned_weights, abs=1e-3
    )


def test_derivatives_accumulate_over_all_bits():
    settings = MixingSettings()
    text = generate_text(1, 3000)
    # Use constant tables so that every predictor outputs log-odds of 1 for every bit.
    mixer = Mixer(
        settings,
        [np.full(CELLS_PER_SLOT * 2**6, 16, np.int8)] * 4,
        settings.even_weights(),
    )
    expected = np.zeros((context_mixing.NUM_GATES, 8, 4, 5))
    for bit, gate, _ in get_bit_contexts(text, settings.orders):
        error = bit - 1 / (1 + math.exp(-1))
        expected[gate] += [error, *[abs(error) / 2] * 4]
    assert mixer.derivatives(pa.array([text])) == pytest.approx(
        expected, rel=1e-4, abs=1e-2
    )
