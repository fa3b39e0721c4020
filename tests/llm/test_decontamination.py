"""Tests for benchmark decontamination. All benchmark items here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    frame,
    create_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import query_duckdb
from wakeline.llm import queries_sql
from wakeline.llm.decontamination import (
    BenchmarkItem,
    RetrievalSettings,
    PassageWindows,
    _broadcast_indexes,
    drop_contaminated,
    compute_leak_evidence,
    find_leaks,
    flag_contaminated,
    is_leak,
)
from wakeline.llm.latent import PASSAGE_WORDS, Vocabulary, compute_top_singular_vectors
from wakeline.llm.queries import contaminated_documents
from wakeline.llm.tables import BENCHMARK
from wakeline.llm.words import common_subsequence_length, hash_normalized_words


def benchmark(spark, texts: list[str | None]):
    return frame(
        spark,
        BENCHMARK,
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def hidden(text: str, seed: int) -> str:
    return (
        f"{generate_text(seed, seed % 70)} {text} {generate_text(seed + 1, seed % 45)}"
    )


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_common_subsequence_length_matches_reference_recurrence(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lengths[i + 1, j + 1] = max(
            lengths[i, j] + (left[i] == right[j]), lengths[i, j + 1], lengths[i + 1, j]
        )
    assert common_subsequence_length(left, right) == lengths[-1, -1]


def test_randomized_svd_matches_exact_singular_values(spark):
    words = hash_normalized_words(
        pa.array(
            [
                replace_random_words(generate_text(seed % 8, 30), seed, 4)
                for seed in range(300)
            ]
        )
    )
    vocabulary = Vocabulary.of(words)
    rows, _ = vocabulary.passages(words)
    weights = np.float32(np.arange(len(vocabulary)) % 3)
    matrix = np.zeros((len(rows), len(vocabulary)))
    np.put_along_axis(matrix, rows, weights[rows], axis=1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    passages = spark.createDataFrame(
        [(row, 1.0) for row in rows.tolist()], "terms array<int>, length double"
    )
    singular_vectors = compute_top_singular_vectors(passages.repartition(3), weights, 8)
    assert np.linalg.norm(matrix @ singular_vectors, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:8], rel=1e-3
    )


def test_flags_dataset_documents_that_quote_benchmark_items(spark, medium_dir):
    expected = {
        row["doc_id"]: row["item_ids"]
        for row in query_duckdb(medium_dir, queries_sql.CONTAMINATION_MATCHES)
    }
    rows = contaminated_documents(spark, medium_dir).collect()
    assert len(rows) == 1000
    assert (
        {row.doc_id: row.item_ids for row in rows if row.contaminated} == expected != {}
    )


def test_paraphrase_recall_against_brute_force_search(spark):
    items = [generate_text(1000 + i, 15 + i % 60) for i in range(120)]
    texts = [
        hidden(
            replace_random_words(item, seed, len(item.split()) * (seed % 5) // 10), seed
        )
        for seed, item in enumerate(items)
    ]
    texts += [generate_text(2000 + seed, 150) for seed in range(30)]
    settings = RetrievalSettings(rank=64, block_bytes=25_000)
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items), settings)
    actual = set(leaks.select("doc_id", "item_id").collect())

    hashed_items = [
        words.tolist() for words in hash_normalized_words(pa.array(items)).by_text()
    ]
    hashed_items = [
        BenchmarkItem(item_id, words, words[-4:])
        for item_id, words in enumerate(hashed_items)
    ]
    expected = {
        (doc_id, item.item_id)
        for doc_id, words in enumerate(hash_normalized_words(pa.array(texts)).by_text())
        for item in hashed_items
        if is_leak(item, compute_leak_evidence(item, words, 0, len(words)), settings)
    }
    # Every fifth item has 40% of its words replaced, which puts it right at the leak threshold.
    assert {(i, i) for i in range(120) if i % 5 < 4} <= actual
    assert actual <= expected <= {(i, i) for i in range(120)}
    assert len(actual) >= 0.97 * len(expected)


def test_finds_verbatim_items_of_all_lengths_in_large_benchmark(spark):
    rng = random.Random(1)

    def sample_words(count: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))

    items = [sample_words(1 + i % 40) for i in range(4000)]
    texts = [
        f"{sample_words(i % 70)} {item} {sample_words(i % 3 * 40)}"
        for i, item in enumerate(items[:200])
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if f" {item} " in f" {text} "
    }
    leaks = find_leaks(documents(spark, texts), benchmark(spark, items))
    assert (
        set(leaks.where("overlap = 1").select("doc_id", "item_id").collect())
        == expected
    )


def test_latent_search_finds_paraphrases_of_all_lengths_with_few_false_positives(spark):
    rng = np.random.default_rng(0)

    def sample_words(count: int) -> str:
        """Sample words from a Zipf-like distribution to mimic natural language."""
        return " ".join(
            f"w{rank}" for rank in (100_000 ** rng.random(count)).astype(int)
        )

    items = [sample_words(10 + i % 50) for i in range(12_000)]
    clean_texts = [sample_words(320) for _ in range(100)]
    paraphrases = [
        replace_random_words(item, seed, len(item.split()) // 5)
        for seed, item in enumerate(items[:500])
    ]
    texts = [
        f"{sample_words(64 + seed % 32)} {item} {sample_words(64)}"
        for seed, item in enumerate(paraphrases)
    ]
    [broadcast] = _broadcast_indexes(
        documents(spark, texts + clean_texts),
        benchmark(spark, items),
        RetrievalSettings(),
    )
    index = broadcast.value

    def find_candidates(query_texts: list[str]) -> list[tuple[int, int]]:
        words = hash_normalized_words(pa.array(query_texts))
        windows = PassageWindows.of(words, index.vocabulary)
        return [
            (windows.texts[window_idx], index.item_ids[item_idx])
            for window_idx, item_idx, _ in index.latent_candidates(words, windows)
        ]

    is_retrieved = np.isin(
        np.arange(500),
        [doc_id for doc_id, item_id in find_candidates(texts) if doc_id == item_id],
    )
    assert is_retrieved.reshape(10, 10, 5).mean(axis=(0, 2)).min() >= 0.9
    # Despite 12,000 indexed items, clean text yields fewer than one candidate per ten windows.
    assert (
        len(find_candidates(clean_texts)) < 0.1 * len(clean_texts) * 320 / PASSAGE_WORDS
    )


def test_tied_matches_report_last_occurrence(spark):
    item = generate_text(1, 20, "lo")
    leaks = find_leaks(
        documents(
            spark, [f"{item} {generate_text(2, 300)} {item} {generate_text(3, 50)}"]
        ),
        benchmark(spark, [item]),
    )
    assert leaks.select("first_word", "overlap").collect() == [(320, 1.0)]


def test_loose_paraphrase_requires_answer_and_matching_is_order_sensitive(spark):
    question = generate_text(1, 24, "lo")
    answer = "forty two knots"
    halves = question.split()[:12], question.split()[12:]
    swapped = " ".join(halves[1] + halves[0])
    shuffled = " ".join(random.Random(1).sample(question.split(), 24))
    upper_punctuated = "“" + "!! ".join(question.upper().split()) + "”"
    texts = [
        f"{swapped} {answer}",
        f"{swapped} nine knots",
        shuffled,
        f"{generate_text(3, 100_000)} {upper_punctuated}",
        "go to sea",
    ]
    rows = [(7, question, answer), (8, "Go to sea", None), (9, "go by sea", None)]
    items = spark.createDataFrame(rows, "item_id int, text string, answer string")
    leaks = collect_sorted_by_id(find_leaks(documents(spark, texts), items))
    expected = [(0, 7, 0.5, True), (3, 7, 1.0, False), (4, 8, 1.0, True)]
    assert [
        (leak.doc_id, leak.item_id, leak.overlap, leak.answer_found) for leak in leaks
    ] == expected
    assert (leaks[1].first_word, leaks[1].last_word) == (100_000, 100_023)


def test_drops_long_excerpts_across_all_index_blocks(spark):
    items = [generate_text(seed, 64, "lo") for seed in range(6)]
    texts = [
        hidden(" ".join(item.split()[:length]), 30)
        for length in (20, 8)
        for item in items
    ]
    clean_docs = drop_contaminated(
        documents(spark, texts),
        benchmark(spark, items),
        RetrievalSettings(block_bytes=1500),
    )
    assert [row.doc_id for row in collect_sorted_by_id(clean_docs)] == list(
        range(6, 12)
    )


def test_finds_minimum_length_excerpts_at_every_item_offset(spark):
    items, min_run = [
        generate_text(seed, 40 + seed % 60, "lo") for seed in range(200)
    ], RetrievalSettings().least_run
    excerpts = [
        (item_id, words[start : start + min_run])
        for item_id in (0, 24, 59)
        for words in [items[item_id].split()]
        for start in range(len(words) - min_run + 1)
    ]
    texts = [
        hidden(" ".join(words[offset:]), seed)
        for offset in (0, 1)
        for seed, (_, words) in enumerate(excerpts)
    ]
    docs, items = documents(spark, texts), benchmark(spark, items)
    leaks = collect_sorted_by_id(
        find_leaks(docs, items).select("doc_id", "item_id", "longest_run")
    )
    assert leaks == [
        (doc_id, item_id, min_run) for doc_id, (item_id, _) in enumerate(excerpts)
    ]
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(docs, items))
    ] == list(range(len(excerpts), len(texts)))


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, hidden(generate_text(1, 20), 9))
    items = with_conflicting_columns(
        benchmark(spark, [None, "", "?!", generate_text(1, 20), generate_text(1, 20)])
    )
    rows = collect_sorted_by_id(flag_contaminated(docs, items.union(items)))
    assert [(row.contaminated, row.item_ids) for row in rows] == [(False, [])] * 3 + [
        (True, [3, 4])
    ] * 3
    assert (
        collect_sorted_by_id(drop_contaminated(docs, items))
        == collect_sorted_by_id(docs)[:3]
    )
    for items_without_words in (items.limit(0), items.limit(3)):
        assert collect_sorted_by_id(
            drop_contaminated(docs, items_without_words)
        ) == collect_sorted_by_id(docs)
    assert flag_contaminated(docs.limit(0), items).isEmpty()


def test_latent_space_is_fitted_on_every_passage_of_every_document(spark):
    # The two items co-occur only at the very end of a long document with a null id.
    text = " ".join(["filler"] * 10 * PASSAGE_WORDS + ["anchor", "buoy"])
    docs = spark.createDataFrame([(None, text)], "doc_id bigint, text string")
    items = benchmark(spark, ["anchor", "buoy", "cargo", "cargo"])
    (index,) = (
        broadcast.value
        for broadcast in _broadcast_indexes(
            docs, items, RetrievalSettings(rank=1, corpus_weight=100)
        )
    )
    anchor, buoy = index.space.directions[
        index.vocabulary.terms(hash_normalized_words(pa.array(["anchor buoy"])))
    ]
    assert anchor @ buoy == pytest.approx(1)
