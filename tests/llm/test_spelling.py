import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, create_edge_case_documents
from tests.support import assert_same_rows, read_rows
from wakeline.llm import pivotal_grams
from wakeline.llm.pivotal_grams import (
    NUM_GRAM_IDS,
    CodePoints,
    choose_pivots,
    find_single_edit_pairs,
)
from wakeline.llm.queries import spelling_variants
from wakeline.llm.spelling import GroupingSettings, group_variants, extract_words
from wakeline.llm.tables import DOCUMENTS


def is_one_edit_apart(left: str, right: str) -> bool:
    if abs(len(left) - len(right)) > 1 or left[0] != right[0] and left[-1] != right[-1]:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def reference_spelling_variants(
    counts: dict[str, int], ratio: float = 10
) -> list[dict]:
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if is_one_edit_apart(left, right):
            neighbours[left].append(right)
            neighbours[right].append(left)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    columns = ("word", "form", "root", "n", "n_near", "form_n")
    return [
        dict(
            zip(
                columns,
                (
                    word,
                    corrections.get(word),
                    find_root(word),
                    n,
                    len(neighbours[word]),
                    counts.get(corrections.get(word)),
                ),
            )
        )
        for word, n in counts.items()
    ]


def test_finds_every_single_edit_pair_exactly_once(spark, either_path):
    # A small alphabet produces repeated n-grams, ties between prefixes and large buckets.
    rng = random.Random(3)
    words = {
        "".join(letters)
        for length in range(4, 9)
        for letters in product("ab", repeat=length)
    }
    words |= {
        "".join(rng.choices("aaabcé字😀", k=rng.randint(4, 7))) for _ in range(1200)
    }
    words |= {
        "z" * length + suffix for length in range(4, 20) for suffix in ("", "y", "yzz")
    }
    pairs = find_single_edit_pairs(
        spark.createDataFrame([(word, 1) for word in words], "word string, n bigint")
    ).collect()
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert (
        len(expected) > 5000
        and sorted(tuple(sorted((row.word, row.near))) for row in pairs) == expected
    )


def test_pivots_are_lowest_cost_disjoint_ngrams():
    rng = np.random.default_rng(0)
    positions = np.sort([rng.choice(6, 3, replace=False) for _ in range(200)])
    costs = rng.random((200, 3))
    for row_positions, row_costs, pivots in zip(
        positions, costs, choose_pivots(positions, costs)
    ):
        cost_by_position = dict(zip(row_positions, row_costs))
        disjoint_pairs = [
            pair for pair in combinations(row_positions, 2) if pair[1] - pair[0] >= 2
        ]
        assert tuple(pivots) == min(
            disjoint_pairs,
            key=lambda pair: cost_by_position[pair[0]] + cost_by_position[pair[1]],
        )


def test_candidate_count_scales_linearly_when_words_share_ngrams():
    def compute_candidates_per_word(count: int) -> float:
        rng = random.Random(count)
        words = pa.array({"".join(rng.choices("abcd", k=16)) for _ in range(count)})
        frequencies = np.bincount(CodePoints.of(words).grams(), minlength=NUM_GRAM_IDS)
        postings = pivotal_grams._build_postings(
            pa.record_batch({"word": words, "n": np.ones(len(words), int)}), frequencies
        )
        return (
            sum(
                len(candidates)
                for _, candidates in pivotal_grams._generate_candidates(
                    postings, CodePoints.of(postings["word"])
                )
            )
            / count
        )

    assert (
        compute_candidates_per_word(2000) < 10
        and compute_candidates_per_word(32_000) < 10
    )


def test_spelling_variants_match_brute_force(spark, small_dir):
    corpus_text = (
        " ".join(row["text"] or "" for row in read_rows(small_dir, DOCUMENTS))
        .encode()
        .lower()
        .decode()
    )
    counts = {
        word: n
        for word, n in Counter(re.findall("[a-zÀ-ÿ]+", corpus_text)).items()
        if len(word) >= 7 and n >= 2
    }
    assert_same_rows(
        spelling_variants(spark, small_dir), reference_spelling_variants(counts)
    )


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark, either_path):
    counts = {"a" * step + "b" * (9 - step): 2 ** (step + 1) for step in range(8)}
    counts |= {
        "tiedword": 2,
        "tiedworé": 4,
        "tiedworz": 4,
        "almostit": 2,
        "almostis": 3,
        "solitary": 2,
    }
    rows = [
        (word,)
        for word in Counter(counts | {"solitar": 1, "solita": 9, None: 3}).elements()
    ]
    variants_df = group_variants(
        spark.createDataFrame(rows, "word string"), GroupingSettings(ratio=2)
    )
    assert_same_rows(variants_df, reference_spelling_variants(counts, ratio=2))
    roots = {row.word: row.root for row in variants_df.collect()}
    assert (roots["b" * 9], roots["tiedword"], roots["almostit"]) == (
        "aaaaaaabb",
        "tiedworz",
        "almostit",
    )


def test_handles_edge_case_rows_and_long_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=200_000))
    variants_df = group_variants(
        extract_words(
            create_edge_case_documents(
                spark,
                f"ÉCLAIRS,éclairs2short {long_word}-{long_word[:-9] + long_word[-8:]}",
            )
        )
    )
    assert_same_rows(
        variants_df,
        reference_spelling_variants(
            dict.fromkeys(
                ["Éclairs", "éclairs", long_word, long_word[:-9] + long_word[-8:]], 3
            )
        ),
    )
    assert group_variants(extract_words(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "settings", [{"least_length": 3}, {"ratio": 1}, {"least_count": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        GroupingSettings(**settings)
