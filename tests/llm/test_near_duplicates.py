import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    create_edge_case_documents,
    generate_text,
)
from tests.support import read_rows
from wakeline.llm import confirming
from wakeline.llm.components import LINKS, connected_components
from wakeline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_shingle_sets,
)
from wakeline.llm.prefix_filter import split_neighbourhoods
from wakeline.llm.queries import near_duplicate_documents
from wakeline.llm.tables import DOCUMENTS


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def reference_connected_components(ids, edges) -> dict:
    labels = {node: node for node in ids}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def meets_jaccard_threshold(left: set, right: set) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)


def get_verified_component_labels(
    spark, rows: list[tuple[int, int, set]], block_size: int
) -> dict:
    """Verify edges among (id, neighbourhood, shingles) rows and map each id to the minimum id in its component."""
    schema = "doc_id bigint, neighbourhood bigint, shingles array<bigint>"
    shingles_df = spark.createDataFrame(
        [(*keys, sorted(elements)) for *keys, elements in rows], schema
    )
    return reference_connected_components(
        [row[0] for row in rows],
        confirming.find_verified_edges(shingles_df, 80, block_size).collect(),
    )


def brute_force_duplicate_groups(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    labels = reference_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Record the number of full shingle sets passed to each `_compare_tiles` call."""

    def compare_tiles_spy(shingles_df, *args):
        counts.append(shingles_df.count())
        return original_compare_tiles(shingles_df, *args)

    counts = []
    original_compare_tiles = confirming._compare_tiles
    monkeypatch.setattr(confirming, "_compare_tiles", compare_tiles_spy)
    return counts


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aAbéÉ \t\n\x00\xa0", "x" * 20])).map("".join),
        min_size=1,
    )
)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    values, sizes = compute_shingle_sets(pa.array(texts, pa.string()), 3)
    expected = [shingles(text, 3) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(values.tolist())) == len(set().union(*expected))


def test_sample_document_groups_match_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, DOCUMENTS)}
    assert collect_sorted_by_id(
        near_duplicate_documents(spark, small_dir)
    ) == brute_force_duplicate_groups(texts, 4)


def test_detects_pairs_at_threshold_but_not_below(spark):
    def build_text(pair_id: int, shingle_count: int) -> str:
        return " ".join(
            f"p{pair_id}w{position}" for position in range(shingle_count + 4)
        )

    texts = [
        build_text(pair_id, shingle_count)
        for pair_id in range(1000)
        for shingle_count in (100, 80 if pair_id < 800 else 79)
    ]
    duplicate_pair_ids = [
        row.doc_id // 2
        for row in find_near_duplicate_groups(documents(spark, texts))
        .where("NOT kept")
        .collect()
    ]
    assert max(duplicate_pair_ids) < 800
    assert len(duplicate_pair_ids) >= 0.995 * 800


def test_clusters_chains_and_templates_exceeding_leaf_size_match_brute_force(spark):
    original = generate_text(1, 300)
    template = generate_text(2, 200)
    long_text = generate_text(3, 40_000)
    cluster = [
        replace_random_words(original, seed, 1 + seed % 9) for seed in range(150)
    ]
    outliers = [replace_random_words(original, seed, 9) for seed in range(200, 210)]
    chain = [generate_text(4, 300)]
    for seed in range(30):
        chain.append(replace_random_words(chain[-1], seed, 4))
    texts = (
        cluster
        + outliers
        + [replace_random_words(text, 7, 2) for text in outliers]
        + chain
        + [cluster[5]] * 50
    )
    texts += [f"{template} {generate_text(seed, 35)}" for seed in range(10, 70)] + [
        long_text,
        replace_random_words(long_text, 1, 500),
        "a b",
        "A  b",
    ]
    random.Random(0).shuffle(texts)
    actual = collect_sorted_by_id(
        find_near_duplicate_groups(documents(spark, texts), leaf_size=16)
    )
    assert actual == brute_force_duplicate_groups(dict(enumerate(texts)), 5)


def test_fringe_is_empty_for_star_cluster_and_templated_documents(spark, monkeypatch):
    def fringe_spy(*args):
        fringe_dfs.append(original_fringe(*args))
        return fringe_dfs[-1]

    fringe_dfs = []
    original_fringe = confirming._fringe
    monkeypatch.setattr(confirming, "_fringe", fringe_spy)
    texts = [
        replace_random_words(generate_text(1, 300), seed, 6) for seed in range(400)
    ] + [generate_text(1, 300)]
    texts += [
        f"{generate_text(2, 200)} {generate_text(seed, 35)}" for seed in range(10, 310)
    ]
    actual = collect_sorted_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [row.component_id for row in actual] == [0] * 401 + list(range(401, 701))
    assert fringe_dfs[0].isEmpty()


def test_similar_but_disconnected_clusters_scale_linearly(spark, dealt):
    def generate_shingle_set(doc_id: int) -> set:
        original = [
            *range(82),
            *range(100 * (1 + doc_id % 3), 100 * (1 + doc_id % 3) + 18),
        ]
        return {
            *random.Random(doc_id).sample(original, 97),
            *range(1000 + 3 * doc_id, 1003 + 3 * doc_id),
        }

    rows = [(doc_id, 0, generate_shingle_set(doc_id)) for doc_id in range(1500)]
    assert get_verified_component_labels(spark, rows, block_size=16) == {
        doc_id: doc_id % 3 for doc_id in range(1500)
    }
    assert sum(dealt) <= 3 * len(rows)


@pytest.mark.parametrize("count", [1000, 4000])
def test_near_duplicate_pairs_sharing_a_template_scale_linearly(spark, dealt, count):
    template = generate_text(1, 120)
    bodies = [generate_text(seed, 25) for seed in range(2, 2 + count // 2)]
    texts = [
        f"{template} {version}"
        for body in bodies
        for version in (body, replace_random_words(body, len(body), 1))
    ]
    actual = collect_sorted_by_id(find_near_duplicate_groups(documents(spark, texts)))
    assert [row.component_id for row in actual] == [
        doc_id - doc_id % 2 for doc_id in range(count)
    ]
    assert count < sum(dealt) <= 2.5 * count


def test_prefix_filter_keeps_similar_sets_together_and_neighbourhoods_separate(
    spark, either_path
):
    rng, rows = random.Random(2), []
    for neighbourhood in range(300):
        template = range(rng.randint(1, 40))
        for _ in range(8):
            template_sample = rng.sample(
                template, len(template) - rng.randint(0, len(template) // 6)
            )
            elements = [
                *template_sample,
                *rng.sample(range(100, 130), rng.randint(0, len(template) // 3)),
            ]
            rows.append((len(rows), neighbourhood, len(elements), elements))
    shingles_df = spark.createDataFrame(
        rows, "draw bigint, neighbourhood bigint, size bigint, shingles array<bigint>"
    )
    group_by_id = dict(
        split_neighbourhoods(shingles_df, 80).select("draw", "neighbourhood").collect()
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and meets_jaccard_threshold(set(a[3]), set(b[3]))
    ]
    assert len(edges) > 500 and all(
        group_by_id[left] == group_by_id[right] for left, right in edges
    )
    assert (
        len({(row[1], group_by_id[row[0]]) for row in rows})
        == len(set(group_by_id.values()))
        > 600
    )


def test_components_of_mutated_sets_near_threshold_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for neighbourhood in range(24):
        variants = [set(range(rng.choice([10, 30, 60])))]
        for _ in range(90):
            parent = sorted(rng.choice(variants[: 1 + 4 * neighbourhood]))
            parent_sample = rng.sample(
                parent, len(parent) - rng.randint(0, len(parent) // 5)
            )
            variants.append(
                {
                    *parent_sample,
                    *rng.sample(
                        range(rng.choice([80, 10**6])), rng.randint(0, len(parent) // 5)
                    ),
                }
            )
        # The last two sets in each neighbourhood have the same id.
        rows += [
            (100 * neighbourhood + min(index, 89), neighbourhood, variant)
            for index, variant in enumerate(variants)
        ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and meets_jaccard_threshold(a[2], b[2])
    ]
    assert get_verified_component_labels(
        spark, rows, block_size=5
    ) == reference_connected_components([row[0] for row in rows], edges)


def test_connected_components_handles_long_paths_and_large_stars_across_tasks(
    spark, either_path
):
    ids = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:20], ids[1:21]),
        *((ids[21], leaf) for leaf in ids[22:]),
        (ids[0], ids[0]),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, LINKS).repartition(4), links_per_task=80
    )
    expected = {
        node: label
        for node, label in reference_connected_components(ids, edges).items()
        if node != label
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark, "one two three")
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (None, 1, None, True),
    ]
    assert collect_sorted_by_id(find_near_duplicate_groups(docs_df)) == expected
    reordered_df = docs_df.select(*docs_df.columns[1:], "doc_id")
    assert sorted(drop_near_duplicates(reordered_df).collect(), key=str) == sorted(
        set(reordered_df.collect()), key=str
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="similarity"):
        find_near_duplicate_groups(documents(spark, []), percent=30)
