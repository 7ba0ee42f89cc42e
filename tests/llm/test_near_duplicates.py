"""Test near-duplicate detection against exact all-pairs Jaccard similarity."""

import random

import numpy as np
import pytest

from spate.llm import hyperminhash, near_duplicates
from spate.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_words


def _build_sketches(hash_sets):
    return hyperminhash.compute_sketches(
        np.concatenate(hash_sets), np.cumsum([0, *map(len, hash_sets)])
    )


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_estimate_and_register_match_rate_approximate_jaccard(size):
    rng = np.random.default_rng(size)
    estimates = []
    match_rates = []
    for _ in range(40):
        union = rng.integers(0, 2**64, size * 4 // 3, np.uint64)
        sketch_a, sketch_b = _build_sketches([union[:size], union[-size:]])
        estimates.append(
            hyperminhash.estimate_jaccard(
                sketch_a, size, sketch_b[None], np.array([size])
            )[0]
        )
        match_rates.append(np.mean(sketch_a == sketch_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_random_collision_count_matches_expectation():
    registers = _build_sketches(
        list(np.random.default_rng(0).integers(0, 2**64, (400, 5000), np.uint64))
    )
    collisions = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(5000, np.array([5000]))[0], rel=0.1
    )


def _rows():
    rng = random.Random(3)

    def mutate(text, rate):
        return [
            word if rng.random() > rate else random_words(rng, 1)[0] for word in text
        ]

    texts = [random_words(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [mutate(rng.choice(texts), rng.random() / 30) for _ in range(100)]
    cluster_base, template, chain_base, at_threshold = (
        random_words(rng, size) for size in (200, 100, 400, 24)
    )
    texts += [mutate(cluster_base, rng.random() / 20) for _ in range(120)]
    texts += [[*variant, "tail"] for variant in texts[-30:]]
    texts += [template + random_words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        at_threshold,
        at_threshold[:21],
        at_threshold[4:],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(text), "a") for doc_id, text in enumerate(texts)
    ] + edge_case_rows()


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(85, 500_000), (85, 8_000), (80, 8_000)]
)
def test_groups_match_connected_components_of_similarity_graph(
    spark, percent, block_shingles
):
    rows = _rows()
    actual_df = find_near_duplicates(
        documents(spark, rows),
        NearDuplicateConfig(percent / 100, block_shingles=block_shingles),
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        brute.near_duplicate_groups(rows, percent)
    )


def test_prunes_comparisons_between_near_misses_and_large_group(spark, monkeypatch):
    # Synthetic words. Texts with three edits fall just below the similarity threshold; the last text
    # joins the group only transitively, through the truncated template.
    template = [f"word{position}" for position in range(104)]

    def make_variant(variant_id, *positions):
        return [
            f"edit{variant_id}x{i}" if i in positions else word
            for i, word in enumerate(template)
        ]

    texts = [template, *(make_variant(variant_id, 103) for variant_id in range(300))]
    texts += [make_variant(variant_id, 20, 50, 80) for variant_id in range(300, 600)]
    texts += [
        template[:88],
        template[:88] + [f"tail{position}" for position in range(16)],
    ]
    rows = [(doc_id, " ".join(text), "a") for doc_id, text in enumerate(texts)]
    tile_row_counts = []
    original_links = near_duplicates._links

    def links_spy(tiles_df, config):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    actual_df = find_near_duplicates(
        documents(spark, rows), NearDuplicateConfig(0.8, block_shingles=6_000)
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(
        brute.near_duplicate_groups(rows, 80)
    )
    assert max(tile_row_counts) < 2 * len(rows)


def test_keeps_one_document_per_group(spark):
    text = " ".join(random_words(random.Random(4), 100))
    expected = [
        (1, text, "a"),
        (4, None, "a"),
        (5, "", None),
        (None, "quite another text", "b"),
    ]
    input_df = documents(
        spark,
        [
            *expected,
            (1, text, "a"),
            (2, text.replace("a", "A"), "b"),
            (3, f"{text} more", "a"),
            (None, text, "a"),
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert sorted_rows(row[:3] for row in deduplicated_df.collect()) == sorted_rows(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
