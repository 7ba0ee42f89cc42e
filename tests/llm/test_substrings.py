"""Tests for substring deduplication, checked against a brute-force set of all windows."""

import random

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st

from spate.llm.arrays import mix64
from spate.llm.recompression import choose_anchors
from spate.llm.substrings import find_repeats, remove_repeats
from tests.llm import brute
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_words, words

_short_word_lists = st.lists(st.integers(1, 3), max_size=30)


@hypothesis.settings(max_examples=500, deadline=None)
@hypothesis.given(
    st.lists(st.integers(1, 3), min_size=20, max_size=20),
    st.tuples(*[_short_word_lists] * 4),
    st.integers(0, 999),
)
def test_window_anchor_is_independent_of_context(window, contexts, alphabet_seed):
    def get_anchor(prefix, suffix):
        symbols, anchor_indices = choose_anchors(
            mix64(np.array(prefix + window + suffix, np.uint64) + 4 * alphabet_seed), 20
        )
        index = anchor_indices[len(prefix)]
        return (
            None
            if index < 0
            else (
                symbols.name[index],
                *(column[index] - len(prefix) for column in symbols[1:]),
            )
        )

    assert get_anchor(*contexts[:2]) == get_anchor(*contexts[2:])


def test_anchors_are_sparse_and_span_multiple_words():
    symbols, anchor_indices = choose_anchors(
        mix64(np.arange(1, 50_001, dtype=np.uint64)), 20
    )
    anchor_indices = anchor_indices[:-19]
    assert (anchor_indices < 0).mean() < 0.001
    assert len(set(anchor_indices)) < len(anchor_indices) / 5
    assert (symbols.stop - symbols.start)[anchor_indices].mean() > 3


def _rows():
    rng = random.Random(1)
    passages = [random_words(rng, size) for size in (19, 20, 21, 55, 120)]
    texts = [
        random_words(rng, rng.randint(0, 40))
        + rng.choice(passages)
        + random_words(rng, rng.randint(0, 40))
        for _ in range(120)
    ]
    texts += [
        [word if rng.random() > 0.03 else "edit" for word in rng.choice(texts)]
        for _ in range(80)
    ]
    texts += [rng.choices("ab", k=400) for _ in range(20)] + [
        rng.choices("ab", (9, 1), k=200) for _ in range(5)
    ]
    texts += [["la"] * size for size in (19, 20, 21, 500)] + [
        random_words(rng, period) * 30 for period in (2, 3, 7, 25)
    ]
    rng.shuffle(texts)
    return [
        (
            doc_id,
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text),
            "a",
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("window", "batch_rows"), [(20, 10_000), (20, 1), (3, 7), (50, 7)]
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, settings, window, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = _rows() + (edge_case_rows() if window > 3 else [])
    retained_words = brute.remove_repeated_windows(rows, window)
    expected = [
        (
            row[0],
            len(words(row[1])),
            len(words(row[1])) - len(retained_words[row[:2]]),
            retained_words[row[:2]],
        )
        for row in rows
    ]
    actual = find_repeats(documents(spark, rows), window).collect()
    assert sorted_rows((*row[:3], words(row.text)) for row in actual) == sorted_rows(
        expected
    )
    assert all(
        sum(stop - start for start, stop in row.spans) == row.n_removed
        for row in actual
    )


def test_finds_repeat_within_very_long_document(spark):
    passage = random_words(random.Random(15), 140_000)
    result = find_repeats(
        documents(spark, [(1, " ".join([*passage, "middle", *passage, "end"]), "a")])
    ).first()
    assert result.spans == [(140_001, 280_001)] and result.text == " ".join(
        [*passage, "middle", "end"]
    )


def test_remove_repeats_preserves_schema_and_whitespace(spark):
    passage = " ".join(random_words(random.Random(2), 25))
    rows = [
        (1, f" {passage}\n", "a"),
        (2, f"Über\n\n{passage} the  end", "b"),
        (3, passage, "a"),
        (4, None, None),
    ]
    input_df = documents(spark, rows)
    result_df = remove_repeats(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert sorted_rows(row[:5] for row in result_df.collect()) == [
        (*rows[0], len(rows[0][1]), "extra"),
        (2, "Über\n\nthe  end", "b", 14, "extra"),
        (4, None, None, None, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [row[:3] for row in find_repeats(documents(spark, rows)).collect()] == [
        (1, 0, 0)
    ] * len(rows)
