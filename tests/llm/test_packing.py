"""Test sequence packing against a deficit round-robin simulation and by reassembling the documents."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from spate.llm.packing import pack, build_schedule, build_sequences
from spate.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import (
    WORD_BPE,
    documents,
    unpack_token_ids,
    sorted_rows,
    reference_encode,
    edge_case_rows,
    random_words,
)


def test_schedule_matches_deficit_round_robin(spark):
    rng = random.Random(4)
    sizes = [rng.randint(2, 60) for _ in range(400)]
    quanta = [
        rng.choice([2**16, 2**14, 3 * 2**16, round(2 ** rng.uniform(12, 22))])
        for _ in sizes
    ]
    remaining = list(sizes)
    deficits = [0.0] * len(sizes)
    expected = []
    while any(remaining):
        for queue, quantum in enumerate(np.array(quanta) / 2**16):
            served = min(int(deficits[queue] + quantum), remaining[queue])
            deficits[queue] += quantum - served
            expected += [
                2 * queue + (sizes[queue] - remaining[queue] + i >= sizes[queue] // 2)
                for i in range(served)
            ]
            remaining[queue] -= served

    doc_rows = [
        (2 * queue + half, queue, quantum, *span)
        for queue, (size, quantum) in enumerate(zip(sizes, quanta))
        for half, span in enumerate([(0, size // 2), (size // 2, size - size // 2)])
    ]
    schedule_df = build_schedule(
        spark.createDataFrame(
            doc_rows, "row int, queue int, quantum long, position long, doc_tokens long"
        )
    )
    actual = [
        (offset + i, row_id)
        for row_id, length, offset in schedule_df.collect()
        for i in range(length)
    ]
    assert sorted(actual) == list(enumerate(expected))


def _rows():
    rng = random.Random(5)
    return [
        (doc_id, " ".join(random_words(rng, rng.randint(1, 150))), rng.choice("aaabc"))
        for doc_id in range(200)
    ]


def test_packs_every_token_exactly_once_into_full_windows(spark):
    rows = _rows() + edge_case_rows()
    segments_df = pack(
        documents(spark, rows), get_tokenizer_path(WORD_BPE), 2, window=500
    )
    segments = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    assert [500 * segment.sequence_id + segment.offset for segment in segments] == [
        0,
        *accumulate(segment.length for segment in segments[:-1]),
    ]
    assert all(
        0 < segment.length == len(segment.ids) // 4 <= 500 - segment.offset
        for segment in segments
    )

    encoded = zip(rows, reference_encode(WORD_BPE, [row[1] for row in rows]))
    expected = Counter(
        (row[0], row[2], len(ids) + 1, *token)
        for row, ids in encoded
        for token in enumerate([*ids, 2])
    )
    assert (
        Counter(
            (*segment[:3], *token)
            for segment in segments
            for token in enumerate(unpack_token_ids(segment.ids), segment.start)
        )
        == expected
    )

    sequences = sorted(build_sequences(segments_df, window=500, pad_id=9).collect())
    tokens = [token for segment in segments for token in unpack_token_ids(segment.ids)]
    assert [
        token for sequence in sequences for token in unpack_token_ids(sequence.ids)
    ] == tokens + [9] * (-len(tokens) % 500)
    assert [doc_id for sequence in sequences for doc_id in sequence.doc_ids] == [
        segment.doc_id for segment in segments
    ]


@pytest.mark.parametrize("weights", [None, {"a": 1, "b": 4.5, "c": 2}])
def test_windows_match_target_mixture_regardless_of_partitioning(spark, weights):
    actual, repartitioned = (
        pack(
            documents(spark, _rows(), partitions),
            get_tokenizer_path(WORD_BPE),
            2,
            window=128,
            weights=weights,
        ).collect()
        for partitions in (1, 5)
    )
    assert sorted_rows(actual) == sorted_rows(repartitioned)
    window_counts = defaultdict(Counter)
    for segment in actual:
        window_counts[segment.sequence_id][segment.source] += segment.length
    targets = weights or sum(window_counts.values(), Counter())
    first_exhausted_at = min(
        max(seq_id for seq_id, counts in window_counts.items() if counts[source])
        for source in "abc"
    )
    assert first_exhausted_at > 50
    for source in "abc":
        deviations = [
            window_counts[seq_id][source]
            - 128 * targets[source] / sum(targets.values())
            for seq_id in range(first_exhausted_at)
        ]
        assert max(map(abs, [*deviations, *accumulate(deviations)])) < 3


def test_allocates_tokens_by_weight_across_many_sources(spark):
    weights = {f"source {i}": 1 + i % 3 for i in range(299)} | {None: 600}
    rows = [
        (doc_id, "word " * (1300 if source is None else 30), source)
        for doc_id, source in enumerate(weights)
    ]
    segments_df = pack(
        documents(spark, rows),
        get_tokenizer_path(WORD_BPE),
        2,
        window=1197 * 2,
        weights=weights,
    )
    token_counts_df = (
        segments_df.where("sequence_id = 0").groupBy("source").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        source: 2 * weight for source, weight in weights.items()
    }


def test_power_of_two_length_sequence_is_not_padded(spark):
    segments_df = pack(
        documents(spark, [(1, "the cat sat", "a")]), get_tokenizer_path(WORD_BPE), 2
    )
    assert len(unpack_token_ids(build_sequences(segments_df).first().ids)) == 4


def test_empty_input_returns_no_sequences(spark):
    assert (
        build_sequences(
            pack(documents(spark, []), get_tokenizer_path(WORD_BPE), 2)
        ).count()
        == 0
    )
