"""Test source mixing against iterative target allocation and a weighted fair queuing simulation."""

import heapq
import random
from collections import Counter
from itertools import accumulate

import pytest
import xxhash

from spate.llm.mixing import SourceMix
from tests.llm import brute
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_words, words


def _rows():
    rng = random.Random(6)
    sources = rng.choices(
        ["B", "a", "b", "é", "\uffff", "🙂", None], (1, 30, 10, 2, 10, 10, 8), k=600
    )
    base_rows = [
        (doc_id, " ".join(random_words(rng, rng.randint(1, 30))), source)
        for doc_id, source in enumerate(sources)
    ]
    return base_rows + edge_case_rows()


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rows = _rows()
    actual, repartitioned = (
        SourceMix(documents(spark, rows, partitions), (5, 2, 1)).report().collect()
        for partitions in (1, 5)
    )
    assert sorted_rows(actual) == sorted_rows(repartitioned)
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row[2]] += len(words(row[1]))
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        (row[0], len(words(row[1])), sizes[row[2]]) for row in rows
    )

    targets = brute.mix_targets(sizes, (5, 2, 1), 3)
    assert targets["B"] == 3 * sizes["B"]
    for row in actual:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        -1e-6 < target - sampled_words[source] < 1 for source, target in targets.items()
    )
    assert set(
        Counter(
            row.source for row in actual if row.size and row.taken % row.size
        ).values()
    ) == {1}


def _expected_shuffle_key(epoch, doc_id, text):
    """Reproduce Spark's xxhash64 ordering: each hash seeds the next, starting at 42, and results compare as signed."""
    digest = 42
    for value, n_bytes in (
        (0, 4),
        (epoch, 4),
        (doc_id, 8),
        (xxhash.xxh64_intdigest(text.encode(), 42), 8),
    ):
        digest = xxhash.xxh64_intdigest(value.to_bytes(n_bytes, "little"), digest)
    return digest ^ 2**63


def test_mix_matches_word_level_weighted_fair_queuing(spark):
    rows = [*_rows()[:600], (600, "long " * 3000, "é")]
    weights = {"B": 5, "a": 3, "b": 7, "é": 2}
    queues = {source: [] for source in weights}
    for epoch in (1, 2, 3):
        for doc_id, text, source in sorted(
            rows, key=lambda row: _expected_shuffle_key(epoch, *row[:2])
        ):
            queues.get(source, []).extend([(doc_id, epoch)] * len(words(text)))
    budget = sum(len(words(row[1])) for row in rows)
    words_served, finish_times = Counter(), {}
    schedules = (
        [
            (n / weights[source], source, draw)
            for n, draw in enumerate(queues[source], 1)
        ]
        for source in queues
    )
    for virtual_time, source, draw in heapq.merge(*schedules):
        if (
            sum(
                min(virtual_time * weights[name], len(queue))
                for name, queue in queues.items()
            )
            > budget + 1e-9
        ):
            break
        words_served[draw] += 1
        finish_times[draw] = virtual_time, source

    actual = (
        SourceMix(documents(spark, rows), weights).draws().orderBy("position").collect()
    )
    assert [(row.doc_id, row.epoch, row.words) for row in actual] == [
        (*draw, words_served[draw])
        for draw in sorted(finish_times, key=finish_times.get)
    ]


def test_every_prefix_follows_weights_and_long_text_is_truncated(spark):
    input_df = documents(spark, _rows())
    texts = {row[1] for row in _rows()}
    mix = SourceMix(input_df, {"a": 3, "🙂": 2, None: 1}, share=0.1, max_epochs=6)
    mixed_df = mix.documents()
    assert mixed_df.dtypes == input_df.dtypes
    rows = mixed_df.collect()
    doc_sizes = [(row.source, len(words(row.text))) for row in rows]
    assert {source for source, _ in doc_sizes} == {"a", "🙂", None}
    assert 0 <= mix.budget - sum(size for _, size in doc_sizes) < 3
    running_imbalance = accumulate(
        size / 2 if source else -size for source, size in doc_sizes if source != "a"
    )
    assert max(map(abs, running_imbalance)) <= 30
    truncated = [row for row in rows if row.text not in texts]
    assert 2**62 in [row.doc_id for row in truncated] and len(
        {row.source for row in truncated}
    ) == len(truncated)
    assert all(
        any(text.startswith(f"{row.text} ") for text in texts if text)
        for row in truncated
    )
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_samples_nothing(spark, rows):
    assert SourceMix(documents(spark, rows), (5, 2, 1)).report().collect() == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
