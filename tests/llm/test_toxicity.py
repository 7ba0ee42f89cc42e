"""Tests for maximal segment search against a recursive reference, and for the toxicity model on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spate.llm.lexicon import learn_lexicons
from spate.llm.segments import Tokens, maximal_segments
from spate.llm.toxicity import _fit_calibration_curve, fit_toxicity
from tests.llm import brute
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, random_words

# Nonsense words used as placeholders for insults.
TOXIC_WORDS = ["Zorx", "qwyx", "wryx"]


def _text(rng, is_toxic):
    words = random_words(rng, rng.randint(20, 200))
    for _ in range(3 * is_toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([*TOXIC_WORDS, f"xxyzq{rng.randrange(10**6)}"]),
        )
    return " ".join(words)


def _make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus in which a third of the texts are near-duplicates of one toxic text."""
    rng = random.Random(10)
    rows = [(doc_id, _text(rng, doc_id % 5 == 0), "a") for doc_id in range(400)]
    rows += [
        (doc_id, f"{rows[0][1]} innocent {doc_id}", "a")
        for doc_id in range(1000, 2000, 5)
    ]
    labels = [(row[0], int(row[0] % 5 == 0)) for row in rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
        (77777, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()), _make_labels_df(spark, labels)
    )


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(11)
    for _ in range(200):
        gains = [
            rng.uniform(1.01, 5) if rng.random() < 0.3 else 0
            for _ in range(rng.randint(0, 40))
        ]
        actual = maximal_segments([hit for hit in enumerate(gains) if hit[1]], cost=1)
        assert actual == [
            pytest.approx(segment)
            for segment in brute.maximal_segments([gain - 1 for gain in gains])
        ]


def test_log_odds_match_document_frequency_reference(spark):
    rng = random.Random(15)
    # Probability of each synthetic token in a clean text. Tokens have one or two characters, so no stems are pooled.
    clean_probs = {
        "a": 0.5,
        "b": 0.9,
        "c": 0.0,
        "d": 0.01,
        "e": 0.05,
        "f": 0.2,
        **{f"g{n}": 0.5 for n in range(9)},
    }
    texts = [
        [
            token
            for token in clean_probs
            if rng.random() < (0.5 if n % 3 == 0 else clean_probs[token])
        ]
        for n in range(900)
    ]
    examples = [
        (" ".join(tokens * 2), int(n % 3 == 0), n % 4) for n, tokens in enumerate(texts)
    ]
    hashes = dict(zip(clean_probs, Tokens.of(pa.array(clean_probs)).hashes.tolist()))
    for fold, lexicon in enumerate(
        learn_lexicons(
            spark.createDataFrame(examples, "text string, toxic int, fold int")
        )
    ):
        counts = Counter(
            (token, n % 3 == 0)
            for n, tokens in enumerate(texts)
            if n % 4 != fold
            for token in tokens
        )
        toxic_prior = (sum(counts[token, True] for token in clean_probs) + 1) / (
            counts.total() + 2
        )
        expected = {}
        for token in clean_probs:
            class_stats = (counts[token, True], toxic_prior), (
                counts[token, False],
                1 - toxic_prior,
            )
            doc_freq = counts[token, True] + counts[token, False]
            log_likelihood_ratio = sum(
                count * math.log(count / (doc_freq * prior))
                for count, prior in class_stats
                if count
            )
            toxic_rate, clean_rate = (
                (count + 2 * prior) / prior for count, prior in class_stats
            )
            expected[hashes[token]] = (math.log(toxic_rate / clean_rate) - 1) / (
                1 + math.exp(8 - log_likelihood_ratio)
            )
        informative = {
            token: log_odds for token, log_odds in expected.items() if log_odds > 0.1
        }
        assert (
            dict(zip(lexicon.hashes.tolist(), lexicon.log_odds))
            == pytest.approx(informative)
            and len(informative) == 3
        )


def test_lexicon_retains_all_informative_tokens(spark):
    toxic_text, clean_text = (
        " ".join(f"{prefix}{i:x}" for i in range(51_000)) for prefix in "xy"
    )
    examples = [(toxic_text, 1, i % 4) for i in range(8)] + [
        (clean_text, 0, i % 4) for i in range(24)
    ]
    *_, lexicon = learn_lexicons(
        spark.createDataFrame(examples, "text string, toxic int, fold int").coalesce(1)
    )
    assert len(lexicon.hashes) == 51_000


def test_passages_and_scores_match_brute_force(spark, model):
    rng = random.Random(16)
    log_odds = dict(zip(model.lexicon.hashes.tolist(), model.lexicon.log_odds.tolist()))
    texts = [
        " ".join(
            rng.sample(random_words(rng, 90) + rng.choices(TOXIC_WORDS, k=i % 4), 90)
        )
        for i in range(24)
    ]
    for actual, text in zip(
        sorted(model.score(documents(spark, list(enumerate(texts)))).collect()), texts
    ):
        tokens = Tokens.of(pa.array([text]))
        gains = [
            log_odds.get(token, log_odds.get(stem, 0)) - 0.05
            for token, stem in zip(tokens.hashes, tokens.stems)
        ]
        passages = [
            (
                start,
                stop,
                score,
                -math.expm1(
                    -model.tail.rate * len(gains) * math.exp(-model.tail.decay * score)
                ),
            )
            for start, stop, score in brute.maximal_segments(gains)
        ]
        significant = [passage for passage in passages if passage[3] <= 0.05]
        p_values = [passage[3] for passage in significant] or [
            min((passage[3] for passage in passages), default=1)
        ]
        toxic_prob = 1 / (
            1
            + math.exp(
                -model.intercept
                - model.slope * math.log1p(-sum(map(math.log, p_values)))
            )
        )
        assert list(map(tuple, actual.passages)) == [
            pytest.approx(passage) for passage in significant
        ]
        assert actual.score == pytest.approx(
            model.label_noise + (1 - 2 * model.label_noise) * toxic_prob
        )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(12)
    rows = [(doc_id, _text(rng, doc_id % 2), "b") for doc_id in range(200)] + [
        (200, "innocent " * 5, "a")
    ]
    scores = {
        row.doc_id: row.score for row in model.score(documents(spark, rows)).collect()
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert sum((score >= 0.3) != doc_id % 2 for doc_id, score in scores.items()) <= 2
    assert scores[200] < 0.3


def test_calibration_curve_is_robust_to_label_noise():
    classes = [(0, np.linspace(0, 2, 20), 450), (1, np.linspace(2.4, 5, 20), 50)]
    points = [
        (evidence, label, count * (0.96 if label == true_label else 0.04))
        for true_label, evidence_values, count in classes
        for evidence in evidence_values
        for label in (0, 1)
    ]
    intercept, slope, noise = _fit_calibration_curve(np.array(points))
    assert noise == pytest.approx(0.04, abs=0.01)
    assert 2 < -intercept / slope < 2.4


def test_label_noise_does_not_cause_false_positives(spark):
    rng = random.Random(14)
    rows = [(doc_id, _text(rng, doc_id % 5 == 0), "a") for doc_id in range(1500)]
    labels = [
        (doc_id, int((doc_id % 5 == 0) != (doc_id % 23 == 0))) for doc_id in range(1150)
    ]
    noisy_model = fit_toxicity(documents(spark, rows), _make_labels_df(spark, labels))
    scores = noisy_model.score(documents(spark, rows[1150:])).collect()
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(
        range(1150, 1500, 5)
    )
    assert min(row.score for row in scores) == pytest.approx(1 / 23, abs=0.01)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    words = random_words(random.Random(13), 20_000)
    words[5000:5003] = words[15_000:15_003] = ["“ZORX”,", "qwyx!", "wryx"]
    (result,) = model.score(documents(spark, [(1, " ".join(words), "a")])).collect()
    assert result.score > 0.5
    assert [passage[:2] for passage in result.passages] == [
        (5000, 5003),
        (15_000, 15_003),
    ]


def test_rejects_only_toxic_documents(spark, model):
    input_df = documents(
        spark,
        [*edge_case_rows(), (1, "you zorx, you qwyx", "a"), (None, "wryx wryx", None)],
    )
    filtered_df = model.reject(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted_rows(row[:3] for row in filtered_df.collect()) == sorted_rows(
        edge_case_rows()
    )
    assert model.score(documents(spark, [])).count() == 0


def test_model_fit_without_labels_scores_text_as_non_toxic(spark):
    untrained_model = fit_toxicity(documents(spark, []), _make_labels_df(spark, []))
    assert (
        untrained_model.score(documents(spark, [(1, "zorx", "a")])).first().score < 0.3
    )
