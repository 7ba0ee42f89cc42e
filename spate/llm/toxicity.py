"""Toxicity scoring from maximal-scoring segments, so that a short toxic passage is not diluted by a long text.

1. Each token's log-odds of being toxic are estimated from labelled documents, smoothed by a Dirichlet prior.
2. One linear scan finds every maximal-scoring segment of a text.
3. In clean text, segments that reach a score ``s`` occur at a rate ``K * exp(-lambda * s)`` per token,
   so the top score follows an extreme-value distribution (Karlin and Altschul, 1990). This gives each
   passage a p-value adjusted for the length of its text.
4. A document's *evidence* is the sum of ``-ln p`` over its significant passages, and a logistic curve
   calibrates it to a probability. The fit models label noise, which would otherwise flatten the curve
   until a single chance word could reject a clean text.

The parameters of steps 3 and 4 are fitted on out-of-fold scans, using lexicons not trained on those documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spate.llm.arrays import NgramHasher, to_list_array, slice_by_length, mix64
from spate.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    select_with_document_key,
    text,
    document_struct,
)
from spate.llm.lexicon import NUM_FOLDS, learn_lexicons
from spate.llm.segments import SCAN_SCHEMA, Lexicon, Tokens
from spate.runtime import materialize

SIGNIFICANCE_LEVEL = 0.05

_CENSORED_SCORE = 10.0
_NUM_MIN_HASHES = 3
_CALIBRATION_ITERATIONS = 2000
# Prior mean and precision of the logistic curve's intercept and slope.
_PRIOR_CURVE = (-2.0, 2.0)
_PRIOR_PRECISION = (0.1, 1.0)
# Prior label noise rate and its weight as a pseudo-count of labels.
_PRIOR_NOISE, _PRIOR_LABELS = 0.01, 100


@dataclass(frozen=True)
class ExponentialTail:
    """Null model: clean text has ``rate * exp(-decay * s)`` segments per token that score at least ``s``."""

    rate: float
    decay: float

    def surprise(self, passage: Column, n_tokens: Column) -> Column:
        """Return ``-ln p``, where ``p`` is the probability of a score at least this high in clean text of this length."""
        log_expected = log(self.rate * n_tokens) - self.decay * passage["score"]
        return when(log_expected < -30, -log_expected).otherwise(
            -log(-expm1(-exp(log_expected)))
        )

    def evidence(self, scan: Column) -> Column:
        """Return the total surprisal of the significant passages, or the highest surprisal if none is significant."""
        surprisals = transform(
            scan["passages"], lambda passage: self.surprise(passage, scan["n_tokens"])
        )
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(SIGNIFICANCE_LEVEL)
        )
        return greatest(
            aggregate(significant, lit(0.0), lambda acc, x: acc + x),
            array_max(surprisals),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores documents by their text alone, so identical texts get identical scores.

    ``label_noise`` is the estimated fraction of wrong labels. Scores lie in ``[label_noise, 1 - label_noise]``.
    """

    lexicon: Lexicon
    tail: ExponentialTail
    intercept: float
    slope: float
    label_noise: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the probability ``score`` and the significant ``passages`` for every row, regardless of id.

        A passage has ``start`` and ``stop`` token offsets, a ``score`` and a ``p_value``. A null or empty
        text has no passages and scores like any text without a toxic token. No shuffle is required.
        """
        scan = col("scan")

        def with_p_value(passage: Column) -> Column:
            return passage.withField(
                "p_value", exp(-self.tail.surprise(passage, scan["n_tokens"]))
            )

        passages = F.filter(
            transform(scan["passages"], with_p_value),
            lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL,
        )
        scanned = documents.select(
            doc_id(), _scan([self.lexicon], lit(0)).alias("scan")
        )
        return scanned.select(
            "doc_id", self._probability(scan).alias("score"), passages.alias("passages")
        )

    def reject(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter out toxic documents, returning those that score below ``threshold`` unchanged."""
        scanned = documents.select(
            document_struct(), _scan([self.lexicon], lit(0)).alias("scan")
        )
        return scanned.where(self._probability(col("scan")) < threshold).select(
            "document.*"
        )

    def _probability(self, scan: Column) -> Column:
        p_toxic = 1 / (
            1 + exp(-self.intercept - self.slope * log1p(self.tail.evidence(scan)))
        )
        return self.label_noise + (1 - 2 * self.label_noise) * p_toxic


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, max_labelled: int = 200_000
) -> ToxicityModel:
    """Fit a toxicity model from ``labels``, which map ``doc_id`` to a ``toxic`` value of 0 or 1.

    At most ``max_labelled`` ids are sampled by hash. This bounds everything that is broadcast or
    collected, including the lexicon, which keeps every informative token. Null labels and ids are
    ignored, and an id with both labels is toxic. Duplicates and near-duplicates count once. Unless both
    classes are present, no token is informative and all texts get the same score.
    """
    examples = _sample_training_examples(documents, labels, max_labelled)
    *fold_lexicons, lexicon = learn_lexicons(examples)
    scans = materialize(
        examples.select("toxic", _scan(fold_lexicons, col("fold")).alias("scan"))
    )
    tail = _fit_tail(scans.where("toxic = 0"))
    histogram = scans.groupBy(
        F.round(log1p(tail.evidence(col("scan"))), 2).alias("evidence"), "toxic"
    ).count()
    return ToxicityModel(
        lexicon,
        tail,
        *_fit_calibration_curve(
            np.array(sorted(histogram.collect()), float).reshape(-1, 3)
        ),
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return the ``text``, ``toxic`` and ``fold`` of the sampled documents, with near-duplicates removed.

    Without deduplication, a text with thousands of copies would bias all its words toward its label.
    """

    @arrow_udf("array<bigint>")
    def min_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_min_hashes(texts[part]) for part in slice_by_length(texts)]
        )

    valid_labels = labels.select(doc_id().alias("id"), col("toxic").cast("int")).where(
        "id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = select_with_document_key(documents, make_valid_utf8(text()).alias("text"))
    labelled = texts.join(broadcast(sample), "id")
    representatives = (
        labelled.select(*DOCUMENT_KEY, "toxic", posexplode(min_hashes("text")))
        .groupBy("toxic", "pos", "col")
        .agg(F.min(struct(*reversed(DOCUMENT_KEY))).alias("first"))
        .groupBy("first.id", "first.variant", "toxic")
        .count()
        .where(col("count") == _NUM_MIN_HASHES)
        .groupBy("id", "toxic")
        .agg(F.min("variant").alias("variant"))
    )
    examples = texts.join(broadcast(materialize(representatives)), DOCUMENT_KEY)
    return examples.select(
        "text", "toxic", pmod("variant", lit(NUM_FOLDS)).cast("int").alias("fold")
    )


def _scan(lexicons: list[Lexicon], lexicon_index: Column) -> Column:
    """Scan each text with the lexicon selected by ``lexicon_index``."""

    @arrow_udf(SCAN_SCHEMA)
    def scan(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        indices = lexicon_indices.to_numpy()
        groups = [
            (lexicon, texts.filter(indices == i)) for i, lexicon in enumerate(lexicons)
        ]
        scans = pa.concat_arrays(
            [
                lexicon.scan(group[part])
                for lexicon, group in groups
                for part in slice_by_length(group)
            ]
        )
        return scans.take(np.argsort(np.argsort(indices, kind="stable")))

    return scan(make_valid_utf8(text()), lexicon_index)


def _fit_tail(clean_scans: DataFrame) -> ExponentialTail:
    """Fit the tail by maximum likelihood, adding one pseudo-segment of score 1 so that it is always defined.

    Scores are censored so that a few mislabelled or highly repetitive texts do not flatten the tail.
    """
    scores = col("scan.passages.score")
    censored_sum = aggregate(
        scores, lit(0.0), lambda acc, score: acc + least(score, lit(_CENSORED_SCORE))
    )
    uncensored = F.filter(scores, lambda score: score < _CENSORED_SCORE)
    sums = map(
        F.sum,
        [
            "scan.n_tokens",
            size(scores),
            size(uncensored),
            censored_sum.cast("decimal(28, 6)"),
        ],
    )
    n_tokens, n_segments, n_uncensored, total_score = (
        float(total or 0) + 1 for total in clean_scans.agg(*sums).first()
    )
    return ExponentialTail(n_segments / n_tokens, n_uncensored / total_score)


def _fit_calibration_curve(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression to (evidence, label, count) rows and return its intercept, slope and label noise.

    Each EM iteration computes the posterior probability that the texts are toxic, given their labels, and
    refits the curve to it. The update uses a curvature bound, so it cannot overshoot on separable classes.
    """
    evidence, label, count = histogram.T
    features = np.column_stack([np.ones(len(histogram)), evidence])
    precision = np.diag(_PRIOR_PRECISION)
    prior = np.array(_PRIOR_CURVE)
    coefficients, noise = prior, _PRIOR_NOISE
    for _ in range(_CALIBRATION_ITERATIONS):
        log_odds = features @ coefficients
        posterior = (
            1 + np.tanh((log_odds + (2 * label - 1) * math.log(1 / noise - 1)) / 2)
        ) / 2
        noise = (count @ np.abs(label - posterior) + _PRIOR_NOISE * _PRIOR_LABELS) / (
            count.sum() + _PRIOR_LABELS
        )
        margin = np.maximum(np.abs(log_odds), 1e-6)
        curvature = count * np.tanh(margin / 2) / (2 * margin)
        coefficients = np.linalg.solve(
            features.T * curvature @ features + precision,
            features.T @ (count * (posterior - 0.5)) + precision @ prior,
        )
    return (
        float(coefficients[0]),
        max(float(coefficients[1]), 0.0),
        min(float(noise), 0.5),
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Compute a short MinHash signature over each text's five-token shingles."""
    tokens = Tokens.of(texts)
    text_indices = tokens.words.owners()
    starts = np.arange(len(tokens.hashes))
    shingles = NgramHasher(tokens.hashes.view(np.uint64))(
        starts, np.minimum(starts + 5, tokens.words.bounds[text_indices + 1])
    )
    signatures = np.full((_NUM_MIN_HASHES, len(texts)), 2**64 - 1, np.uint64)
    for row in signatures:
        shingles = mix64(shingles)
        np.minimum.at(row, text_indices, shingles)
    return to_list_array(
        signatures.T.ravel().view(np.int64), np.arange(len(texts) + 1) * _NUM_MIN_HASHES
    )
