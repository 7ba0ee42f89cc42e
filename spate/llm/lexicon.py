"""Learn per-token toxicity weights from labelled texts.

Tokens are counted by document frequency. A token's log-odds compare its fraction of the toxic counts with
its fraction of the clean counts, smoothed by a Dirichlet prior that assumes the same distribution in both.
Tokens too rare to score reliably are also pooled by stem, which generalizes to unseen inflections.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, expr, inline, lit

from spate.kernels.ragged import run_start_mask
from spate.llm.arrays import slice_by_length
from spate.llm.segments import TOKEN_COST, Lexicon, Tokens
from spate.operators.columns import named_aggregates
from spate.runtime import materialize

NUM_FOLDS = 4

# Per-token document counts: one clean and one toxic column for each fold.
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]
# Dirichlet prior pseudocount, in texts per token, split between the classes in proportion to their sizes.
_PRIOR_COUNT = 2.0
# Log-likelihood ratio against the prior's expectation, in nats, at which a token's log-odds get half weight.
_STRONG_SUPPORT = 8.0
# Baseline log-odds attributable to differences in language, topic or length; only the excess is scored.
_MIN_SUPPORT = 1.0
_COUNT_BATCH_BYTES = 8 * 2**20


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Train one out-of-fold lexicon per fold, then one on all folds, from rows of ``text``, ``toxic`` and ``fold``.

    Each lexicon holds every informative token and stem. These all occur in toxic examples, so the caller
    bounds the lexicon size by limiting the number of those examples.
    """
    tokens = _out_of_fold_counts(examples)
    stems = materialize(
        _select_informative_tokens(
            tokens.where(_log_likelihood_ratio() < _STRONG_SUPPORT)
            .groupBy("stem", "fold", "share")
            .agg(
                *named_aggregates(
                    clean="sum(clean)", toxic="sum(toxic)", forms="count_if(toxic > 0)"
                )
            )
            .where("forms > 1")
        ).select("stem", "fold", col("log_odds").alias("pooled"))
    )
    # Take the higher score so that weak evidence for a rare token does not mask the evidence for its stem.
    scored_tokens = _select_informative_tokens(tokens).join(
        stems.hint("merge"), ["stem", "fold"], "left"
    )
    entries = scored_tokens.selectExpr(
        "token", "fold", "greatest(log_odds, pooled) AS log_odds"
    ).union(stems)
    hashes, folds, log_odds = (
        column.to_numpy() for column in entries.toArrow().sort_by("token").columns
    )
    return [
        Lexicon(hashes[folds == fold], log_odds[folds == fold])
        for fold in range(NUM_FOLDS + 1)
    ]


def _out_of_fold_counts(examples: DataFrame) -> DataFrame:
    """Return ``clean`` and ``toxic`` counts per token and held-out ``fold``, with the toxic ``share`` of all counts."""
    counts = examples.mapInArrow(
        _count_tokens,
        ", ".join(f"{name} bigint" for name in ["token", "stem", *_COUNT_COLUMNS]),
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]
    counts = materialize(counts.groupBy("token", "stem").agg(*sums))
    totals = counts.agg(*sums).first()

    def counts_excluding_fold(fold: int) -> Column:
        train_columns = [
            name for name in _COUNT_COLUMNS if not name.endswith(f"_{fold}")
        ]
        clean_columns = train_columns[::2]
        toxic_columns = train_columns[1::2]
        toxic_fraction = (sum(totals[name] for name in toxic_columns) + 1) / (
            sum(totals[name] for name in train_columns) + 2
        )
        return expr(
            f"struct({fold} AS fold, {toxic_fraction!r}D AS share, {' + '.join(clean_columns)} AS clean, {' + '.join(toxic_columns)} AS toxic)"
        )

    return counts.select(
        "token",
        "stem",
        inline(array(*map(counts_excluding_fold, range(NUM_FOLDS + 1)))),
    )


def _log_likelihood_ratio() -> Column:
    """Return the log-likelihood ratio of the ``toxic`` and ``clean`` counts against the expected ``share``."""
    return expr(
        "if(toxic > 0, toxic * ln(toxic / ((toxic + clean) * share)), 0)"
        " + if(clean > 0, clean * ln(clean / ((toxic + clean) * (1 - share))), 0)"
    )


def _select_informative_tokens(counts: DataFrame) -> DataFrame:
    """Add ``log_odds``, weighted by statistical significance, and keep the rows above the scoring threshold."""
    smoothed = expr(
        f"ln((toxic / share + {_PRIOR_COUNT}D) / (clean / (1 - share) + {_PRIOR_COUNT}D))"
    )
    log_odds = (smoothed - _MIN_SUPPORT) / (
        1 + exp(_STRONG_SUPPORT - _log_likelihood_ratio())
    )
    return counts.withColumn("log_odds", log_odds).where(
        col("log_odds") > 2 * TOKEN_COST
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each distinct token's document frequency by fold and label, for each slice of examples."""
    for batch in batches:
        column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for row_slice in slice_by_length(batch["text"], _COUNT_BATCH_BYTES):
            tokens = Tokens.of(batch["text"][row_slice])
            encoded = pa.array(tokens.hashes).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.int64)
            stems = np.empty(len(encoded.dictionary), np.int64)
            stems[codes] = tokens.stems
            token_row_keys = np.sort(codes * len(batch) + tokens.words.owners())
            token_codes, row_indices = np.divmod(
                token_row_keys[run_start_mask(token_row_keys)], len(batch)
            )
            counts = np.bincount(
                column_indices[row_slice][row_indices] * len(stems) + token_codes,
                minlength=len(_COUNT_COLUMNS) * len(stems),
            )
            columns = dict(zip(_COUNT_COLUMNS, np.split(counts, len(_COUNT_COLUMNS))))
            yield pa.record_batch(
                {"token": encoded.dictionary, "stem": stems} | columns
            )
