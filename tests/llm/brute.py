"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np

from tests.llm.corpus import words


def id_order(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def remove_repeated_windows(rows: list[tuple], window: int) -> dict[tuple, list[str]]:
    """Map each distinct (doc_id, text) to the words left after removing previously seen windows."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: id_order(row[0])
    ):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := " ".join(doc_words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id, text] = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
    return retained_words


def shingles(text: str | None) -> frozenset:
    doc_words = words((text or "").encode().lower().decode())
    return frozenset(
        tuple(doc_words[start : start + 5])
        for start in range(max(len(doc_words) - 4, bool(doc_words)))
    )


def near_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    labels, inverted_index = list(range(len(rows))), defaultdict(list)
    for i, doc in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in doc for j in inverted_index[shingle]
        ).items():
            if labels[i] != labels[j] and 100 * overlap >= threshold_pct * (
                len(doc) + len(shingle_sets[j]) - overlap
            ):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
        for shingle in doc:
            inverted_index[shingle].append(i)
    min_ids = {
        label: row[0]
        for label, row in sorted(
            zip(labels, rows), key=lambda pair: -id_order(pair[1][0])
        )
    }
    return [
        (row[0], len(doc), min_ids[label], row[0] == min_ids[label])
        for row, doc, label in zip(rows, shingle_sets, labels)
    ]


def mix_targets(sizes: dict, weight_pattern: tuple, epochs: int) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: weight_pattern[i % len(weight_pattern)]
        for i, source in enumerate(sources)
    }, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        over_cap = {
            source: epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > epochs * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap


def nearest_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = []
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def maximal_segments(scores: list[float], offset: int = 0) -> list[tuple]:
    """Find all maximal-scoring segments by taking the maximum-sum segment and recursing on both sides."""
    spans = [
        (start, stop) for stop in range(1, len(scores) + 1) for start in range(stop)
    ]
    start, stop = max(
        spans, key=lambda span: sum(scores[span[0] : span[1]]), default=(0, 0)
    )
    if (max_score := sum(scores[start:stop])) <= 0:
        return []
    left = maximal_segments(scores[:start], offset)
    right = maximal_segments(scores[stop:], offset + stop)
    return [*left, (offset + start, offset + stop, max_score), *right]


def find_row_errors(rows: list[tuple]) -> list[str | None]:
    """Return the first validation error, or None, for each (turn, role, text) row of a conversation."""
    seen, errors = set(), []
    for _, role, text in rows:
        if not words(text):
            errors.append("blank")
        elif (role, text) in seen:
            errors.append("duplicate")
        else:
            errors.append(None if words(text)[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return errors


def min_cost_edits(roles: list[str], errors: list[str | None]) -> tuple[int, str]:
    """Return the minimum repair cost and its edit script, using dynamic programming keyed by the last role initial."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def relax(states, last_role, cost, edits):
        states[last_role] = min(states.get(last_role, (math.inf, "")), (cost, edits))

    def relax_insertions():
        for _ in range(3):
            for last_role, (cost, edits) in list(best.items()):
                relax(best, transitions[last_role][-1], cost + 3, edits + "I")

    for role, error in zip(roles, errors):
        relax_insertions()
        next_best = {}
        penalty = 3 * (error == "truncated")
        for last_role, (cost, edits) in best.items():
            relax(next_best, last_role, cost + 4, edits + "D")
            if error not in ("blank", "duplicate"):
                relax(
                    next_best,
                    transitions[last_role][-1],
                    cost + 3 + penalty,
                    edits + "R",
                )
                if role and role[0] in transitions[last_role]:
                    relax(next_best, role[0], cost + penalty, edits + "K")
        best = next_best
    relax_insertions()
    return min(best[""], best["a"])


def repair_conversation(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Repair (turn, role, text) rows. Return (*error counts, cost, edit script) and the repaired (role, text) pairs."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    errors = find_row_errors(rows)
    cost, edits = min_cost_edits([row[1] for row in rows], errors)
    repaired, row_iter = [], iter(rows)
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(row_iter)
        if edit in "IR":
            role = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
        if edit != "D":
            repaired.append((role, text))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    n_missing = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    return (
        n_missing,
        *map(errors.count, ("blank", "duplicate", "truncated")),
        n_invalid_transitions,
        cost,
        edits,
    ), repaired


def transcript_digest(repaired: list[tuple]) -> str:
    return sha256(
        "\n".join(f"{role}:{text}" for role, text in repaired).encode()
    ).hexdigest()
