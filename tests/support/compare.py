"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(
    actual: list[dict], expected, num_keys: int, tolerance: float = 0.0
) -> None:
    """Assert that the rows are equal when keyed by their first ``num_keys`` columns. Floats are exact by default."""
    expected = list(expected)
    actual_by_key = {
        tuple(row.values())[:num_keys]: tuple(row.values()) for row in actual
    }
    expected_by_key = {tuple(row[:num_keys]): tuple(row) for row in expected}
    assert len(actual_by_key) == len(actual), "a key is repeated"
    assert len(expected_by_key) == len(expected) > 0
    missing = expected_by_key.keys() - actual_by_key.keys()
    extra = actual_by_key.keys() - expected_by_key.keys()
    assert not missing, f"{len(missing)} rows are missing, such as {list(missing)[:3]}"
    assert not extra, f"{len(extra)} rows are extra, such as {list(extra)[:3]}"
    for key, row in expected_by_key.items():
        assert is_close(
            actual_by_key[key], row, tolerance
        ), f"got {str(actual_by_key[key])[:300]}, expected {str(row)[:300]}"


def is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict):
        actual = tuple(actual.values())
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
