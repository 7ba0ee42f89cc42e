"""Test fill-in-the-middle (FIM) against a reference that splits each text into a list of units."""

import random
import re
from hashlib import sha256

import pytest

from spate.llm.infilling import (
    LINE_PATTERN,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.llm.corpus import documents, sorted_rows, edge_case_rows, edge_case_texts


def _expected_infilling_row(doc_id, text, config):
    units = re.findall(config.unit, text)
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or sample_hash % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    mid_start, mid_stop = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix = "".join(units[:mid_start])
    middle = "".join(units[mid_start:mid_stop])
    suffix = "".join(units[mid_stop:])
    segments = {
        key: sentinel + part
        for key, sentinel, part in zip(
            "psm", config.sentinels, (prefix, suffix, middle)
        )
    }
    fim_format = "spm" if order_hash % 100 < config.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        "".join(segments[key] for key in fim_format),
    )


@pytest.mark.parametrize(
    "rule",
    [
        InfillingConfig(),
        InfillingConfig(100, 50, 7, r"[\s\S]"),
        InfillingConfig(100, 0, 1, LINE_PATTERN, ("[pre]", "[suf]", "[mid]")),
    ],
    ids=["words", "characters", "lines"],
)
def test_fill_in_middle_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(1)
    sentinel_like_texts = [
        "".join(rng.choices(["<", "P", "S", "M", ">", " ", "<M", "S>"], k=6))
        for _ in range(500)
    ]
    texts = [
        *edge_case_texts(500),
        *sentinel_like_texts,
        "a <P> b",
        " " * 100_000,
        "end" + " " * 100_000,
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + edge_case_rows()
    actual_df = fill_in_middle(documents(spark, rows), rule).withColumn(
        "restored", restore_text(rule)
    )
    expected = [
        (*_expected_infilling_row(doc_id, text or "", rule), text or "")
        for doc_id, text, _ in rows
    ]
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
