"""Tests for token counts and IDs, checked against running the tokenizer on unsplit texts."""

import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from spate.llm import vocabulary
from spate.llm.token_counts import count_tokens, find_single_token_strings
from spate.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    sorted_rows,
    reference_encode,
    edge_case_rows,
    edge_case_texts,
)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(edge_case_texts(2000))
    ] + edge_case_rows()
    reference_ids = reference_encode(name, [row[1] for row in rows])
    expected = [
        (row[0], len((row[1] or "").encode()), len(token_ids))
        for row, token_ids in zip(rows, reference_ids)
    ]
    assert sorted_rows(
        count_tokens(documents(spark, rows), get_tokenizer_path(name)).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_ids_match_reference_tokenizer_when_cache_overflows(
    spark, monkeypatch, name
):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 20_000)
    monkeypatch.setattr(vocabulary, "_SLICE_BYTES", 50_000)
    texts = edge_case_texts(5000)
    encoder = Vocabulary(spark, get_tokenizer_path(name))
    assert encoder.cuts_freely
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts), 7).to_pylist()
    ]
    assert actual == [[*ids, 7] for ids in reference_encode(name, texts)]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    tokens = ["a", "b", "c", "ab", "bc", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: id_ for id_, token in enumerate(tokens)},
            [("b", "c"), ("a", "b"), ("ab", "c")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "ab", "bc"}
    assert (
        count_tokens(
            documents(spark, [(1, "abc ab abc", "a")]), str(tmp_path / "tiny.json")
        )
        .first()
        .n_tokens
        == 5
    )


def test_add_prefix_space_disables_text_splitting(spark, tmp_path):
    with open(get_tokenizer_path(BYTE_BPE), encoding="utf-8") as tokenizer_file:
        config = json.load(tokenizer_file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not Vocabulary(spark, str(tmp_path / "prefixed.json")).cuts_freely


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(BYTE_BPE)).collect() == []
    )
