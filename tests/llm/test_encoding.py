"""Test chunk-deduplicated encoding against running the tokenizer on full texts."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spate.llm import encoding
from spate.llm.arrays import to_byte_buffer
from spate.llm.chunks import find_chunk_boundaries, merge_chunk_token_ids
from spate.llm.encoding import decode_documents, encode_documents
from spate.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.llm.corpus import (
    BYTE_BPE,
    WORD_BPE,
    documents,
    unpack_token_ids,
    sorted_rows,
    reference_encode,
    reference_decode,
    edge_case_rows,
    random_words,
    edge_case_texts,
)


def _chunks(*texts):
    data, offsets = to_byte_buffer(pa.array(texts))
    return [
        data[start:stop].tobytes().decode()
        for start, stop in pairwise(find_chunk_boundaries(data, offsets, 128))
    ]


def test_chunk_boundaries_are_content_defined():
    passage = " ".join(random_words(random.Random(1), 3000))
    chunks = _chunks(passage)
    assert "".join(chunks) == passage and 80 < len(chunks) < 250
    assert any(
        left[-1].isalpha() and right[0].isalpha() for left, right in pairwise(chunks)
    )
    assert set(chunks[2:-1]) <= set(
        _chunks("", "another text", f"An opening. {passage} An end.")
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_merged_chunks_match_full_encoding_for_arbitrary_splits(name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    id_dtype = np.dtype("<u4")

    def encode(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    # The last combining accent composes with a distant base letter, and BPE merges a repeated-letter run from its start.
    long_range_texts = [
        "so a" + "̖" * 90 + "́ on",
        "so " + "a" * 333 + " on",
        "!" * 99 + "'s" * 50,
    ]
    edge_cases = edge_case_texts(1500)
    for text in [
        *map("".join, zip(edge_cases[::3], edge_cases[1::3], edge_cases[2::3])),
        *long_range_texts * 20,
    ]:
        boundaries = sorted({0, len(text), *rng.choices(range(len(text) + 1), k=3)})
        chunks = [
            (
                len(text[:start].encode()),
                len(text[:stop].encode()),
                bytes(np.array(encode(text[start:stop]), id_dtype)),
            )
            for start, stop in pairwise(boundaries)
        ]
        assert unpack_token_ids(
            merge_chunk_token_ids(text.encode(), chunks, encode, id_dtype)
        ) == encode(text)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    rng = random.Random(3)
    edge_cases = edge_case_texts(600)
    passages = ["".join(rng.choices(edge_cases, k=12)) for _ in range(8)] + [
        "漢字かな" * 300
    ]
    texts = [
        prefix + rng.choice(passages) + rng.choice(edge_cases) + passages[0]
        for prefix in edge_cases[:150]
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts + edge_cases)
    ] + edge_case_rows()
    actual = encode_documents(
        documents(spark, rows), get_tokenizer_path(name), chunk_bytes=64, decoded=True
    ).collect()
    expected_ids = reference_encode(name, [row[1] for row in rows])
    expected = zip(
        (row[0] for row in rows), expected_ids, reference_decode(name, expected_ids)
    )
    assert sorted_rows(
        (row.doc_id, unpack_token_ids(row.ids), row.text) for row in actual
    ) == sorted_rows(expected)
    assert all(
        row.reused_bytes > 0 for row in actual if row.doc_id in range(len(texts))
    )


def test_shared_passage_is_encoded_once(spark, monkeypatch):
    encoded_bytes = spark.sparkContext.accumulator(0)

    class ByteCountingVocabulary(Vocabulary):
        def encode(self, texts, end_id):
            encoded_bytes.add(sum(map(len, texts.to_pylist())))
            return Vocabulary.encode(self, texts, end_id)

    monkeypatch.setattr(encoding, "Vocabulary", ByteCountingVocabulary)
    passage = " ".join(random_words(random.Random(4), 3000))
    rows = [(doc_id, f"Number {doc_id}: {passage}", "a") for doc_id in range(60)]
    actual = sorted(
        encode_documents(
            documents(spark, rows), get_tokenizer_path(WORD_BPE), chunk_bytes=256
        ).collect()
    )
    assert [unpack_token_ids(row.ids) for row in actual] == reference_encode(
        WORD_BPE, [row[1] for row in rows]
    )
    unshared_bytes = sum(len(row[1].encode()) for row in rows) - sum(
        row.reused_bytes for row in actual
    )
    assert (
        encoded_bytes.value
        == unshared_bytes + actual[0].reused_bytes
        < 4 * len(passage)
    )


def test_decodes_stored_token_ids_and_skips_unknown_ids(spark):
    token_ids = [[320, 49407, 5], [], [7, 99_999, 8]]
    rows = [
        *(
            (doc_id, np.array(ids, "<u4").tobytes())
            for doc_id, ids in enumerate(token_ids)
        ),
        (None, None),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id bigint, ids binary"),
        get_tokenizer_path(WORD_BPE),
    )
    assert [row.text for row in decoded_df.collect()] == [
        *reference_decode(WORD_BPE, token_ids),
        "",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", "a")]])
def test_input_without_text_yields_no_token_ids(spark, rows):
    actual = encode_documents(
        documents(spark, rows), get_tokenizer_path(WORD_BPE), decoded=True
    ).collect()
    assert sorted(actual) == [(row[0], b"", 0, "") for row in rows]
