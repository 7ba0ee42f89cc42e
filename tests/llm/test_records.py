"""Test token record round trips, the on-disk format and corruption detection."""

import struct
import zlib
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from spate.llm.records import encode_record, iter_payloads, read_records, write_records
from spate.llm.vocabulary import get_tokenizer_path
from spate.sources.files import Folder
from tests.llm.brute import id_order
from tests.llm.corpus import (
    WORD_BPE,
    documents,
    unpack_token_ids,
    sorted_rows,
    reference_encode,
    edge_case_rows,
    edge_case_texts,
)

ROWS = [
    (doc_id, text, "a") for doc_id, text in enumerate(edge_case_texts(200))
] + edge_case_rows()


@pytest.fixture
def dataset(spark, settings, tmp_path):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_records(
        documents(spark, ROWS), str(tmp_path), get_tokenizer_path(WORD_BPE), end_id=1
    )
    return tmp_path


def test_record_has_length_prefix_and_two_masked_checksums():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    assert encode_record(b"abc") == struct.pack("<Q", 3) + masked_crc(
        struct.pack("<Q", 3)
    ) + b"abc" + masked_crc(b"abc")


def test_detects_bit_flips_and_truncation():
    record = encode_record(b"payload")
    for offset in range(1, len(record)):
        # Simulate corruption by truncating the record or flipping one bit.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                list(iter_payloads(corrupted))


def test_records_round_trip_in_order(spark, dataset):
    actual = read_records(spark, str(dataset)).collect()
    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(ROWS, reference_encode(WORD_BPE, [row[1] for row in ROWS]))
    ]
    assert sorted_rows(
        (row.doc_id, unpack_token_ids(row.ids)) for row in actual
    ) == sorted_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in ROWS), key=id_order
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]

    raw_records = b"".join(
        file.read_bytes() for file in sorted((dataset / "records").iterdir())
    )
    assert [list(payload[1:].cast("H")) for payload in iter_payloads(raw_records)] == [
        unpack_token_ids(row.ids) for row in actual
    ]


def test_shuffled_reads_are_deterministic_per_seed_and_skip_orphan_files(
    spark, dataset
):
    (dataset / "records" / "0000000-000000-lost.rec").write_bytes(
        encode_record(b"\x02\x01\x00")[:-2]
    )
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, str(dataset), seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed
    assert unshuffled != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_task_retry_after_file_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_write = Folder.write

    def write_then_fail_first_attempt(folder, name, content):
        original_write(folder, name, content)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    monkeypatch.setattr(Folder, "write", write_then_fail_first_attempt)
    index_df = write_records(
        documents(spark, ROWS[:50]),
        str(tmp_path),
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    assert (
        len(list((tmp_path / "records").iterdir()))
        > index_df.select("file").distinct().count()
    )
    assert [row.doc_id for row in read_records(spark, str(tmp_path)).collect()] == list(
        range(50)
    )


def test_read_fails_on_truncated_file_and_write_fails_on_existing_dataset(
    spark, dataset
):
    next((dataset / "records").iterdir()).write_bytes(b"")
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, str(dataset)).collect()
    with pytest.raises(FileExistsError):
        write_records(
            documents(spark, ROWS), str(dataset), get_tokenizer_path(WORD_BPE), end_id=1
        )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_records(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_BPE), end_id=1
    )
    assert read_records(spark, str(tmp_path)).count() == 0
