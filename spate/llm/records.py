"""Token ids stored as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a folder with record files under ``records/`` and the Parquet table ``index``. Each
document is one record, and all integers are little-endian::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

The payload is one byte giving the id width (2 or 4 bytes), followed by the ids. Checksums are
masked because a plain CRC detects errors poorly in data that contains embedded CRCs.

Each task attempt writes uniquely named files, and only files listed in the index belong to the dataset.
The index is written last, so a lost executor or cancelled job never exposes a partial dataset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from spate.kernels.ragged import sizes_to_offsets, run_start_mask
from spate.llm.arrays import to_binary_array, slice_by_size
from spate.llm.documents import DOCUMENT_KEY, doc_id, select_with_document_key, text
from spate.llm.ordering import with_prefix_sum
from spate.llm.vocabulary import Vocabulary
from spate.runtime import (
    materialize,
    get_shuffle_partitions,
    generate_unique_name,
    write_table,
)
from spate.sources.files import Folder

_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, size bigint, n_tokens bigint"
)
_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
# The constant that log and record formats conventionally add to the rotated CRC to mask it.
_CRC_MASK_DELTA = 0xA282EAD8
_READ_BATCH_BYTES = 8 * 2**20


def encode_record(payload: bytes) -> bytes:
    """Encode a payload as a length-prefixed, checksummed record."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return length + _masked_crc(length) + payload + _masked_crc(payload)


def iter_payloads(data: bytes) -> Iterator[memoryview]:
    """Yield the payloads of consecutive records. Raises ValueError if a record is truncated or corrupt."""
    remaining = memoryview(data)
    while remaining:
        length, remaining = _read_verified(remaining, _LENGTH_BYTES)
        payload, remaining = _read_verified(remaining, int.from_bytes(length, "little"))
        yield payload


def write_records(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id``, to the new folder ``path`` and return the index.

    Read in file name order, records are sorted by ascending ``doc_id``, with nulls last and ties broken
    by text hash. Null or empty text produces a record containing only ``end_id``. The index has
    ``doc_id``, the record's ``file``, its ``offset`` and ``size`` in bytes, ``n_tokens``, and ``start``,
    the total number of tokens in all preceding records.
    """
    folder = Folder.at(documents.sparkSession, path)
    folder.require_empty()
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    id_width = vocabulary.id_type.itemsize

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            file_name = f"records/{TaskContext.get().partitionId():07d}-{batch_index:06d}-{generate_unique_name()}.rec"
            ids = vocabulary.encode(batch["text"], end_id)
            records = [
                encode_record(bytes([id_width]) + sequence.as_py()) for sequence in ids
            ]
            folder.write(file_name, b"".join(records))
            sizes = np.array([len(record) for record in records], np.int64)
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // id_width
            columns = [
                batch["doc_id"],
                pa.repeat(file_name, len(batch)),
                sizes_to_offsets(sizes)[:-1],
                sizes,
                n_tokens,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "file", "offset", "size", "n_tokens"]
            )

    sorted_df = (
        select_with_document_key(documents, doc_id(), text())
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    index_df = materialize(sorted_df.mapInArrow(write_batches, _INDEX_SCHEMA))
    return write_table(
        with_prefix_sum(index_df, "start", "n_tokens", ["file", "offset"]),
        (folder / "index").uri,
    )


def read_records(spark: SparkSession, path: str, seed: int | None = None) -> DataFrame:
    """Read a dataset in stored order, or shuffled by ``seed``, verifying every checksum.

    Returns ``doc_id``, ``start`` and ``ids`` (little-endian uint32 values, as bytes). Only the index
    is sorted; tasks then seek to their records and coalesce adjacent records into a single read.
    """
    folder = Folder.at(spark, path)

    def read_sequences(entries: pa.RecordBatch) -> Iterator[np.ndarray]:
        files = entries["file"].to_numpy(zero_copy_only=False)
        offsets = entries["offset"].to_numpy()
        bounds = sizes_to_offsets(entries["size"].to_numpy())
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(files, offsets - bounds[:-1])), len(files)]
        ):
            with folder.open(files[start]) as stream:
                data = stream.read_at(bounds[stop] - bounds[start], offsets[start])
            if len(data) < bounds[stop] - bounds[start]:
                raise ValueError(
                    f"{files[start]} is damaged: it is shorter than the index says."
                )
            yield from (
                np.frombuffer(payload[1:], f"<u{payload[0]}")
                for payload in iter_payloads(data)
            )

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["size"].to_numpy(), _READ_BATCH_BYTES):
                sequences = list(read_sequences(batch[chunk]))
                ids = to_binary_array(
                    np.concatenate(sequences, dtype="<u4"),
                    sizes_to_offsets([len(seq) for seq in sequences]),
                )
                yield batch[chunk].select(["doc_id", "start"]).append_column("ids", ids)

    index_df = spark.read.schema(f"{_INDEX_SCHEMA}, start bigint").parquet(
        (folder / "index").uri
    )
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    sorted_df = index_df.repartitionByRange(
        get_shuffle_partitions(spark), sort_key
    ).sortWithinPartitions(sort_key)
    return sorted_df.mapInArrow(read_batches, "doc_id bigint, start bigint, ids binary")


def _read_verified(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    """Verify the first ``size`` bytes, and return them along with the data after their checksum."""
    if data[size : size + _CHECKSUM_BYTES] != _masked_crc(data[:size]):
        raise ValueError("A record is damaged: its checksum does not match.")
    return data[:size], data[size + _CHECKSUM_BYTES :]


def _masked_crc(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) % 2**32).to_bytes(
        _CHECKSUM_BYTES, "little"
    )
