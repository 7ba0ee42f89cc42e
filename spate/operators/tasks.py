"""Apply NumPy kernels to rows that each hold a bounded-size raster chunk.

Rows are sent to Python in Arrow batches. A row is a block, a tile or a file, never a single cell, so
Python call overhead is amortized over at least a thousand cells. A worker holds several copies of a batch,
and each Python operator in each running task has its own worker, so input and output batches are kept small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spate.runtime import limit_arrow_batches

_BATCH_BYTES = 2 * 2**20
_SCALAR_BYTES = 64


def map_rows(
    df: DataFrame,
    kernel: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Flat-map each row to the tuples that ``kernel(*input_cols)`` yields, prefixed with ``passthrough_cols``.

    ``output_schema`` is the DDL schema of the yielded tuples. Values are converted as in :func:`map_partitions`.
    """
    schema = StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(output_schema).fields
    )
    selected_cols = list(dict.fromkeys([*passthrough_cols, *input_cols]))
    input_indices = [selected_cols.index(name) for name in input_cols]
    num_passthrough = len(passthrough_cols)

    def apply_kernel(partition: Iterator[tuple]) -> Iterator[tuple]:
        for row in partition:
            for result in kernel(*[row[index] for index in input_indices]):
                yield (*row[:num_passthrough], *result)

    return map_partitions(df.select(*selected_cols), apply_kernel, schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream the rows of each partition, as tuples, through ``kernel``.

    Numeric arrays are passed in and returned as NumPy arrays, with NaN for null. Structs are tuples.
    Input and output batches are bounded in size, regardless of partition size or how many rows the kernel
    yields; an oversized row is never split. As a side effect, this lowers the session's Arrow batch size limit.
    """
    limit_arrow_batches(df.sparkSession, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(*map(_from_arrow, batch.columns))
        )
        buffer, buffered_bytes = [], 0
        for result in kernel(rows):
            buffer.append(tuple(map(_copy_if_view, result)))
            buffered_bytes += sum(map(_size, result))
            if buffered_bytes >= _BATCH_BYTES:
                yield _to_arrow(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _to_arrow(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _from_arrow(values: pa.Array) -> Sequence:
    if pa.types.is_struct(values.type):
        entries = list(zip(*map(_from_arrow, values.flatten())))
    elif pa.types.is_list(values.type):
        is_numeric = pa.types.is_floating(
            values.type.value_type
        ) or pa.types.is_integer(values.type.value_type)
        flat = (
            values.values.to_numpy(zero_copy_only=False)
            if is_numeric
            else _from_arrow(values.values)
        )
        offsets = values.offsets.to_pylist()
        entries = [flat[start:stop] for start, stop in zip(offsets, offsets[1:])]
    else:
        return values.to_pylist()
    if values.null_count:
        return [
            entry if is_valid else None
            for entry, is_valid in zip(entries, values.is_valid().to_pylist())
        ]
    return entries


def _to_arrow(results: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        _to_arrow_array(values, field.type)
        for values, field in zip(zip(*results), schema)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if not all(
        isinstance(value, np.ndarray) and value.dtype.kind == "f" for value in values
    ):
        return pa.array(values, kind, from_pandas=True)
    # Build the validity bitmap directly: cells dominate the output, and Arrow would check each one for NaN in turn.
    flat = np.concatenate(values, dtype=kind.value_type.to_pandas_dtype())
    buffers = [
        pa.py_buffer(np.packbits(~np.isnan(flat), bitorder="little")),
        pa.py_buffer(flat),
    ]
    offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.Array.from_buffers(kind.value_type, len(flat), buffers), kind
    )


def _copy_if_view(value: object) -> object:
    """Copy a NumPy view so that it does not keep its whole base raster or batch in memory while buffered."""
    return (
        value.copy()
        if isinstance(value, np.ndarray) and value.base is not None
        else value
    )


def _size(value: object) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, list | tuple):
        return _SCALAR_BYTES + sum(map(_size, value))
    return len(value) if isinstance(value, bytes | str) else _SCALAR_BYTES
