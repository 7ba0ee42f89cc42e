"""Restore archived tables to the input formats that jobs expect, for backfills and replays."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from spate.operators.skew import spread
from spate.operators.tasks import map_partitions
from spate.runtime import get_shuffle_partitions
from spate.sources.files import Folder
from spate.sources.logs import Landing, write_json_lines

REPLAY_BATCHES = 3

_PIECE_BYTES = 2**20


def unpack_files(archive_df: DataFrame, output_path: str) -> int:
    """Write a table of ``file_path`` and ``file_bytes`` as files and return the number written.

    The files get new modification times. Where the original times matter, supply them in a manifest.
    Spark splits each file into chunks within the task that writes it, so Python never buffers a whole file.
    """
    target = Folder.at(archive_df.sparkSession, output_path)
    target.require_empty()
    target.system.create_dir(target.root)

    def write_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
        for path, num_remaining, first_chunk in chunks:
            with target.create(path) as stream:
                stream.write(first_chunk)
                for *_, chunk in islice(chunks, num_remaining):
                    stream.write(chunk)
            yield (path,)

    chunks_df = (
        spread(archive_df.select("file_path", "file_bytes"), "file_path")
        .selectExpr(
            "*",
            f"int(greatest(length(file_bytes) - 1, 0) DIV {_PIECE_BYTES}) AS further",
        )
        .selectExpr("*", "explode(sequence(0, further)) AS piece")
        .withColumn(
            "file_bytes",
            substring("file_bytes", col("piece") * _PIECE_BYTES + 1, _PIECE_BYTES),
        )
    )
    return map_partitions(
        chunks_df.select("file_path", "further", "file_bytes"),
        write_chunks,
        "file_path string",
    ).count()


def write_replay_files(
    df: DataFrame, output_path: str, file_format: str = "parquet"
) -> Landing:
    """Distribute rows round-robin across files, so that a stream reads them out of order over several micro-batches."""
    files_per_batch = math.ceil(
        get_shuffle_partitions(df.sparkSession) / REPLAY_BATCHES
    )
    repartitioned_df = df.repartition(files_per_batch * REPLAY_BATCHES)
    if file_format == "json":
        write_json_lines(repartitioned_df, output_path)
    else:
        repartitioned_df.write.format(file_format).save(output_path)
    return Landing(output_path, file_format, files_per_batch)
