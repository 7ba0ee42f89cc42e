"""File-based sources: JSON Lines request logs and landing folders for streaming input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from spate.sources import schemas

# Spark writes timestamps with only millisecond precision by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# By default a file stream ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_LOG_LINE_SCHEMA = f"{schemas.REQUESTS}, damaged string"


class Landing(NamedTuple):
    """A landing folder for files of one ``format``, with a limit on the files read per micro-batch.

    ``repeats_within``, such as ``"7 days"``, is the deduplication window: the producer guarantees that no
    duplicate arrives later than this after a row was first read. Without it, every id stays in state indefinitely.
    """

    folder: str
    format: str = "parquet"
    files_per_batch: int = 1000
    repeats_within: str | None = None

    def stream(self, spark: SparkSession, schema: str, **options: str) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in the folder or its subfolders."""
        return (
            spark.readStream.format(self.format)
            .schema(schema)
            .options(
                maxFilesPerTrigger=self.files_per_batch,
                recursiveFileLookup=True,
                maxFileAge=_MAX_FILE_AGE,
                **options,
            )
            .load(self.folder)
        )

    def requests(self, spark: SparkSession) -> DataFrame:
        """Return a stream of raw requests, in the same format as :func:`read_requests`."""
        return _to_raw_requests(
            self.stream(spark, _LOG_LINE_SCHEMA, columnNameOfCorruptRecord="damaged")
        )

    def without_repeats(self, stream_df: DataFrame, *key_cols: str) -> DataFrame:
        """Deduplicate a stream on ``key_cols``, keeping the first row per key. Late data is never dropped."""
        if self.repeats_within is None:
            return stream_df.dropDuplicates(list(key_cols))
        # The watermark is on processing time, not event time, so it only expires state and never drops late rows.
        watermarked_df = stream_df.withColumn(
            "read_at", current_timestamp()
        ).withWatermark("read_at", self.repeats_within)
        return watermarked_df.dropDuplicatesWithinWatermark(list(key_cols)).drop(
            "read_at"
        )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw requests from a folder of JSON Lines logs.

    A line that is malformed or has no id gets a null id and URL path, so it is rejected downstream.
    A malformed line keeps its raw text as its body.
    """
    return _to_raw_requests(
        spark.read.schema(_LOG_LINE_SCHEMA).json(
            path, columnNameOfCorruptRecord="damaged"
        )
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows to a new folder as JSON Lines, with microsecond-precision timestamps."""
    df.write.json(path, timestampFormat=_TIMESTAMP_FORMAT)


def _to_raw_requests(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(
        "if(damaged IS NULL, request_id, NULL) AS request_id",
        "received_at",
        "if(damaged IS NULL AND request_id IS NOT NULL, url_path, NULL) AS url_path",
        "coalesce(damaged, body_json) AS body_json",
    )
