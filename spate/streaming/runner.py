"""Run a streaming query with exactly-once semantics.

Spark's checkpoint records the input of each micro-batch and replays any batch that was interrupted.
Each batch writes one journal entry numbered with its batch id, so a replay of a committed batch is
skipped and an uncommitted attempt is never read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spate.runtime import materialize, get_shuffle_partitions, temporary_settings
from spate.sources.files import Folder
from spate.sources.journal import Journal

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_micro_batches(
    stream_df: DataFrame,
    journal: Journal,
    process_batch: Callable[[DataFrame, Folder, int], None],
    trigger_interval: str | None,
) -> None:
    """Call ``process_batch(batch_df, entry, batch_id)`` once per micro-batch, resuming from the checkpoint.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped. Otherwise it
    terminates after processing the files available at the start. The output mode is ``update``, so for
    an aggregation each batch contains only the groups that changed.
    """
    spark = journal.spark
    checkpoint = journal.folder / "checkpoint"
    if journal.entries() and not checkpoint.exists():
        # Batch ids would restart from 0, so new batches would be skipped as already committed.
        raise FileExistsError(
            f"{journal.folder.uri} holds results but no checkpoint of a stream."
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compute the batch exactly once, even if it is skipped, because that is what updates the state store.
        batch_df = materialize(batch_df)
        if batch_id >= journal.next_number():
            # Streaming disables adaptive query execution; restore it because the batch needs it to split skewed keys.
            with temporary_settings(
                batch_df.sparkSession,
                {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
            ):
                with journal.entry(batch_id) as entry:
                    process_batch(batch_df, entry, batch_id)

    # Keep state on disk (RocksDB) rather than on the heap, unless the session configures its own state store.
    state_store_conf = {
        key: spark.conf.get(key, None) or default
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.uri
    )
    with temporary_settings(
        spark,
        state_store_conf
        | {"spark.sql.shuffle.partitions": get_shuffle_partitions(spark)},
    ):
        query = writer.foreachBatch(on_batch).trigger(**trigger).start()
    query.awaitTermination()
