"""Layers stored as bucketed Spark tables, so that joins shuffle only the lookup rows and not the layer.

A catalog clusters neighbouring blocks, which suits queries over a few areas. Point or tile lookups
spread across a layer would shuffle most of it on every join. Here it is shuffled once, at write
time: blocks are bucketed by parcel key, and each later join shuffles only the other side.

::

    blocks/*.parquet     one file per bucket
    layer.json           grid, bounds, bucket count and source fingerprint (stamp); written last
"""

from __future__ import annotations

import json
import math
from dataclasses import astuple
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from spate.functions.summary import with_summary
from spate.grid import BLOCK_KEY, Grid
from spate.layer import PARCEL_KEY, Layer, parcel_key
from spate.pruning import BlockBounds
from spate.runtime import (
    get_shared_folder,
    get_shuffle_partitions,
    generate_unique_name,
)
from spate.sources.dataset import MAP_LAYER, Dataset
from spate.sources.files import Folder, exists

_METADATA_FILE = "layer.json"
_BUCKET_BYTES = 2**29
_ROW_GROUP_BYTES = 8 * 2**20
# A key with fewer rows than this cannot cause a straggler task, regardless of its share of the total.
_MIN_HOT_KEY_ROWS = 2**12


class BucketedLayer(Layer):
    """A layer whose rows are already partitioned by parcel key when read."""

    def __init__(
        self, grid: Grid, rows: DataFrame, bounds: list[BlockBounds], buckets: int
    ):
        super().__init__(grid, rows, bounds)
        self.buckets = buckets

    def by_parcel(self) -> DataFrame:
        """Return the blocks with their :attr:`parcel_key` columns, without repartitioning."""
        return self.rows.drop("summary")

    def _part(self, rows: DataFrame, bounds: list[BlockBounds]) -> Layer:
        return BucketedLayer(self.grid, rows, bounds, self.buckets)

    def _merge(
        self,
        rows: DataFrame,
        columns: list[str],
        how: str,
        counts: DataFrame | None,
        salts: Column | None,
    ) -> DataFrame:
        """Join ``rows`` to their parcel's bucket. Blocks are shuffled only for parcels too skewed for one task."""
        hot_parcels = self._hot_parcels(
            rows.withColumn("count", lit(1)) if counts is None else counts
        )
        if not hot_parcels:
            return self._in_place(rows, columns, how)
        is_hot = _parcel_hash(self.parcel_key).isin(
            [parcel.hash for parcel in hot_parcels]
        )
        # A filter on the stored column lets Parquet skip row groups; a filter on the hash does not.
        pushdown_filter = col("parcel_col").isin(
            [parcel.parcel_col for parcel in hot_parcels]
        )
        hot_layer = Layer(
            self.grid, self.rows.where(pushdown_filter & is_hot), self.bounds
        )
        hot_joined_df = hot_layer._merge(
            rows.where(is_hot), columns, how, counts, salts
        )
        return self._in_place(rows.where(~is_hot), columns, how).unionByName(
            hot_joined_df
        )

    def _in_place(self, rows: DataFrame, columns: list[str], how: str) -> DataFrame:
        key_aliases = {
            name: f"stored_{name}" for name in (*self.parcel_key, *BLOCK_KEY)
        }
        stored_df = self.rows.select(*PARCEL_KEY, *columns).withColumnsRenamed(
            key_aliases
        )
        # Spark uses bucketing only if the join keys equal the bucket columns, so match blocks with a non-equi condition.
        conditions = [f"{name} = stored_{name}" for name in self.parcel_key]
        conditions += [f"{name} - stored_{name} = 0" for name in BLOCK_KEY]
        joined_df = rows.withColumns(parcel_key()).join(
            stored_df.hint("merge"), expr(" AND ".join(conditions)), how
        )
        return joined_df.select(
            *self.key,
            *[name for name in [*rows.columns, *columns] if name not in self.key],
        )

    def _hot_parcels(self, counts: DataFrame) -> list:
        """Return the parcels with more rows than the average bucket; there are always fewer of these than buckets."""
        parcel = struct(
            _parcel_hash(self.parcel_key).alias("hash"),
            parcel_key()["parcel_col"].alias("parcel_col"),
        )
        sizes_df = (
            counts.select(parcel.alias("parcel"), "count")
            .rollup("parcel")
            .agg(F.sum("count").alias("size"))
        )
        largest = (
            sizes_df.orderBy(desc("size"), asc_nulls_first("parcel"))
            .limit(self.buckets)
            .collect()
        )
        return [
            row.parcel
            for row in largest[1:]
            if row.size > max(largest[0].size / self.buckets, _MIN_HOT_KEY_ROWS)
        ]


def open_lookup_layer(dataset: Dataset, name: str) -> Layer:
    """Open a dataset's current layer in a form that scattered lookups can join without shuffling it.

    Uses the dataset's bucketed copy, unless the source table has changed since it was written. Otherwise a
    table that is too large to broadcast is bucketed in the shared folder, once per source fingerprint.
    """
    spark = dataset.spark
    bucketed_path = f"{dataset.folder}/{name}_buckets"
    if has_bucketed_layer(spark, bucketed_path):
        stored_stamp = _read_metadata(Folder.at(spark, bucketed_path)).get("stamp")
        if stored_stamp is None or dataset.stamp(name) in (stored_stamp, None):
            return open_bucketed_layer(spark, bucketed_path)
    read_layer = dataset.pyramid if name == MAP_LAYER else dataset.layer
    if (layer := read_layer(name)).fits_broadcast:
        return layer

    # Each attempt writes to its own folder, so interrupted or concurrent runs do not conflict.
    cache_key = f"{dataset.folder} {name} {dataset.stamp(name)}"
    cache_folder = (
        Folder.at(spark, get_shared_folder(spark)) / f"buckets-{_digest(cache_key)}"
    )
    for attempt_uri in sorted(
        (cache_folder / entry.base_name).uri for entry in cache_folder.entries()
    ):
        if has_bucketed_layer(spark, attempt_uri):
            return open_bucketed_layer(spark, attempt_uri)
    # List the source files again, so that the copy is never older than its fingerprint.
    return write_bucketed_layer(
        read_layer(name), (cache_folder / generate_unique_name()).uri
    )


def write_bucketed_layer(
    layer: Layer, folder: str, buckets: int | None = None, stamp: str | None = None
) -> BucketedLayer:
    """Write a bucketed snapshot of a layer or pyramid to an empty folder. Later source changes do not affect it.

    Defaults to one bucket per shuffle partition, or more if buckets would exceed 512 MB each. Pass the
    source table's :meth:`Dataset.stamp` so that :func:`open_lookup_layer` can detect a stale copy.
    """
    spark = layer.spark
    target = Folder.at(layer.spark, folder)
    target.require_empty()
    if buckets is None:
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = min(
            max(get_shuffle_partitions(spark), math.ceil(layer.size / _BUCKET_BYTES)),
            max_buckets,
        )
    rows = with_summary(layer.blocks.withColumns(parcel_key()))
    table_name = f"layer_{generate_unique_name()}"
    (
        rows.repartition(buckets, *layer.parcel_key)
        .write.bucketBy(buckets, *layer.parcel_key)
        .sortBy(*layer.parcel_key)
        .options(
            path=(target / "blocks").uri, **{"parquet.block.size": _ROW_GROUP_BYTES}
        )
        .saveAsTable(table_name, format="parquet")
    )
    metadata = {
        "table": table_name,
        "schema": rows.schema.toNullable().toDDL(),
        "key": layer.parcel_key,
        "buckets": buckets,
        "grid": None if layer.is_pyramid else astuple(layer.grid),
        "bounds": layer.bounds,
        "stamp": stamp,
    }
    target.publish(_METADATA_FILE, json.dumps(metadata).encode())
    return BucketedLayer(layer.grid, spark.table(table_name), layer.bounds, buckets)


def has_bucketed_layer(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a completed :func:`write_bucketed_layer` output."""
    return exists(spark, f"{folder}/{_METADATA_FILE}")


def open_bucketed_layer(spark: SparkSession, folder: str) -> BucketedLayer:
    """Open a layer written by :func:`write_bucketed_layer`, from any session and even if the folder has moved.

    Spark reads bucketing metadata only from its table catalog, so the files are registered as an external table.
    """
    source = Folder.at(spark, folder)
    metadata = _read_metadata(source)
    bucket_columns = ", ".join(metadata["key"])
    buckets = metadata["buckets"]
    table_name = f"{metadata['table']}_{_digest(source.uri)}"
    location = (source / "blocks").uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({metadata['schema']}) USING parquet"
        f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    grid = Grid(*metadata["grid"]) if metadata["grid"] else Grid.map(col("zoom"))
    return BucketedLayer(
        grid,
        spark.table(table_name),
        [BlockBounds(*box) for box in metadata["bounds"]],
        buckets,
    )


def _read_metadata(folder: Folder) -> dict:
    return json.loads(folder.read(_METADATA_FILE))


def _digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=8).hexdigest()


def _parcel_hash(key_columns: list[str]) -> Column:
    """Hash the parcel key derived from a row's block key. Null keys also get a non-null hash."""
    return xxhash64(
        *[col(name).cast("int") for name in key_columns[:-2]], *parcel_key().values()
    )
