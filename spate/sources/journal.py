"""Crash-safe incremental outputs, committed once per job run or micro-batch."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spate.operators.columns import named_aggregates
from spate.runtime import materialize, get_shuffle_partitions, generate_unique_name
from spate.sources.files import Folder

_PARTITIONS_PER_TASK = 2


class Journal:
    """A commit log of numbered entries, each a folder of named datasets that is committed atomically.

    An attempt at entry 7 writes under ``entries/00000007-<attempt>/`` and commits by creating the
    empty marker file ``commits/00000007-<attempt>``. Uncommitted attempts are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder.at(spark, path)
        self._written: tuple[int, Folder] | None = None

    def entries(self) -> dict[int, Folder]:
        """Return the committed entries keyed by number, oldest first."""
        names = sorted(
            marker.base_name for marker in (self.folder / "commits").entries()
        )
        return {
            int(name.partition("-")[0]): self.folder / f"entries/{name}"
            for name in names
        }

    def last(self) -> tuple[int, Folder | None]:
        """Return the latest committed entry's number and folder. There is a single writer, so it is cached on commit."""
        return self._written or max(self.entries().items(), default=(-1, None))

    def next_number(self) -> int:
        """Return the number that follows the latest committed entry."""
        return self.last()[0] + 1

    @contextmanager
    def entry(self, entry_number: int | None = None) -> Iterator[Folder]:
        """Yield the output folder for ``entry_number`` (by default the next), and commit it unless the block raises."""
        entry_number = self.next_number() if entry_number is None else entry_number
        name = f"{entry_number:08d}-{generate_unique_name()}"
        yield self.folder / f"entries/{name}"
        self.folder.write(f"commits/{name}", b"")
        self._written = entry_number, self.folder / f"entries/{name}"

    def read(self, dataset: str, schema: str) -> DataFrame:
        """Read one Parquet dataset, including its subfolders, from all committed entries."""
        paths = [(entry / dataset).uri for entry in self.entries().values()]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class KeyedTable:
    """A merge-on-read table with one row per key, stored in a journal as per-batch changes hash-partitioned by key.

    ``combine`` maps each non-key column to the SQL aggregate that merges a key's changes; it may
    use ``version``, the number of the entry that wrote them. As in an LSM tree, an upsert appends a *run*
    to the partitions containing its keys, and neither reads nor writes the others. When a partition has
    ``fan_in`` runs at one level they are compacted into one run at the next, so write amplification is logarithmic.
    ``num_partitions`` is fixed by the first upsert, and by default is proportional to the cluster size.
    """

    def __init__(
        self,
        journal: Journal,
        schema: str,
        keys: list[str],
        combine: dict[str, str],
        num_partitions: int | None = None,
        fan_in: int = 8,
    ):
        self.journal = journal
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self._keys = keys
        self._combine = combine
        self._parts = num_partitions or _PARTITIONS_PER_TASK * get_shuffle_partitions(
            journal.spark
        )
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the table as of the latest committed entry."""
        return self._merged(self.changes())

    def changes(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows of all partitions, or only of those that the keys in ``keys_df`` hash to."""
        runs = self._runs()
        partitions = (
            range(len(runs)) if keys_df is None else self._parts_of(keys_df, len(runs))
        )
        return self._scan(
            [path for partition in partitions for path, _ in runs[partition]]
        )

    def upsert(self, updates_df: DataFrame, entry: Folder, entry_number: int) -> None:
        """Upsert ``updates_df`` as part of the open journal entry ``entry_number``, compacting runs as needed."""
        version_expr = f"{entry_number}L AS version"
        runs = self._runs()
        paths_to_compact = []
        updates_df = materialize(updates_df.selectExpr("*", version_expr))
        for partition in self._parts_of(updates_df, len(runs)):
            level = 0
            while (
                sum(run_level == level for _, run_level in runs[partition])
                == self._fan_in - 1
            ):
                paths_to_compact += [
                    path for path, run_level in runs[partition] if run_level == level
                ]
                level += 1
            path = f"{entry.uri.removeprefix(f'{self.journal.folder.uri}/')}/rows/part={partition}"
            runs[partition] = [
                *(run for run in runs[partition] if run[1] >= level),
                (path, level),
            ]
        merged_df = self._merged(
            updates_df.unionByName(self._scan(paths_to_compact))
        ).selectExpr("*", version_expr)
        partitioned_df = merged_df.withColumn("part", self._part(len(runs))).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet((entry / "rows").uri)
        entry.write("runs.json", json.dumps(runs).encode())

    def _runs(self) -> list[list[tuple[str, int]]]:
        """Return the path and compaction level of every run, grouped by partition."""
        _, entry = self.journal.last()
        return (
            [[] for _ in range(self._parts)]
            if entry is None
            else json.loads(entry.read("runs.json"))
        )

    def _part(self, num_partitions: int) -> Column:
        key_cols = [col(key).cast(self._schema[key].dataType) for key in self._keys]
        return pmod(xxhash64(*key_cols), lit(num_partitions))

    def _parts_of(self, df: DataFrame, num_partitions: int) -> list[int]:
        return [
            partition
            for (partition,) in df.select(self._part(num_partitions))
            .distinct()
            .collect()
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        uris = [(self.journal.folder / path).uri for path in paths]
        return self.journal.spark.read.schema(self._schema).parquet(
            *uris, recursiveFileLookup=True
        )

    def _merged(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self._keys).agg(*named_aggregates(**self._combine))
