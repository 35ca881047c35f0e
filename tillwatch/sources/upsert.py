"""Exactly-once upserts into plain Parquet tables, safe to interrupt and retry."""

import json
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright, zeroifnull
from pyspark.sql.types import StructType

from tillwatch.sources.files import join_path, exists, list_dir, read_text, write_text
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.parquet_tables import (
    rebalance_for_write,
    in_partitions,
    get_partition_values,
    write_table,
)
from tillwatch.sources.workspace import checkpoint

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class Partitioning(NamedTuple):
    """A partition column name and the expression that derives its date or numeric value from a row's key."""

    name: str
    value: Column


def id_block_partitioning(key: str) -> Partitioning:
    """Partition a table keyed by ID into at most 1,024 partitions.

    Blocks of about a million consecutive IDs share a partition, so a batch of recent IDs touches few partitions.
    """
    return Partitioning("id_block", pmod(shiftright(zeroifnull(key), 20), lit(1024)))


def merge_by_aggregation(keys: Sequence[str], measures: Sequence[Column]) -> MergeFn:
    """Return a merge function that aggregates stored and incoming rows by key."""
    return (
        lambda stored, changes: stored.unionByName(changes)
        .groupBy(*keys)
        .agg(*measures)
    )


def replace_all(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all stored rows. Intended for small, unpartitioned tables that every batch fully recomputes."""
    return changes


class UpsertTable:
    """A single-writer Parquet table, stored in `path/rows` and updated in numbered batches.

    A batch rewrites only the affected partitions. Merged rows are staged in `path/staged` and then copied
    into place, so a batch that fails during the copy can be recovered from staging. The batch ID is then
    committed to `path/applied`, and batches that are already committed are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ):
        self._spark = spark
        self._no_rows = create_literal_df(spark, [], schema)
        self._partition = (
            {partitioning.name: partitioning.value} if partitioning else {}
        )
        self._rows = join_path(path, "rows")
        self._staged = join_path(path, "staged")
        self._staged_for = join_path(self._staged, "_load")
        self._applied = join_path(path, "applied")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. The result is empty before the first batch."""
        if not exists(self._spark, self._applied):
            return self._no_rows
        df = self._files(self._rows)
        if partitions is not None:
            (partition_col,) = self._partition
            df = df.filter(in_partitions(partition_col, partitions))
        return df.select(self._no_rows.columns)

    def upsert(self, changes: DataFrame, merge_fn: MergeFn, batch_id: int) -> None:
        """Upsert a batch. `changes` has the table's columns and holds the result for this batch alone.

        `merge_fn` receives the stored rows of the affected partitions and must not leave any of them empty.
        """
        self._finish_staged_load()
        if self._is_applied(batch_id):
            return
        if not exists(self._spark, self._applied):
            self._write(changes, self._rows)
            self._note_applied(batch_id)
            return
        affected_partitions = None
        if self._partition:
            changes = checkpoint(changes)
            affected_partitions = get_partition_values(
                changes, *self._partition.values()
            )
        self._write(merge_fn(self.read(affected_partitions), changes), self._staged)
        write_text(self._spark, join_path(self._staged_for, str(batch_id)))
        self._finish_staged_load()

    def _finish_staged_load(self) -> None:
        for batch_id in map(int, list_dir(self._spark, self._staged_for)):
            if not self._is_applied(batch_id):
                write_table(
                    self._files(self._staged),
                    self._rows,
                    list(self._partition),
                    keep_others=True,
                )
                self._note_applied(batch_id)

    def _is_applied(self, batch_id: int) -> bool:
        return exists(self._spark, join_path(self._applied, str(batch_id)))

    def _note_applied(self, batch_id: int) -> None:
        write_text(self._spark, join_path(self._applied, str(batch_id)))

    def _files(self, path: str) -> DataFrame:
        return self._spark.read.schema(
            self._no_rows.withColumns(self._partition).schema
        ).parquet(path)

    def _write(self, df: DataFrame, path: str) -> None:
        df = df.to(self._no_rows.schema).withColumns(self._partition)
        partition_by = list(self._partition)
        write_table(rebalance_for_write(df, partition_by), path, partition_by)


class MergeOnReadTable:
    """A single-writer table, updated in numbered batches, whose write cost scales with the batch size.

    Suited to changes spread across all keys, where `UpsertTable` would rewrite every partition. Each batch adds
    a layer under `path/layers`. Layers are merged on read by `combine`, which must accept its own output as input.
    Layers of similar size are compacted, so the layer count and write amplification grow logarithmically with
    table size. A batch is committed atomically when its ID is recorded in `path/applied`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._combine = combine
        self._no_rows = create_literal_df(spark, [], schema)

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first batch. The DataFrame is valid until the next upsert."""
        return self._combined(list(self._layers()))

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch. `changes` holds the result for this batch alone, and batch IDs must be increasing."""
        if exists(self._spark, join_path(self._path, "applied", str(batch_id))):
            return
        layers = self._layers()
        used_names = set(layers)
        free_names = (name for name in map(str, count()) if name not in used_names)
        to_compact = [next(free_names)]
        total_rows = self._write(changes, to_compact[0])
        while layers and next(reversed(layers.values())) <= 2 * total_rows:
            name, row_count = layers.popitem()
            to_compact = [*to_compact, name]
            total_rows = total_rows + row_count
        name = to_compact[0] if len(to_compact) == 1 else next(free_names)
        layers[name] = (
            total_rows
            if len(to_compact) == 1
            else self._write(self._combined(to_compact), name)
        )
        write_text(
            self._spark,
            join_path(self._path, "contents", str(batch_id)),
            json.dumps(layers),
        )
        write_text(self._spark, join_path(self._path, "applied", str(batch_id)))

    def _layers(self) -> dict[str, int]:
        """Return the row count of each active layer, oldest and largest first. Other layer folders can be reused."""
        latest = max(
            list_dir(self._spark, join_path(self._path, "applied")),
            key=int,
            default=None,
        )
        return (
            {}
            if latest is None
            else json.loads(
                read_text(self._spark, join_path(self._path, "contents", latest))
            )
        )

    def _combined(self, layers: Sequence[str]) -> DataFrame:
        if not layers:
            return self._no_rows
        paths = (join_path(self._path, "layers", name) for name in layers)
        df = self._spark.read.schema(self._no_rows.schema).parquet(*paths)
        return df if len(layers) == 1 else self._combine(df).to(self._no_rows.schema)

    def _write(self, df: DataFrame, layer: str) -> int:
        write_table(df.to(self._no_rows.schema), join_path(self._path, "layers", layer))
        return self._combined([layer]).count()
