"""Parquet tables with atomic replace-by-key writes on any Hadoop file system.

In-place partition overwrite is not enough for a monthly close: it is not atomic across tables, it cannot replace a
month with zero rows, and a job that fails midway has already destroyed the old data. Instead, every write goes to a
new batch directory and is committed by writing a small manifest that lists the active directories::

    <root>/batches/batch=<number>-<id>/table=<table>/<column>=<month>/   the new rows
    <root>/batches/batch=<number>-<id>/table=keys/<column>=<month>/      the keys they replace
    <root>/eras/<number>/<number>.json                                   the manifest

Months are ordinary Spark partitions, so partition pruning applies. A write only adds directories to the months it
changes, and a month that reaches ``max_batches`` batches is compacted without rewriting any other month. Directories
missing from the manifest are never read, and nothing is ever deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from profitloom.concurrency import run_concurrently
from profitloom.functions.sql import named_columns
from profitloom.skew import join_lookup
from profitloom.sources import hadoop

_KEYS = "keys"


class _PartitionWrite(NamedTuple):
    """The output of one batch for one table and month partition. ``month`` is empty in an unpartitioned store."""

    batch: str
    table: str
    month: str


class _Snapshot(NamedTuple):
    """Store state after commit ``number``. Base data applies until a reset, except in compacted (``folded``) months."""

    number: int = 0
    label: str = ""
    was_reset: bool = False
    folded: Sequence[str] = ()
    folders: Sequence[_PartitionWrite] = ()

    def batches_by_month(self) -> dict[str, set[str]]:
        batches = defaultdict(set)
        for partition in self.folders:
            batches[partition.month].add(partition.batch)
        return batches


class Store:
    """A set of tables that share a key and are updated in a single atomic commit.

    Args:
        spark: The Spark session.
        root: The store's root directory. It does not need to exist yet.
        key: Non-null columns, present in every table, that identify the rows to replace.
        schemas: The DDL schema of each table.
        base: Initial data for each table. It is never modified, so the store acts as a zero-copy clone of it.
        month: The date column in the key to partition by. If omitted, compaction rewrites entire tables.
        max_batches: The number of batches a month can accumulate before it is compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        schemas: Mapping[str, str],
        base: Mapping[str, DataFrame] | None = None,
        month: str | None = None,
        max_batches: int = 32,
    ):
        self.spark = spark
        self.root = root
        self.key = tuple(key)
        self.month = month
        self.max_batches = max_batches
        self.base = dict(base or {})
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        first_schema = next(iter(self.schemas.values()))
        self._layouts = self.schemas | {
            _KEYS: StructType([first_schema[column] for column in key])
        }

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        snapshot = self._contents()
        df = self._scan(table, snapshot.folders)
        has_base = table in self.base and self._base_counts(snapshot, "")
        if has_base:
            base_df = (
                self.base[table].to(self.schemas[table]).selectExpr("*", "'' AS batch")
            )
            df = df.unionByName(
                base_df.filter(f"NOT {self._in_months(snapshot.folded)}")
                if snapshot.folded
                else base_df
            )
        oldest_batch = {
            month: min(batches)
            for month, batches in snapshot.batches_by_month().items()
        }
        delta_partitions = [
            partition
            for partition in snapshot.folders
            if partition.batch > oldest_batch[partition.month]
            or (has_base and self._base_counts(snapshot, partition.month))
        ]
        if delta_partitions:
            latest_batch_df = (
                self._scan(_KEYS, delta_partitions)
                .groupBy(*self.key)
                .agg(*named_columns(owner="max(batch)"))
            )
            df = join_lookup(df, latest_batch_df, self.key, "left").filter(
                "owner IS NULL OR owner = batch"
            )
        return df.select(*self.schemas[table].names)

    def empty(self, table: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.range(1).limit(0).select().to(self._layouts[table])

    def replace(
        self, keys_df: DataFrame, tables: Mapping[str, DataFrame], label: str = ""
    ) -> None:
        """Replace or delete all rows for the given keys in every table. ``tables`` must contain only those keys."""
        batches_by_month = self._contents().batches_by_month()
        self._fold(
            [
                month
                for month, batches in batches_by_month.items()
                if len(batches) >= self.max_batches
            ]
        )
        snapshot = self._contents()
        self._commit(
            {**tables, _KEYS: keys_df}, snapshot._replace(label=label or snapshot.label)
        )

    def reset(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite every table in full."""
        self._commit(
            tables, self._contents()._replace(was_reset=True, folded=(), folders=())
        )

    def has_applied(self, label: str) -> bool:
        """Return whether the latest labeled commit has this label. Streams use this to skip replayed batches."""
        return self._contents().label == label

    def compact(self) -> None:
        """Compact every month spread across multiple batches or the base data, so that reads need no join."""
        snapshot = self._contents()
        batches_by_month = snapshot.batches_by_month()
        self._fold(
            [
                month
                for month, batches in batches_by_month.items()
                if len(batches) + self._base_counts(snapshot, month) > 1
            ]
        )

    def unused_folders(self) -> list[str]:
        """List obsolete or uncommitted directories, which a retention job can delete while no writer is running."""
        active_partitions = set(self._contents().folders)
        unused_paths = []
        active_batches = {partition.batch for partition in active_partitions}
        for name in hadoop.list_names(self.spark, f"{self.root}/batches"):
            if (batch := name.removeprefix("batch=")) in active_batches:
                unused_paths += [
                    self._path(partition)
                    for partition in self._folders_of(batch)
                    if partition not in active_partitions
                ]
            else:
                unused_paths.append(f"{self.root}/batches/{name}")
        return unused_paths

    def _base_counts(self, snapshot: _Snapshot, month: str) -> bool:
        return (
            bool(self.base) and not snapshot.was_reset and month not in snapshot.folded
        )

    def _in_months(self, months: Collection[str]) -> str:
        return (
            f"{self.month} IN ({', '.join(f'DATE {month!r}' for month in months)})"
            if self.month
            else "true"
        )

    def _fold(self, months: Collection[str]) -> None:
        if not months:
            return
        snapshot = self._contents()
        retained_partitions = [
            partition for partition in snapshot.folders if partition.month not in months
        ]
        tables = {
            table: self.read(table).filter(self._in_months(months))
            for table in self.schemas
        }
        if self.month:
            tables = {
                table: df.hint("rebalance", self.month) for table, df in tables.items()
            }
        self._commit(
            tables,
            snapshot._replace(
                folded=sorted({*snapshot.folded, *months}), folders=retained_partitions
            ),
        )

    def _path(self, partition: _PartitionWrite) -> str:
        table_path = (
            f"{self.root}/batches/batch={partition.batch}/table={partition.table}"
        )
        return (
            f"{table_path}/{self.month}={partition.month}"
            if partition.month
            else table_path
        )

    def _folders_of(self, batch: str) -> list[_PartitionWrite]:
        def list_partition_values(path: str) -> list[str]:
            return [
                name.partition("=")[2] for name in hadoop.list_names(self.spark, path)
            ]

        tables = [
            _PartitionWrite(batch, table, "")
            for table in list_partition_values(f"{self.root}/batches/batch={batch}")
        ]
        if not self.month:
            return tables
        return [
            table._replace(month=month)
            for table in tables
            for month in list_partition_values(self._path(table))
        ]

    def _scan(self, table: str, partitions: Sequence[_PartitionWrite]) -> DataFrame:
        paths = [
            self._path(partition)
            for partition in partitions
            if partition.table == table
        ]
        if not paths:
            return self.empty(table).selectExpr("*", "'' AS batch")
        schema = StructType(list(self._layouts[table])).add("batch", "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root}/batches")
            .parquet(*paths)
            .drop("table")
        )

    def _write(self, batch: str, table: str, df: DataFrame) -> None:
        df = df.to(self._layouts[table])
        writer = df.write
        if self.month:
            # Sort by key within each month so that filters on the shop can skip most of each file.
            writer = df.sortWithinPartitions(
                *dict.fromkeys([self.month, *self.key])
            ).write.partitionBy(self.month)
        writer.parquet(self._path(_PartitionWrite(batch, table, "")))

    def _lists(self) -> list[str]:
        """List the manifests in the latest ``eras`` subdirectory, oldest first. Rotation keeps this listing short."""
        for era in reversed(hadoop.list_names(self.spark, f"{self.root}/eras")):
            if names := hadoop.list_names(self.spark, f"{self.root}/eras/{era}"):
                return [f"{self.root}/eras/{era}/{name}" for name in names]
        return []

    def _contents(self) -> _Snapshot:
        if not (manifests := self._lists()):
            return _Snapshot()
        snapshot = _Snapshot(**json.loads(hadoop.read_text(self.spark, manifests[-1])))
        return snapshot._replace(
            folders=[_PartitionWrite(*partition) for partition in snapshot.folders]
        )

    def _commit(
        self, tables: Mapping[str, DataFrame], parent_snapshot: _Snapshot
    ) -> None:
        if missing_tables := self.schemas.keys() - tables.keys():
            raise ValueError(
                f"Every table of a store is written together; missing {sorted(missing_tables)}."
            )
        version = parent_snapshot.number + 1
        manifests = self._lists()
        batch = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        run_concurrently(
            self.spark,
            *(partial(self._write, batch, table, df) for table, df in tables.items()),
        )
        snapshot = parent_snapshot._replace(
            number=version, folders=[*parent_snapshot.folders, *self._folders_of(batch)]
        )
        manifest_dir = (
            manifests[-1].rpartition("/")[0]
            if 0 < len(manifests) < self.max_batches
            else f"{self.root}/eras/{version:08d}"
        )
        hadoop.write_text(
            self.spark,
            f"{manifest_dir}/{version:08d}.json",
            json.dumps(snapshot._asdict()),
        )
