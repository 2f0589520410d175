"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes new Parquet directories, then commits a versioned JSON manifest listing the directories of each
table. Until then, readers see the previous snapshot, so a job that fails at any point can safely be rerun.
Data is never overwritten or deleted. A store supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.files import Location
from farelens.sources.tables import create_empty_df, write_parquet

_MIXED_PARTITION = "mixed"
MAX_LOOSE_FOLDERS = 8


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    `period` is a SQL expression for the partition date, such as the month of departure. Each partition has
    its own directory, so an update only reads and rewrites the affected partitions.
    `sorted_by` is the sort order within a partition's files. Rows are deduplicated by `key`, keeping the last
    one appended. If that row fails the `present` predicate, it is a tombstone and the key is deleted.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    period: str | None = None
    sorted_by: tuple[str, ...] = ()
    present: str = "true"

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in `df`. They are dates, so there are few enough to collect."""
        return [
            row[0]
            for row in df.selectExpr(f"string({self.period})").distinct().collect()
        ]


class Snapshot:
    """A store's tables and `marks` (key-value metadata, such as a stream's last batch ID) at one version."""

    def __init__(self, store: "Store", version: int):
        self.spark = store.spark
        self.version = version
        self._store = store
        manifest = json.loads(store.manifest(version).read_text()) if version else {}
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._tables: dict[str, list[dict[str, str]]] = manifest.get("tables", {})

    def folders(
        self, table: Table, periods: Collection[str] | None = None
    ) -> list[str]:
        """Return the Parquet directories of the given partitions, plus all unpartitioned appends."""
        entries = self._tables.get(table.name, [])
        matching_entries = [
            entry
            for entry in entries
            if periods is None or entry["period"] in (_MIXED_PARTITION, *periods)
        ]
        return [
            entry.get("external") or f"{self._store.root}/{entry['folder']}"
            for entry in matching_entries
        ]

    def periods(self, table: Table) -> list[str]:
        """Return the sorted partition values that have their own directory."""
        return sorted(
            {entry["period"] for entry in self._tables.get(table.name, [])}
            - {_MIXED_PARTITION}
        )

    def read(
        self,
        table: Table,
        periods: Collection[str] | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read `folders(table, periods)`, semi-joined to `only` if given. A table not yet written is empty."""
        delta_paths = self.folders(table, periods=[]) if table.key else []
        layers = [
            [path for path in self.folders(table, periods) if path not in delta_paths],
            *([path] for path in delta_paths),
        ]
        layer_dfs = [
            self._scan(table, layer).withColumn("_layer", F.lit(index))
            for index, layer in enumerate(layers)
            if layer
        ]
        empty_df = create_empty_df(self.spark, table.schema)
        df = reduce(DataFrame.unionByName, layer_dfs) if layer_dfs else empty_df
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        if len(layer_dfs) > 1:
            latest_values = F.max_by(
                F.struct(*(name for name in empty_df.columns if name not in table.key)),
                "_layer",
            )
            df = (
                df.groupBy(*table.key)
                .agg(latest_values.alias("_values"))
                .select(*table.key, "_values.*")
            )
        return df.filter(table.present).select(*empty_df.columns)

    def lookup(
        self, table: Table, df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return stored rows matching `df` on `keys` (default: the table key), pruning unrelated partitions."""
        periods = table.periods_of(df) if self.periods(table) else None
        return self.read(
            table, periods, only=df.select(*(keys or table.key)).distinct()
        )

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        managed_paths = [
            path for path in paths if path.startswith(f"{self._store.root}/")
        ]
        # Read each external path separately, as it may have its own partition layout.
        path_groups = [
            managed_paths,
            *([path] for path in sorted(set(paths) - set(managed_paths))),
        ]
        dfs = [
            self.spark.read.schema(table.schema).parquet(*group)
            for group in path_groups
            if group
        ]
        return reduce(DataFrame.unionByName, dfs)

    def unused_folders(self) -> list[str]:
        """List data directories this version does not reference: superseded, or written by a failed or running job."""
        unused_paths = []
        for table_name, entries in self._tables.items():
            table_dir = Location(self.spark, f"{self._store.root}/{table_name}")
            referenced_dirs = {
                entry["folder"].split("/")[1]
                for entry in entries
                if entry.get("folder", "").startswith(f"{table_name}/")
            }
            if table_dir.exists():
                unused_paths += [
                    f"{table_dir}/{dir_name}"
                    for dir_name in table_dir.names()
                    if dir_name not in referenced_dirs
                ]
        return unused_paths


class Transaction(Snapshot):
    """Staged changes for the next version. A transaction reads its own writes; others see them after `publish`."""

    def __init__(self, store: "Store", version: int):
        super().__init__(store, version)
        self._unchanged = self._manifest()

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data with a table in place, without copying or modifying it."""
        self._add(table, _MIXED_PARTITION, str(Location(self.spark, path)))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` as one unpartitioned directory and return the stored rows."""
        path = self._store.new_folder(table.name)
        stored_df = write_parquet(self._conform(table, df), path)
        self._add(table, _MIXED_PARTITION, path)
        return stored_df

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[str] | None = None
    ) -> None:
        """Replace the rows returned by `read(table, periods)` with `df`."""
        entries = self._tables.get(table.name, [])
        retained_entries = [
            entry
            for entry in entries
            if periods is not None
            and entry["period"] not in (_MIXED_PARTITION, *periods)
        ]
        self._tables[table.name] = retained_entries
        if table.period is None:
            self.append(table, df)
        else:
            self.file(table, df)

    def file(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` partitioned by period and return the stored rows."""
        path = self._store.new_folder(table.name)
        output_df = self._conform(table, df).withColumn("period", F.expr(table.period))
        output_df.sortWithinPartitions("period", *table.sorted_by).write.partitionBy(
            "period"
        ).parquet(path)
        for dir_name in Location(self.spark, path).names():
            if dir_name.startswith("period="):
                self._add(table, dir_name.removeprefix("period="), f"{path}/{dir_name}")
        return self.spark.read.schema(table.schema).parquet(path).drop("period")

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append `df` as a delta. Once deltas exceed `MAX_LOOSE_FOLDERS`, compact them into the affected partitions.

        Keyed tables are merged by key. For other tables, `condense` may aggregate the rows into an equivalent summary.
        """
        self.append(table, df)
        if len(self.folders(table, periods=[])) > MAX_LOOSE_FOLDERS:
            periods = table.periods_of(
                self._scan(table, self.folders(table, periods=[]))
            )
            merged_df = self.read(table, periods)
            self.replace(
                table,
                (condense(merged_df) if condense else merged_df).hint("rebalance"),
                periods,
            )

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another transaction has committed since this one began."""
        if self._manifest() != self._unchanged:
            self._store.manifest(self.version + 1).create_text(self._manifest())

    def _add(self, table: Table, period: str, path: str) -> None:
        """Add a manifest entry. Paths inside the store are relative, so that the store can be moved."""
        relative_path = path.removeprefix(f"{self._store.root}/")
        location = (
            {"external": path} if relative_path == path else {"folder": relative_path}
        )
        self._tables.setdefault(table.name, []).append({"period": period, **location})

    def _manifest(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, indent=1)

    def _conform(self, table: Table, df: DataFrame) -> DataFrame:
        fields = create_empty_df(self.spark, table.schema).dtypes
        return df.selectExpr(
            *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in fields)
        )


class Store:
    """The versioned tables under `root`. The directory is created by the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))

    def manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def new_folder(self, subdir: str) -> str:
        """Return a unique path under `subdir` in the store."""
        return f"{self.root}/{subdir}/{uuid4().hex}"

    def version(self) -> int:
        """Return the latest committed version, or 0. Versions are contiguous, so exponential search avoids a listing."""
        latest_version, step = 0, 1
        while step:
            if self.manifest(latest_version + step).exists():
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.version())

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        return self.snapshot().read(table, periods)

    def begin(self) -> Transaction:
        return Transaction(self, self.version())

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        txn = self.begin()
        yield txn
        txn.publish()
