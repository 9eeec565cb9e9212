"""A versioned table store with atomic multi-table commits.

Every write goes to a new subdirectory, and `commit` then publishes a small versioned JSON manifest that lists
the subdirectories of each table. Nothing is overwritten or deleted, so an interrupted job leaves the
previous version intact, and readers of that version keep a consistent snapshot.

Only one writer is supported at a time. Concurrent writers are reliably rejected only where a rename never
overwrites a file, as on HDFS. On an object store, the scheduler must prevent concurrent writes.
"""

import json
from bisect import bisect
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namewatch.plans.joins import get_broadcast_threshold, bloom_prefilter
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import latest_per_group
from namewatch.storage.filesystem import Location

# A table is compacted once it has more than this many increments (appends or upserts).
MAX_INCREMENTS = 12

_DELETED = "_deleted"

# Filters out rows a reader does not need. It must use key columns only, since tombstones have no other values.
KeyFilter = Callable[[DataFrame], DataFrame]


def _identity_filter(rows: DataFrame) -> DataFrame:
    return rows


@dataclass
class _TableMetadata:
    schema: dict
    format: str = "parquet"
    # In a keyed table, the first directory holds the base data and each later one an increment of changes.
    key: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


class Store:
    """The latest committed version of the tables under `path`, plus this instance's uncommitted writes.

    `notes` holds small JSON metadata that is committed with the tables, such as processed batch IDs.
    Every write returns its rows read back from the new files, to avoid recomputing them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        manifest = next(self._history(), {})
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def commit(self) -> None:
        """Publish all writes made through this instance. Fails if it detects a concurrent commit."""
        version = self.version + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"version": version, "notes": self.notes, "tables": tables}
        self._version_file(version).create_text(json.dumps(manifest))
        self.version = version

    def folders(self, name: str) -> list[str]:
        """Return a table's current data directories, for use by external readers."""
        return [f"{self.path}/{folder}" for folder in self._tables[name].folders]

    def superseded_folders(self) -> list[str]:
        """Return directories referenced only by older versions. They can be deleted once those have no readers."""
        folders_by_version = [
            {
                folder
                for table in manifest["tables"].values()
                for folder in table["folders"]
            }
            for manifest in self._history()
        ]
        return sorted(
            {
                f"{self.path}/{folder}"
                for older in folders_by_version[1:]
                for folder in older - folders_by_version[0]
            }
        )

    def read(
        self,
        name: str,
        *,
        or_empty: StructType | str | None = None,
        thin_out: KeyFilter = _identity_filter,
    ) -> DataFrame:
        """Read a table. If it does not exist and `or_empty` is given, return an empty DataFrame with that schema.

        `thin_out` is a key filter applied before changes are merged, to reduce the data that the merge shuffles.
        """
        if name not in self and or_empty is not None:
            return self.spark.read.schema(or_empty).parquet().limit(0)
        table = self._table(name)
        if not table.key or len(table.folders) == 1:
            return thin_out(self._scan(table, table.folders))
        base, *increments = table.folders
        increments_df = thin_out(self._scan(table, increments))
        unchanged_df = thin_out(self._scan(table, [base])).join(
            increments_df, table.key, "left_anti"
        )
        changed_df = (
            self._net_changes(table, increments, thin_out)
            .filter(~F.col(_DELETED))
            .drop(_DELETED)
        )
        return changed_df.unionByName(unchanged_df)

    def with_stored(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        or_empty: StructType | str | None = None,
    ) -> DataFrame:
        """Left join `rows` to the table on `key`, adding the matching row as the struct `stored` (null if unmatched).

        A large table is Bloom-filtered to those keys during the scan, so a small batch does not shuffle all of it.
        """
        if name in self and sum(self._sizes(name)) > get_broadcast_threshold(
            self.spark
        ):
            rows = materialize(rows)
            stored_df = self.read(
                name, thin_out=lambda df: bloom_prefilter(df, rows, *key)
            )
        else:
            stored_df = self.read(name, or_empty=or_empty)
        return rows.join(
            stored_df.select(*key, F.struct(*stored_df.columns).alias("stored")),
            list(key),
            "left",
        )

    def read_partitions(self, name: str, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a partitioned table, without listing files in any other partition."""
        table = self._table(name)
        partitions = set(map(str, values))
        return self._scan(
            table,
            [
                folder
                for folder in table.folders
                if _partition_value(folder) in partitions
            ],
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        format: str = "parquet",
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows`.

        With `partition_by` (a date or integer column), write one directory per value, with files sorted
        by `sort_by`.
        """
        table = _TableMetadata(rows.schema.jsonValue(), format)
        table.folders = self._write(name, rows, format, partition_by, sort_by)
        self._tables[name] = table
        return self._scan(table, table.folders)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> DataFrame:
        """Overwrite the partitions present in `rows`, and clear any other partitions listed in `values`."""
        previous_folders = self._tables[name].folders if name in self else []
        written_df = self.replace(name, rows, partition_by=partition_by)
        table = self._tables[name]
        replaced_values = {*map(str, values), *map(_partition_value, table.folders)}
        table.folders += [
            folder
            for folder in previous_folders
            if _partition_value(folder) not in replaced_values
        ]
        return written_df

    def append(
        self, name: str, rows: DataFrame, *, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table without a key. Compaction sorts by `order` to enable data skipping."""
        return (
            self._add_increment(name, rows, order)
            if name in self
            else self.replace(name, rows)
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows` by their unique, non-null key, writing only the changes.

        Keys in `delete` are deleted unless they also appear in `rows`. Compaction sorts by the key.
        """
        if name not in self:
            return self.replace(name, rows)
        self._tables[name].key = list(key)
        changes_df = rows.withColumn(_DELETED, F.lit(False))
        if delete is not None:
            tombstones_df = delete.select(*key, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            self._add_increment(name, changes_df, key)
            .filter(~F.col(_DELETED))
            .drop(_DELETED)
        )

    def _history(self) -> Iterator[dict]:
        """Iterate over manifests, newest first. Versions are consecutive, so no directory listing is needed."""
        upper_bound = next(
            2**exponent
            for exponent in count()
            if not self._version_file(2**exponent).is_file()
        )
        latest = bisect(
            range(1, upper_bound),
            False,
            key=lambda version: not self._version_file(version).is_file(),
        )
        return (
            json.loads(self._version_file(version).read_text())
            for version in range(latest, 0, -1)
        )

    def _version_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version:012d}.json")

    def _table(self, name: str) -> _TableMetadata:
        if name not in self:
            raise KeyError(f"there is no table {name!r} in {self.path}")
        return self._tables[name]

    def _sizes(self, name: str) -> list[int]:
        return [Location(self.spark, folder).size() for folder in self.folders(name)]

    def _add_increment(
        self, name: str, rows: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        table = self._tables[name]
        expected_types = _column_types(table.columns)
        actual_types = _column_types(rows.drop(_DELETED).schema)
        if actual_types != expected_types:
            raise ValueError(
                f"table {name!r} has the columns {expected_types}, not {actual_types}"
            )
        folders = self._write(name, rows, table.format)
        table.folders += folders
        if len(table.folders) > MAX_INCREMENTS + 1:
            self._compact(name, order)
        return self._scan(table, folders, rows.schema)

    def _compact(self, name: str, order: Sequence[str]) -> None:
        """Compact the newest directories into one, including an older one only once they total half its size.

        This keeps write amplification logarithmic in the table size.
        """
        table = self._tables[name]
        sizes = self._sizes(name)
        start = next(
            i
            for i in range(len(sizes))
            if 2 * sum(sizes[i + 1 :]) >= sizes[i] or i == len(sizes) - 2
        )
        merge_increments = self._net_changes if table.key else self._scan
        rows = (
            merge_increments(table, table.folders[start:]) if start else self.read(name)
        )
        rows = rows.orderBy(*order) if order else rows.hint("rebalance")
        table.folders[start:] = self._write(name, rows, table.format)

    def _net_changes(
        self,
        table: _TableMetadata,
        increments: list[str],
        thin_out: KeyFilter = _identity_filter,
    ) -> DataFrame:
        """Return the latest change per key. Within an increment, an upsert takes precedence over a tombstone."""
        schema = table.columns.add(_DELETED, "boolean")
        change_dfs = (
            self._scan(table, [folder], schema).withColumn(
                "_step", 2 * index - F.col(_DELETED).cast("int")
            )
            for index, folder in enumerate(increments)
        )
        return latest_per_group(
            thin_out(reduce(DataFrame.unionByName, change_dfs)), table.key, ["_step"]
        ).drop("_step")

    def _scan(
        self,
        table: _TableMetadata,
        folders: list[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema(schema or table.columns).format(table.format)
        return reader.load([f"{self.path}/{folder}" for folder in folders])

    def _write(
        self,
        name: str,
        rows: DataFrame,
        format: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> list[str]:
        folder = f"{name}/{self.version + 1:06d}-{uuid4().hex}"
        target = f"{self.path}/{folder}"
        if partition_by is None:
            rows.write.format(format).save(target)
            return [folder]
        # Partition by a copy so the column stays in the files and separate writes can be read in one scan.
        partition_col = f"by_{partition_by}"
        sorted_df = rows.withColumn(
            partition_col, F.col(partition_by)
        ).sortWithinPartitions(partition_col, *sort_by)
        sorted_df.write.format(format).partitionBy(partition_col).save(target)
        return [
            f"{folder}/{child}"
            for child in Location(self.spark, target).names()
            if child.startswith(partition_col)
        ]


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
