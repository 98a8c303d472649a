"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder, which becomes part of the table only when a small numbered manifest
referencing it is committed. Readers therefore see a consistent snapshot and never a failed write.
Nothing is overwritten or deleted. Each table supports one writer at a time.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from itertools import chain, count, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.files import MetadataDirectory
from blotter.operators.folding import MergeSpec
from blotter.scratch import new_scratch_path


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. `tags` let a job commit its progress atomically with the data.

    `folders` are relative to the table path and listed in write order. If `fold` is set, the first
    write is the base, later writes are deltas, and `fold` specifies how to merge them.
    """

    version: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    tags: dict = field(default_factory=dict)
    fold: dict | None = None

    def writes(self) -> list[list[str]]:
        """Return the folders grouped by the write that created them."""
        return [
            list(group)
            for _, group in groupby(
                self.folders, posixpath.dirname if self.partition_by else None
            )
        ]


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by the `partition_by` column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._fold: MergeSpec | None = None
        self._files = MetadataDirectory(spark, self.path)

    def folded_by(self, merge_spec: MergeSpec | None) -> "VersionedTable":
        """Return a handle to the same table whose writes are merged on read using `merge_spec`."""
        table = copy(self)
        table._fold = merge_spec
        return table

    def manifest(self, version: int | None = None) -> Manifest:
        """Return the manifest for `version` (default: latest), or an empty manifest before the first write."""
        version = self._latest_version() if version is None else version
        return (
            Manifest(**json.loads(self._files.read_text(_manifest_name(version))))
            if version
            else Manifest()
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.has(_manifest_name(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def exists(self) -> bool:
        return self._files.has(_manifest_name(1))

    def tags(self) -> dict:
        return self.manifest().tags

    def read(
        self, version: int | None = None, *, with_hidden: bool = False
    ) -> DataFrame:
        """Read the snapshot at `version` (default: latest) with all deltas merged. Later writes do not affect it."""
        manifest = self.manifest(version)
        if not (manifest.fold and manifest.folders):
            return self.read_folders(manifest, manifest.folders)
        merge_spec, (base_write, *delta_writes) = (
            MergeSpec(**manifest.fold),
            manifest.writes(),
        )
        df = self.read_folders(manifest, base_write)
        df = (
            merge_spec.update(
                df, self.read_folders(manifest, list(chain(*delta_writes)))
            )
            if delta_writes
            else df
        )
        return (
            df if with_hidden else df.filter(merge_spec.shown).drop(*merge_spec.hidden)
        )

    def read_folders(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not (paths and manifest.partition_by):
            return self.spark.read.schema(schema).parquet(*paths)

        # Spark's partition discovery supports only one base path, so scan each write separately.
        scans = (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in groupby(paths, posixpath.dirname)
        )
        return reduce(DataFrame.unionByName, scans).select(schema.fieldNames())

    def folder_bytes(self, folder: str) -> int:
        return self._files.bytes_under(folder)

    def replace(self, df: DataFrame, **tags) -> None:
        """Replace the entire contents of the table with `df`."""
        self.write(self.manifest(), [], df, **tags)

    def append(self, df: DataFrame, **tags) -> None:
        base = self.manifest()
        self.write(base, base.folders, df, **tags)

    def replace_partition(self, df: DataFrame, value: int | date, **tags) -> None:
        """Replace the partition for `value` with the matching rows of `df`, clearing it if none match."""
        base = self.manifest()
        partition_col = self.partition_by or base.partition_by
        retained = [
            folder
            for folder in base.folders
            if not folder.endswith(f"/{partition_col}={value}")
        ]
        self.write(base, retained, df.filter(col(partition_col) == value), **tags)

    def write(
        self, base: Manifest, retained: Sequence[str], df: DataFrame, **tags
    ) -> None:
        """Commit `df` and the `retained` folders as the version after `base`. Fails if that version already exists."""
        partition_by = self.partition_by or base.partition_by
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        added = (
            [f"{folder}/{name}" for name in self._files.names(f"{folder}/*=*")]
            if partition_by
            else [folder]
        )
        self.commit(base, retained, added, df.schema, tags)

    def commit(
        self,
        base: Manifest,
        retained: Sequence[str],
        added: Sequence[str],
        schema: StructType,
        tags: dict,
    ) -> None:
        """Write the next manifest, making the `added` folders visible to readers. This is the last step of `write`."""
        if (
            retained
            and StructType.fromJson(base.schema).simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"rows of {schema.simpleString()} do not fit the table at {self.path}"
            )
        partition_by = self.partition_by or base.partition_by
        merge_spec = (
            asdict(self._fold) if self._fold else base.fold if retained else None
        )
        manifest = Manifest(
            base.version + 1,
            schema.jsonValue(),
            partition_by,
            [*retained, *added],
            base.tags | tags,
            merge_spec,
        )
        self._files.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )


class TableFolder:
    """A folder of versioned tables. `path` defaults to a new folder in the cluster's shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "tables")

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}", partition_by)

    def route(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
        **tags,
    ) -> None:
        """Write each row to the table named by `target_table`, in a single pass over `df`.

        `columns_by_table` maps each table to update to its columns. Commits are atomic per table.
        """
        folder = f"routed/{uuid.uuid4().hex}"
        df.withColumn("table", target_table).write.parquet(
            f"{self.path}/{folder}", partitionBy="table"
        )
        written_partitions = MetadataDirectory(self.spark, self.path).names(
            f"{folder}/table=*"
        )
        for name, columns in columns_by_table.items():
            table = self.table(name)
            partition = f"table={name}"
            base = table.manifest()
            added = (
                [f"../{folder}/{partition}"] if partition in written_partitions else []
            )
            table.commit(
                base,
                base.folders if append else [],
                added,
                df.select(*columns).schema,
                tags,
            )

    def unused_folders(self) -> list[str]:
        """List data folders that no table's latest version references, for a retention job to delete once readers finish."""
        files = MetadataDirectory(self.spark, self.path)
        tables = files.names("*")
        referenced = {
            part
            for name in tables
            for folder in self.table(name).manifest().folders
            for part in folder.split("/")
        }
        return [
            f"{self.path}/{parent}/{name}"
            for parent in ("routed", *(f"{table}/data" for table in tables))
            for name in files.names(f"{parent}/*")
            if name not in referenced
        ]


def _manifest_name(version: int) -> str:
    return f"manifests/{version:012d}.json"
