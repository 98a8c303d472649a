"""Merge-on-read tables whose insert, update and delete cost scales with the change size, not the table size."""

from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import DataFrame

from blotter.operators.folding import MergeSpec
from blotter.sinks.table import Manifest, VersionedTable

_FOLDERS_BEFORE_COMPACTION = 16


class MergeOnReadTable:
    """Writer for a table whose rows are merged on read using the `fold` merge spec, or read as is without one.

    Changes are appended, and the manifest records the merge spec for `VersionedTable.read` to apply. Late-arriving
    incidents span the entire history, so copy-on-write would rewrite the whole table for every batch.
    The files of a partitioned table are sorted by `sort_by`, so filters on those columns skip most row groups.
    """

    def __init__(
        self,
        table: VersionedTable,
        fold: MergeSpec | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.table = table.folded_by(fold)
        self.fold = fold
        self._sort_by = sort_by

    def exists(self) -> bool:
        return self.table.exists()

    def tags(self) -> dict:
        return self.table.tags()

    def read(self) -> DataFrame:
        return self.table.read()

    def unfolded(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read unmerged rows, optionally pruned to `partitions`, so callers can filter by key before merging."""
        manifest = self.table.manifest()
        folders = (
            name
            for name in manifest.folders
            if partitions is None or int(name.rpartition("=")[2]) in partitions
        )
        return self.table.read_folders(manifest, list(folders))

    def append(self, df: DataFrame, **tags) -> None:
        """Merge the changes in `df` and append them atomically."""
        self.append_folded(self._net(df), **tags)

    def append_folded(self, df: DataFrame, **tags) -> None:
        """Atomically append rows that are already merged."""
        self.table.append(self._arranged(df), **tags)
        self.gather_small_folders()

    def gather_small_folders(self) -> None:
        """Compact small writes once the write count exceeds the threshold, keeping the folder count bounded."""
        manifest = self.table.manifest()
        if len(writes := manifest.writes()) > _FOLDERS_BEFORE_COMPACTION:
            self._compact_from(
                manifest,
                _find_compaction_start(
                    [sum(map(self.table.folder_bytes, write)) for write in writes]
                ),
            )

    def compact(self) -> None:
        """Rewrite the table as fully merged rows, so readers have nothing left to merge."""
        self._compact_from(self.table.manifest(), 0)

    def _compact_from(self, manifest: Manifest, start_index: int) -> None:
        retained_folders = list(chain(*manifest.writes()[:start_index]))
        df = self.table.read_folders(
            manifest, manifest.folders[len(retained_folders) :]
        )
        self.table.write(manifest, retained_folders, self._arranged(self._net(df)))

    def _net(self, df: DataFrame) -> DataFrame:
        return self.fold.apply(df) if self.fold else df

    def _arranged(self, df: DataFrame) -> DataFrame:
        partition_col = self.table.partition_by
        return (
            df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *self._sort_by
            )
            if partition_col
            else df
        )


def count_table(table: VersionedTable, keys: Sequence[str]) -> MergeOnReadTable:
    """Return a table that sums signed deltas in its non-key columns. A key is dropped when all its sums are zero."""
    return MergeOnReadTable(table, MergeSpec(keys))


def _find_compaction_start(sizes: list[int]) -> int:
    """Return the index of the oldest write that is no larger than all newer writes combined.

    Compacting from there at least doubles the folder size for every older row it rewrites, so each row
    is rewritten only a logarithmic number of times.
    """
    return next(
        (index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])),
        len(sizes) - 2,
    )
