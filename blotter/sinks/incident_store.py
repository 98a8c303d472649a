"""The persisted incident table, kept up to date from the source's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.operators.folding import MergeSpec
from blotter.operators.joins import lookup_join
from blotter.operators.versions import VERSION_ORDER, VERSION_COLUMNS, snapshot_versions
from blotter.scratch import materialize
from blotter.sinks.folded import MergeOnReadTable
from blotter.sinks.table import TableFolder

_LATEST_VERSION_MERGE = MergeSpec(
    ["unique_key"],
    VERSION_ORDER,
    shown="NOT is_deleted",
    hidden=["change_id", "is_deleted"],
)


class IncidentStore:
    """The `incidents` table, which holds the latest version of each incident.

    Deletes are stored as tombstones, hidden from readers, so late-arriving older versions cannot restore an incident.
    """

    def __init__(self, tables: TableFolder):
        self._versions = MergeOnReadTable(
            tables.table("incidents"), _LATEST_VERSION_MERGE
        )
        self._applied = MergeOnReadTable(tables.table("applied_changes"))

    def tags(self) -> dict:
        return self._versions.tags()

    def load_once(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it already exists."""
        if not self._versions.exists():
            self._versions.append_folded(snapshot_versions(snapshot_df.distinct()))

    def append(self, changes_df: DataFrame, **tags) -> None:
        """Apply upserts and deletes atomically and idempotently."""
        self._versions.append(changes_df.select(*VERSION_COLUMNS), **tags)

    def catch_up(self, changes_df: DataFrame) -> None:
        """Apply pending changes from the full change feed. Only IDs are read for changes applied by earlier calls."""
        pending_ids_df = changes_df.select("change_id").distinct()
        if self._applied.exists():
            pending_ids_df = materialize(
                pending_ids_df.join(self._applied.read(), "change_id", "left_anti")
            )
            [min_change_id] = pending_ids_df.agg(F.min("change_id")).first()
            if min_change_id is None:
                return
            changes_df = lookup_join(
                changes_df.filter(col("change_id") >= min_change_id),
                pending_ids_df,
                ["change_id"],
                "left_semi",
            )
        self.append(changes_df)
        self._applied.append(pending_ids_df)

    def compact(self) -> None:
        self._versions.compact()

    def read(self) -> DataFrame:
        """Return the current incidents, excluding deleted ones."""
        return self._versions.read()

    def read_with_withdrawn(self) -> DataFrame:
        return self._versions.table.read(with_hidden=True)
