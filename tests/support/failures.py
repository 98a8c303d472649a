"""Fault injection around table commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from blotter.sinks.table import VersionedTable


@contextmanager
def stopping_at(
    table: str, version: int, *, after_commit: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a written table version is committed, and expect the block to raise it."""
    original_commit = VersionedTable.commit

    def failing_commit(self: VersionedTable, base, *args) -> None:
        should_fail = self.path.endswith(f"/{table}") and base.version + 1 == version
        if after_commit or not should_fail:
            original_commit(self, base, *args)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(VersionedTable, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
