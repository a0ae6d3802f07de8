"""Fault injection for simulating job failures during a commit."""

from pathlib import Path
from unittest import mock

from transitloom.sources.store import TableStore


class Interruption(Exception):
    pass


def inject_commit_failure(folder: Path, commit_no: int, after_publish: bool = False):
    """Fail the given commit of the stores under `folder`, just before or after it is published."""
    original_publish = TableStore._publish

    def publish_or_fail(store: TableStore, tables: dict) -> None:
        should_fail = store.commits + 1 == commit_no and Path(
            store.folder
        ).is_relative_to(folder)
        if after_publish or not should_fail:
            original_publish(store, tables)
        if should_fail:
            raise Interruption

    return mock.patch.object(TableStore, "_publish", publish_or_fail)
