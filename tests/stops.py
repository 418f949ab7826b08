"""Fault injection that simulates a node failure at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tillbook.sinks.files import Manifest


@contextmanager
def stopping_at(table: str, commit: int = 1, *, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the table's given commit and assert that the block raises.

    The commit's data files have already been written when the failure occurs.
    """
    original_save = Manifest.save
    commit_counter = count(1)

    def save_or_fail(manifest: Manifest, record: dict) -> None:
        should_fail = (
            manifest.folder.endswith(f"/{table}/versions")
            and next(commit_counter) == commit
        )
        if after or not should_fail:
            original_save(manifest, record)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Manifest, "save", save_or_fail)
        yield
