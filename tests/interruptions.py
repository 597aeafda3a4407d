"""Fault injection: fail a job after its data is written but before it is committed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from skyledger.sources.folders import Folder


@contextmanager
def stopped_before_changing(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to `table`, then fail the next and assert that the job raises."""
    create_text = Folder.create_text
    allowed_commits = iter(range(after))

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target = folder.ensure().uri.endswith(f"/{table}/_versions")
        if is_target and next(allowed_commits, None) is None:
            raise RuntimeError("stopped by the test")
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
