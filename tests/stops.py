"""Fault injection for simulating job failures immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from closequarters.sources.folders import Folder


@pytest.fixture(scope="session")
def stopped():
    """``with stopped(path, moment)`` injects and expects a failure writing the store at ``path``.

    With "before commit", the job fails after writing all its files. With "after commit", its
    tables have been updated, but a streaming query has not yet checkpointed the batch.
    """
    original_commit = Folder.create_text
    failure_points = {}

    def commit_with_injected_failure(folder: Folder, name: str, text: str) -> None:
        moment = failure_points.pop(folder.path.removeprefix("file:"), None)
        if moment != "before commit":
            original_commit(folder, name, text)
        if moment:
            raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure(path: str, moment: str = "before commit") -> Iterator[None]:
        failure_points[f"{path.removeprefix('file:')}/_commits"] = moment
        with pytest.raises(Exception, match="stopped by the test"):
            yield

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", commit_with_injected_failure)
        yield inject_failure
