"""Fault injection for simulating a job failure between write and commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from farfield.sources.stored import CommitLog


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_commit(monkeypatch, path_substring: str) -> Iterator[None]:
    """Fail a job after it writes data to a matching directory but before it writes the commit marker."""
    original_writing = CommitLog.writing

    @contextmanager
    def fail_before_commit(self, name=None):
        with original_writing(self, name) as output_dir:
            yield output_dir
            if path_substring in output_dir:
                raise SimulatedJobFailure(output_dir)

    with monkeypatch.context() as patch, pytest.raises(Exception, match=path_substring):
        patch.setattr(CommitLog, "writing", fail_before_commit)
        yield
