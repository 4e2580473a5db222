"""Fault injection helpers that fail a job just before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

from tallywatch.sources.files import FileSystem


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(table, after: int = 0):
    """Allow ``after`` writes under ``table``, then fail the next between data write and commit."""
    with _inject_commit_failure(table, after, commit_first=False):
        yield


@contextmanager
def stop_after_commit(table, after: int = 0):
    """Like :func:`stop_before_commit`, but the commit succeeds while the job sees a failure."""
    with _inject_commit_failure(table, after, commit_first=True):
        yield


def _inject_commit_failure(table, after: int, commit_first: bool):
    original_create_text = FileSystem.create_text
    commit_paths = []

    def failing_create_text(fs, path, text):
        if path.startswith(str(table)):
            commit_paths.append(path)
        should_fail = len(commit_paths) > after
        if commit_first or not should_fail:
            original_create_text(fs, path, text)
        if should_fail:
            raise Stopped(path)

    return patch.object(FileSystem, "create_text", failing_create_text)
