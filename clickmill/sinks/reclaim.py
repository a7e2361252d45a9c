"""Cleanup of directories that a running job has written and later superseded.

A job only deletes what it wrote during the current run. Directories from earlier runs are kept.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from clickmill.storage import Location

_current_tracker: ContextVar[FolderTracker] = ContextVar("own_folders")


class FolderTracker:
    """Tracks a run's published directories. Superseded ones are deleted after `grace`, so readers can finish."""

    def __init__(self, grace: dt.timedelta = dt.timedelta.max) -> None:
        self._grace = grace.total_seconds()
        self._in_use: set[str] = set()
        self._replaced: dict[Location, float] = {}

    @classmethod
    def current(cls) -> FolderTracker:
        """Return the tracker of the run that is writing the current batch. Outside a run, nothing is deleted."""
        return _current_tracker.get(None) or cls()

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Make this the `current` tracker in a `with` block. On success, delete directories past their grace period."""
        token = _current_tracker.set(self)
        try:
            yield
        finally:
            _current_tracker.reset(token)
        for folder, replaced_at in list(self._replaced.items()):
            if time.monotonic() - replaced_at >= self._grace:
                folder.remove()
                del self._replaced[folder]

    def published(self, folder: Location) -> None:
        """Register a directory that this run has just published."""
        self._in_use.add(folder.path)

    def replaced(self, folders: Iterable[Location]) -> None:
        """Mark `folders` for deletion, ignoring any that this run did not create."""
        for folder in folders:
            if folder.path in self._in_use:
                self._in_use.remove(folder.path)
                self._replaced[folder] = time.monotonic()
