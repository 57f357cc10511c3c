"""Fault injection for simulating a job failure just before a commit."""

import pytest

from peerlake.sources.files import Location


class Stopped(Exception):
    """Raised to simulate a killed job."""


class CommitFaultInjector:
    """Inject failures into the rename that finalizes every commit in the library."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.planned: list[str] = []
        original_move_to = Location.move_to

        def move_or_fail(source: Location, target: Location) -> None:
            for prefix in list(self.planned):
                if target.uri.startswith(prefix):
                    self.planned.remove(prefix)
                    raise Stopped(target.uri)
            original_move_to(source, target)

        monkeypatch.setattr(Location, "move_to", move_or_fail)

    def before(self, path: object, times: int = 1) -> None:
        """Fail the next `times` renames whose target starts with `path`."""
        self.planned += [str(path)] * times

    def before_commit(self, table, times: int = 1) -> None:
        """Fail the next `times` commits to a table, after their data files are written."""
        self.before(table.location / "_versions", times)
