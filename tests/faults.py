"""Fault injection for simulating a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from factorloom.sources.location import Location

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_before_commit(path_part: str) -> Iterator[None]:
    """Fail the enclosed job just before it writes a pointer, marker or manifest whose path contains `path_part`."""
    original_write_json = Location.write_json

    def write_or_fail(location: Location, record: dict) -> None:
        if path_part in location.path:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_write_json(location, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Location, "write_json", write_or_fail)
        yield
