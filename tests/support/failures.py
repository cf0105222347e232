"""Fault injection for simulating a job crash at a given commit."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cartmill.sources.store import Store


@contextmanager
def crash_at_commit(number: int = 1, *, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after commit ``number`` and assert that the block raises it."""
    original_commit = Store.commit
    counter = itertools.count(1)

    def failing_commit(store: Store) -> None:
        should_fail = next(counter) == number
        if just_after or not should_fail:
            original_commit(store)
        if should_fail:
            raise RuntimeError("crash staged by the test")

    with patch.object(Store, "commit", failing_commit):
        with pytest.raises(Exception, match="crash staged by the test"):
            yield
