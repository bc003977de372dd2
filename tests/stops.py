"""Fault injection helpers that simulate a job crash at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from renalflow.sources.folder import Folder

_publish = Folder.publish
_writes_left: dict[str, int] = {}


def publish_unless_stopped(folder: Folder, entry: str, destination: str) -> None:
    """Publish `entry`, or raise if the failure point set by `stop_at` has been reached.

    Replaces `Folder.publish`, the commit step that makes every write visible.
    """
    for target in list(_writes_left):
        if target in folder.root:
            if not _writes_left[target]:
                raise RuntimeError("stopped by the test")
            _writes_left[target] -= 1
    _publish(folder, entry, destination)


@contextmanager
def stop_at(target: str, write: int = 1) -> Iterator[None]:
    """Inject a failure and assert that the block raises it.

    The failure occurs just before write number `write` (1-based) under `target` is published.
    """
    _writes_left[target] = write - 1
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _writes_left[target]
