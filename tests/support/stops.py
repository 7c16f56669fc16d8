"""Fault injection helpers that simulate crashes around snapshot commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallyhouse.sources.files import Folder


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(after: int) -> Iterator[None]:
    """Allow ``after`` commits, then crash with the next snapshot written but not committed."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_crash(*args: object) -> None:
        if next(commit_counter) >= after:
            raise Stopped("stopped on purpose")
        original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_crash):
        yield


@contextmanager
def stop_after_commit() -> Iterator[None]:
    """Crash after a snapshot is committed, before a stream can checkpoint the batch as complete."""
    original_publish = Folder.publish_text

    def publish_and_crash(*args: object) -> None:
        original_publish(*args)
        raise Stopped("stopped on purpose")

    with patch.object(Folder, "publish_text", publish_and_crash):
        yield
