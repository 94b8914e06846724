"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tracklake.sources.filesystem import FileSystem


@contextmanager
def stopped_before_move(target_part: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure before a move to a path containing ``target_part``.

    The first ``skip`` matching moves succeed. The block must raise the injected error.
    """
    original_move = FileSystem.move
    matched_targets = []

    def move_or_fail(fs: FileSystem, source: str, target: str) -> None:
        if target_part in target:
            matched_targets.append(target)
            if len(matched_targets) > skip:
                raise RuntimeError("stopped by the test")
        original_move(fs, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(FileSystem, "move", move_or_fail)
        yield
