"""Atomic, versioned writes. Spark's ``overwrite`` mode is not atomic because it deletes before it writes.

Each revision is written to a new numbered subdirectory and committed by writing a marker file last.
Readers use the highest committed revision. A failed write therefore leaves existing data intact,
and a job can read the revision that it is replacing.
"""

import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from flatworth.session import get_retention_seconds
from flatworth.sources.paths import SharedPath

_COMMIT_MARKER = "_commit.json"


@dataclass(frozen=True)
class Revision:
    """A committed revision: its directory and its JSON commit metadata (``facts``)."""

    folder: SharedPath
    facts: dict


class Revisions:
    """Manages the revisions under one directory. Concurrent writers are not supported."""

    def __init__(self, root: SharedPath):
        self.root = root
        self._made_here: set[str] = set()
        self._unused_since: dict[str, float] = {}

    def latest(self) -> Revision | None:
        """Return the latest committed revision, if any."""
        marker = self._last_marker()
        return Revision(marker.parent, marker.read_json()) if marker else None

    def add(self, write_revision: Callable[[SharedPath], dict]) -> Revision:
        """Call ``write_revision`` on a new directory, then commit it with the returned metadata."""
        marker = self._last_marker()
        revision_number = int(marker.parent.name.split("-")[1]) + 1 if marker else 1
        revision_dir = self.root / f"rev-{revision_number:010d}-{uuid.uuid4().hex[:8]}"
        metadata = write_revision(revision_dir)
        (revision_dir / _COMMIT_MARKER).write_json(metadata)
        self._made_here.add(revision_dir.name)
        return Revision(revision_dir, metadata)

    def trim(self, in_use: Collection[str]) -> None:
        """Delete revisions created by this instance that have not been ``in_use`` for the retention period.

        This keeps a long-running stream from filling the disk. Revisions from earlier runs are never deleted.
        """
        now = time.monotonic()
        cutoff = now - get_retention_seconds(self.root.spark)
        for name in self._made_here.difference(in_use):
            if self._unused_since.setdefault(name, now) <= cutoff:
                (self.root / name).remove()
                self._made_here.remove(name)
                del self._unused_since[name]

    def _last_marker(self) -> SharedPath | None:
        markers = (
            revision_dir / _COMMIT_MARKER
            for revision_dir in self.root.matches_from_last("rev-*")
        )
        return next((marker for marker in markers if marker.exists()), None)
