"""Track the active files of a daily partition after small-file compaction.

Compacted files are stored separately under ``_merged``. A manifest in the partition directory records their location
and the files they replace. Committing the manifest is therefore the only step visible to readers, and a backfill,
which overwrites the partition directory, also removes the manifest.
"""

from __future__ import annotations

from dataclasses import dataclass

from flatworth.sources.paths import SharedPath
from flatworth.sources.revisions import Revisions

MERGED = "_merged"
DATA_FILE_GLOB = "[^_.]*"


@dataclass(frozen=True)
class DayPartitionFiles:
    """Partition snapshot: the compaction output (``merged``), the files it ``replaced``, and those ``added`` since."""

    folder: SharedPath
    merged: SharedPath | None
    replaced: frozenset[str]
    added: dict[str, int]

    @classmethod
    def of(cls, partition_dir: SharedPath) -> DayPartitionFiles:
        """Build a snapshot from a partition's directory listing and latest manifest."""
        manifest = Revisions(partition_dir / MERGED).latest()
        compacted_dir = (
            manifest
            and partition_dir.parent
            / MERGED
            / manifest.facts["run"]
            / partition_dir.name
        )
        replaced_files = frozenset(manifest.facts["replaced"] if manifest else ())
        return cls(
            partition_dir,
            compacted_dir,
            replaced_files,
            partition_dir.sizes(DATA_FILE_GLOB, skip=replaced_files),
        )

    def sizes(self) -> list[int]:
        """Return the size in bytes of each active file in the partition."""
        return [
            *self.added.values(),
            *(self.merged.sizes(DATA_FILE_GLOB).values() if self.merged else ()),
        ]

    def hand_over(self, run_dir: SharedPath) -> bool:
        """Commit the files in ``run_dir`` in place of this snapshot, unless the partition has since been backfilled."""
        latest = DayPartitionFiles.of(self.folder)
        is_current = (
            latest.merged == self.merged and latest.added.keys() >= self.added.keys()
        )
        if is_current:
            manifest = {
                "run": run_dir.name,
                "replaced": sorted(self.replaced.union(self.added)),
            }
            Revisions(self.folder / MERGED).add(lambda _: manifest)
        return is_current
