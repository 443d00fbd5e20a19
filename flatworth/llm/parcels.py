"""Shuffle many small entries between numbered groups in array batches, since per-row overhead would dominate.

With one batch per pair of groups, batches shrink as the group count grows, until each holds a single entry. Beyond
that point, the shuffle takes two hops: a sender writes one batch per block of receivers, and a relay repacks the
entries from one block of senders to one block of receivers. With n groups, each then writes about sqrt(n) batches,
and a relay handles as much data as one group.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from flatworth.llm.arrays import flat, to_list_array, numbers, run_offsets
from flatworth.llm.corpus import Columns, map_groups

Entries = Mapping[str, np.ndarray]


def block_size(n_groups: int, max_direct: int) -> int:
    """Return the number of groups that share a batch: 1 for up to ``max_direct`` groups, which need no relay."""
    return 1 if n_groups <= max(1, max_direct) else math.isqrt(n_groups - 1) + 1


@dataclass(frozen=True)
class ShuffleCodec:
    """Batch entries with ``fields`` for a shuffle. ``sender`` and ``receiver`` name the group id columns."""

    sender: str
    receiver: str
    fields: Mapping[str, str]
    block: int

    @property
    def ddl(self) -> str:
        """The DDL schema of a batch. If one endpoint is a block, ``places`` holds each entry's group offset in it."""
        array_fields = (
            {**self.fields, "places": "int"} if self.block > 1 else self.fields
        )
        endpoints = f"{self.receiver} int", f"{self.sender} int"
        return ", ".join(
            [
                *endpoints,
                *(
                    f"{name} array<{data_type}>"
                    for name, data_type in array_fields.items()
                ),
            ]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **entries: np.ndarray
    ) -> Columns:
        """Pack one group's entries into batches. Entries must be sorted by receiver."""
        block_offsets = receivers % self.block
        return self._wrap(
            sender, receivers - block_offsets, {**entries, "places": block_offsets}
        )

    def delivered(self, batches: DataFrame) -> DataFrame:
        """Repack batches through relays, if needed, so that each has a single receiver."""
        if self.block == 1:
            return batches
        relay_id = col(self.receiver) + floor(col(self.sender) / self.block)
        return map_groups(
            batches.withColumn("relay", relay_id), "relay", self._repack, self.ddl
        )

    def unpack(self, batches: pa.Table) -> Entries:
        """Flatten the batches that one group received into entries, each with its sender."""
        columns = {name: flat(batches[name]) for name in self.fields}
        batch_indices, _ = next(iter(columns.values()))
        senders = numbers(batches[self.sender]).astype(np.int64)[batch_indices]
        if self.block > 1:
            senders += flat(batches["places"])[1]
        return {
            self.sender: senders,
            **{name: values for name, (_, values) in columns.items()},
        }

    def _repack(self, batches: pa.Table) -> Columns:
        batch_indices, block_offsets = flat(batches["places"])
        senders = numbers(batches[self.sender])[batch_indices]
        receivers = numbers(batches[self.receiver])[batch_indices] + block_offsets
        entries = {
            **{name: flat(batches[name])[1] for name in self.fields},
            "places": senders % self.block,
        }
        order = np.argsort(receivers, stable=True)
        first_sender = senders[0] // self.block * self.block
        return self._wrap(
            first_sender,
            receivers[order],
            {name: values[order] for name, values in entries.items()},
        )

    def _wrap(self, sender: int, receivers: np.ndarray, entries: Entries) -> Columns:
        offsets = run_offsets(receivers)
        endpoints = {
            self.sender: np.full(len(offsets) - 1, sender),
            self.receiver: receivers[offsets[:-1]],
        }
        return endpoints | {
            name: to_list_array(offsets, values) for name, values in entries.items()
        }
