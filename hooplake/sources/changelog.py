"""Changelog tables that a streaming job maintains by appending each micro-batch's changes.

Each batch writes one small segment, and segments are merged on read. Every ``FAN_IN``-th append
also compacts the preceding segments into a larger one (tiered compaction). After ``n`` appends, a
row has been rewritten about ``log(n)`` times and a reader opens about ``log(n)`` segments.

Segments are immutable and become visible once marked complete, so an interruption always leaves
the table as of the last committed batch. A running job deletes its own compacted segments on the
next append. Those from earlier runs are no longer read and are listed by ``superseded``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hooplake.sources.storage import (
    COMPLETE_MARKER,
    Location,
    ManagedFolder,
    create_local_relation,
)

FAN_IN = 8

_SEGMENTS = "_segments"
# Segments written by this process, keyed by their unique names.
_OWN: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table stored as segments of changes.

    ``combine`` must reduce any mix of raw changes and already merged rows to one row per key.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame]

    def exists(self) -> bool:
        return Location(self.spark, self.path).contains(_SEGMENTS)

    def holds(self, batch: int) -> bool:
        """Return True if ``batch``, which must be the stream's latest, is already committed."""
        return _has_batch(self._live(), batch)

    def changes(self) -> DataFrame:
        """Return the unmerged rows, so that callers can filter them before merging."""
        return self._scan(self._live().values())

    def current(self) -> DataFrame:
        return self.combine(self.changes())

    def superseded(self) -> set[str]:
        """Return the names of segments that were compacted into others or never committed."""
        return set(self._folder.children()) - set(self._live().values())

    def append(self, changes_df: DataFrame, batch: int) -> None:
        """Append a batch's changes, unless an earlier attempt already committed that batch."""
        live_segments = self._live()
        if _has_batch(live_segments, batch):
            return
        segment_no = max(live_segments, default=0) + 1
        if segment_no % FAN_IN == 1:
            for name in self.superseded() & set(_OWN):
                _OWN.pop(name).remove()
        to_compact_df = self._scan(
            live_segments[n]
            for n in set(live_segments) - _live_segment_numbers(segment_no)
        )
        merged_df = self.combine(
            to_compact_df.unionByName(changes_df.select(*to_compact_df.columns))
        )
        segment = ManagedFolder(
            self.spark, self._folder.path, f"{segment_no:012}-batch{batch}"
        )
        _OWN[segment.path.rpartition("/")[2]] = segment
        merged_df.write.parquet(segment.path, mode="append")
        (segment / COMPLETE_MARKER).touch()

    @property
    def _folder(self) -> Location:
        return Location(self.spark, f"{self.path}/{_SEGMENTS}")

    def _live(self) -> dict[int, str]:
        """Return the names of the table's live segments, keyed by append sequence number."""
        folder, live_segments = self._folder, {}
        for name in reversed(folder.children()):
            segment_no = int(name.partition("-")[0])
            is_candidate = not live_segments or segment_no in _live_segment_numbers(
                max(live_segments)
            )
            if is_candidate and (folder / f"{name}/{COMPLETE_MARKER}").exists():
                live_segments[segment_no] = name
        return live_segments

    def _scan(self, segment_names: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{_SEGMENTS}/{name}" for name in segment_names]
        if not paths:
            return create_local_relation(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _has_batch(live_segments: dict[int, str], batch: int) -> bool:
    return (
        bool(live_segments) and f"-batch{batch}-" in live_segments[max(live_segments)]
    )


def _live_segment_numbers(num_appends: int) -> set[int]:
    """Return the numbers of the segments that are live after ``num_appends`` appends.

    A segment spans as many appends as the largest power of ``FAN_IN`` that divides its number.
    """
    segment_numbers, span = set(), 1
    while num_appends:
        segment_numbers.add(num_appends)
        while num_appends % (span * FAN_IN) == 0:
            span *= FAN_IN
        num_appends -= span
    return segment_numbers


def sum_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that sums non-key columns by key and drops keys whose sums are all zero."""

    def combine(df: DataFrame) -> DataFrame:
        value_columns = df.drop(*keys).columns
        sums_df = df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )
        return sums_df.filter(" OR ".join(f"{name} != 0" for name in value_columns))

    return combine
