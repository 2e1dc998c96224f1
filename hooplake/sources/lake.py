"""Data lake directory layout and job checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hooplake.sources.storage import Location, escape_path_segment, create_scratch_path


@dataclass(frozen=True)
class Lake:
    """The folder layout of a data lake. ``root`` may be any path or URI that Spark can write to."""

    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch space, for runs whose output is disposable."""
        return cls(create_scratch_path(spark, "lake"))

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/stats"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def snapshot(self, month: str, dataset: str) -> str:
        """Return the path of a Silver dataset's monthly snapshot."""
        return f"{self.silver}/{month_folder(month)}/{dataset}"

    def silver_table(self, name: str) -> str:
        """Return the path of a Silver table that spans all months."""
        return f"{self.silver}/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quarantine(self, name: str, month: str | None = None) -> str:
        """Return the path where a job quarantines records for inspection."""
        folder = f"{self.root}/quarantine/{name}"
        return folder if month is None else f"{folder}/{month_folder(month)}"

    def state(self, name: str) -> str:
        """Return the path of the state a job needs to resume after an interruption."""
        return f"{self.root}/state/{name}"


def month_folder(month: str) -> str:
    return f"ingest_date={escape_path_segment(month)}"


class JobCheckpoint:
    """Track a job's completed steps as marker files in ``path``, so that a restart can skip them.

    Without a path, checkpointing is disabled and every step runs.
    """

    def __init__(self, spark: SparkSession, path: str | None):
        self._folder = Location(spark, path) if path else None

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless ``step`` is already marked complete.

        ``action`` must be idempotent, because the job may stop before the marker is written.
        """
        marker = self._folder and self._folder / f"{escape_path_segment(step)}.done"
        if marker and marker.exists():
            return
        action()
        if marker:
            marker.touch()
