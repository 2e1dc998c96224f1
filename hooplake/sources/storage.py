"""Hadoop file system operations and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timedelta, timezone
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooplake.session import is_local

# Marker file indicating that a folder has been fully written.
COMPLETE_MARKER = "_COMPLETE"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def escape_path_segment(value: object) -> str:
    """Percent-encode a value for use within a file name, so it cannot inject path separators."""
    return quote(str(value), safe="")


class StoredFile(NamedTuple):
    key: str
    modified: datetime
    size: int


class Location:
    """A path on a Hadoop file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def key(self) -> str:
        """The fully qualified path, as it appears in file listings."""
        return self._system.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The encoded URI, including its scheme, for use by external programs."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def contains(self, name: str) -> bool:
        """Return whether this is a folder containing an entry called ``name``."""
        return self._system.isDirectory(self._path) and (self / name).exists()

    def touch(self) -> None:
        """Create an empty marker file and any missing parent folders."""
        self._system.create(self._path, True).close()

    def read(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path)) as file:
            return bytes(file.readAllBytes())

    def create(self, content: bytes) -> None:
        """Write a small new file under a temporary name, then rename it once it is complete."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_file._path, False)) as file:
            file.write(content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move a file or folder to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._system, self._path, target._system, target._path, False, hadoop_conf
        )

    def walk(self) -> Iterator[StoredFile]:
        """Recursively yield all files, including the empty and hidden ones that Spark skips."""
        folders = [self._path] if self.exists() else []
        while folders:
            entries = self._system.listStatus(folders.pop())
            for entry in map(entries.__getitem__, range(len(entries))):
                if entry.isDirectory():
                    folders.append(entry.getPath())
                else:
                    modified = _EPOCH + timedelta(
                        milliseconds=entry.getModificationTime()
                    )
                    yield StoredFile(
                        entry.getPath().toString(), modified, entry.getLen()
                    )

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if this is not a folder."""
        if not self._system.isDirectory(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of ``column``, parsed from ``column=value`` subfolders."""
        name_parts = (name.partition("=") for name in self.children())
        return [
            unquote(value) for name, sep, value in name_parts if sep and name == column
        ]


class ManagedFolder(Location):
    """A uniquely named folder created by this object. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder, marker first, so a partially deleted folder never looks complete."""
        self._system.delete((self / COMPLETE_MARKER)._path, False)
        self._system.delete(self._path, True)

    def date_in_name_order(self) -> None:
        """Set increasing modification times so that streams read the files in name order."""
        for mtime_seconds, name in enumerate(self.children(), start=1):
            self._system.setTimes((self / name)._path, 1_000 * mtime_seconds, -1)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a session that runs in one process may leave that setting out; it gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = ManagedFolder(
        spark, checkpoint_dir or tempfile.gettempdir(), f"hooplake-{label}"
    )
    folder.remove_on_exit()
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Create a folder with ``create_scratch_folder`` and return its path."""
    return create_scratch_folder(spark, label).path


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, so the optimizer knows its size."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class StagedDataFrame:
    """A DataFrame materialized to shared scratch storage and read back as ``rows``.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size of
    the result. As a context manager, it returns ``rows`` and deletes the staged files on exit.
    """

    def __init__(self, df: DataFrame, label: str = "step", compression: str = "snappy"):
        self._folder = create_scratch_folder(df.sparkSession, label)
        path = f"{self._folder.path}/rows"
        df.write.parquet(path, compression=compression)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Materialize ``df`` to scratch storage for the lifetime of the application."""
    return StagedDataFrame(df, label).rows
