"""Distributed listing and whole-file reads of large directory trees, using PyArrow filesystems.

The listing is a DataFrame, so no single process has to hold or plan a scan over all the paths.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooplake.sources.storage import Location, materialize, create_local_relation

# Maximum folders a task lists per starting folder. The rest are redistributed in the next round.
_MAX_FOLDERS_PER_LISTING = 64
_BUFFER_ROWS = 10_000
_BUFFER_BYTES = 8 << 20

PathLabelParser = Callable[[str], dict | None]


def is_arrow_accessible(folder: Location) -> bool:
    """Return True if PyArrow can access the folder from an executor.

    This is False for a folder reachable only through Spark's own connectors or credentials.
    """
    probe_rdd = folder.spark.sparkContext.parallelize([folder.uri], 1)
    return all(probe_rdd.map(_is_folder).collect())


def list_tree(folder: Location, label: PathLabelParser, label_schema: str) -> DataFrame:
    """Recursively list the files under a folder, including empty and hidden ones.

    The result has ``path`` (relative to the folder), ``size`` and the ``label_schema`` columns.
    ``label`` parses a path into a dict of those columns' values, or returns None to skip the file.
    """
    spark, file_dfs = folder.spark, []
    schema = StructType.fromDDL(
        f"unlisted STRING, path STRING, size LONG, {label_schema}"
    )
    list_partition = partial(
        _list_batches, uri=folder.uri, label=label, schema=to_arrow_schema(schema)
    )
    folders_df = create_local_relation(spark, [("",)], "unlisted STRING")
    while True:
        entries_df = materialize(
            folders_df.mapInArrow(list_partition, schema), "listing"
        )
        file_dfs.append(entries_df.where(col("path").isNotNull()).drop("unlisted"))
        pending_df = entries_df.where(col("unlisted").isNotNull()).select("unlisted")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        folders_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "unlisted"
        )


def file_content(folder: Location, path: Column | str) -> Column:
    """Return a binary column with the content of the file at ``path``, relative to the folder.

    Filters on other columns are applied first, and no file is opened if the column is pruned.
    """
    uri = folder.uri

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = _resolve_filesystem(uri)
        for paths in batches:
            contents, buffered_bytes = [], 0
            for relative_path in paths.to_pylist():
                with fs.open_input_file(root + relative_path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
            if contents:
                yield pa.array(contents, pa.binary())

    return read_files(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(uri)
    return fs, f"{root.rstrip('/')}/"


def _is_folder(uri: str) -> bool:
    try:
        fs, root = FileSystem.from_uri(uri)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_batches(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    label: PathLabelParser,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(uri)
    start_paths = (path for batch in batches for path in batch["unlisted"].to_pylist())
    entries = (
        entry for path in start_paths for entry in _iter_entries(fs, root, path, label)
    )
    while rows := list(islice(entries, _BUFFER_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_entries(
    fs: FileSystem, root: str, start_path: str, label: PathLabelParser
) -> Iterator[dict]:
    """Yield matching files breadth-first up to the folder limit, then the unvisited folders."""
    queue, num_listed = deque([start_path]), 0
    while queue and num_listed < _MAX_FOLDERS_PER_LISTING:
        num_listed += 1
        for entry in fs.get_file_info(FileSelector(root + queue.popleft())):
            # Skip names that cannot be decoded, as Hadoop's listings do.
            with suppress(UnicodeDecodeError):
                path = entry.path.removeprefix(root)
                if entry.type == FileType.Directory:
                    queue.append(path)
                elif entry.is_file and (labels := label(path)) is not None:
                    yield {"path": path, "size": entry.size, **labels}
    yield from ({"unlisted": path} for path in queue)
