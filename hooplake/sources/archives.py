"""Expand rows of downloaded ZIP archives into one row per archive member.

Spark has no ZIP reader, so each task opens the archives in its partition with the standard
library. ZIP files are not splittable: parallelism depends on the number of archives, and each
archive or member is subject to Spark's 2 GiB limit on a single value.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hooplake.functions.dates import utc_month
from hooplake.operators.quality import QualityError

_MEMBER = pa.schema(
    [
        ("member_no", pa.int32()),
        ("member_path", pa.string()),
        ("file_name", pa.string()),
        ("namesakes", pa.int32()),
        ("size_bytes", pa.int64()),
        ("line_count", pa.int64()),
        ("sha256", pa.string()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)
_CHUNK_BYTES = 1 << 20
_BUFFER_BYTES = 32 << 20

# Exceptions raised by zipfile and its codecs on truncated, corrupt, encrypted or unsupported input.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def latest_download_month(archives_df: DataFrame) -> str:
    """Return the UTC month of the latest download, or raise ``QualityError`` if there is none."""
    month = archives_df.agg(utc_month(F.max("downloaded_at"))).first()[0]
    if month is None:
        raise QualityError("there are no downloads")
    return month


def expand_archives(
    archives_df: DataFrame, with_content: bool = True, without: Collection[str] = ()
) -> DataFrame:
    """Expand ``zip_bytes`` into one row per member, repeating the archive's other columns.

    Directory entries are skipped. ``file_name`` is the member's base name, and ``namesakes`` counts
    the members of the archive with that name. An unreadable archive produces a single row with
    ``member_no`` 0 and an ``error``, so a failed download is never partially ingested. Members
    named in ``without`` are still validated but are excluded from the output.
    """
    schema = StructType(
        [*archives_df.drop("zip_bytes").schema, *from_arrow_schema(_MEMBER)]
    )
    unpack = partial(
        _iter_members, with_content=with_content, without=frozenset(without)
    )
    members_df = archives_df.mapInArrow(partial(_expand_batches, unpack=unpack), schema)
    return members_df if with_content else members_df.drop("content")


def _expand_batches(
    batches: Iterator[pa.RecordBatch], unpack: Callable[[bytes], Iterator[dict]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns("zip_bytes")
        row_indices, members, buffered_bytes = [], [], 0
        for row_index, zip_bytes in enumerate(batch["zip_bytes"]):
            for member in unpack(zip_bytes.as_py() or b""):
                row_indices.append(row_index)
                members.append(member)
                buffered_bytes += len(member.get("content", b""))
                if buffered_bytes >= _BUFFER_BYTES:
                    yield _build_output_batch(passthrough.take(row_indices), members)
                    row_indices, members, buffered_bytes = [], [], 0
        if members:
            yield _build_output_batch(passthrough.take(row_indices), members)


def _build_output_batch(
    passthrough: pa.RecordBatch, members: list[dict]
) -> pa.RecordBatch:
    member_batch = pa.RecordBatch.from_pylist(members, _MEMBER)
    return pa.record_batch(
        passthrough.columns + member_batch.columns,
        passthrough.schema.names + _MEMBER.names,
    )


def _iter_members(
    download: bytes, with_content: bool, without: Collection[str]
) -> Iterator[dict]:
    """Validate the whole archive in small chunks, then yield its members one at a time."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(download))
        entries = [
            entry for entry in archive.infolist() if not entry.filename.endswith("/")
        ]
        member_metadata = [_read_member_metadata(archive, entry) for entry in entries]
    except _DAMAGE as exc:
        yield {"member_no": 0, "error": f"{type(exc).__name__}: {exc}"}
        return
    name_counts = Counter(member["file_name"] for member in member_metadata)
    for member_no, (entry, member) in enumerate(zip(entries, member_metadata), start=1):
        if member["file_name"] in without:
            continue
        content = {"content": archive.read(entry)} if with_content else {}
        yield {
            "member_no": member_no,
            "namesakes": name_counts[member["file_name"]],
            **member,
            **content,
        }


def _read_member_metadata(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> dict:
    digest = hashlib.sha256()
    size = 0
    newline_count = 0
    has_unterminated_line = False
    with archive.open(entry) as member:
        while chunk := member.read(_CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
            newline_count += chunk.count(b"\n")
            has_unterminated_line = not chunk.endswith(b"\n")
    return {
        "member_path": entry.filename,
        "file_name": entry.filename.rpartition("/")[2],
        "size_bytes": size,
        "line_count": newline_count + has_unterminated_line,
        "sha256": digest.hexdigest(),
    }
