"""Table schema metadata, stored alongside the data files.

Partitions written at different times may have different columns. Spark would either infer the
schema from one file and miss columns, or open every file to merge their schemas. Each write
therefore records the merged schema.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hooplake.operators.quality import QualityError
from hooplake.sources.storage import Location

# Suffix of the column that stores partition values that are unsafe to use in folder names.
IN_FULL = "_in_full"

_SCHEMA_FOLDER = "_schema"


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the latest merged schema, or None if absent, as for an externally written table."""
    if not Location(spark, path).contains(_SCHEMA_FOLDER):
        return None
    folder = Location(spark, f"{path}/{_SCHEMA_FOLDER}")
    versions = [name for name in folder.children() if name.endswith(".json")]
    return (
        StructType.fromJson(json.loads((folder / versions[-1]).read()))
        if versions
        else None
    )


def record_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Merge new columns into the stored schema. Raise ``QualityError`` on a column type change."""
    stored_fields = {
        field.name.lower(): field for field in read_stored_schema(spark, path) or []
    }
    for field in schema:
        stored_type = stored_fields.get(
            field.name.lower(), field
        ).dataType.simpleString()
        if stored_type != field.dataType.simpleString():
            raise QualityError(
                f"wrong types: {field.name} is stored as {stored_type} in {path}"
            )
    if new_fields := [
        field for field in schema if field.name.lower() not in stored_fields
    ]:
        folder = Location(spark, path) / _SCHEMA_FOLDER
        merged_schema = StructType([*stored_fields.values(), *new_fields])
        (folder / f"{len(folder.children()):06}.json").create(
            merged_schema.json().encode()
        )
