"""Write-once and append-only Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from millrace.folders import Folder
from millrace.session import get_table_codec
from millrace.sources.files import PART_SUFFIX, ReadLimits, StreamSource, stream_folder
from millrace.sources.keyed_table import (
    ADDED,
    KeyedTable,
    filter_added_after,
    conform_to_schema,
)
from millrace.sources.marks import IdempotencyKey


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table atomically and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    with Folder.at(spark, path).staged() as staging_path:
        rows.write.parquet(staging_path, compression=get_table_codec(spark))
    return spark.read.schema(rows.schema).parquet(path)


def append_part(rows: DataFrame, path: str, name: str | IdempotencyKey) -> bool:
    """Append the rows to a table as one subfolder, unless a part with that name already exists.

    Returns whether anything was written.
    """
    part_dir = Folder.at(rows.sparkSession, path) / f"{name}{PART_SUFFIX}"
    if part_dir.exists():
        return False
    with part_dir.staged() as staging_path:
        rows.write.parquet(staging_path, compression=get_table_codec(rows.sparkSession))
    return True


def part_name() -> Column:
    """Return the name of the part that contains each row read by :func:`read_table`."""
    return regexp_extract("_metadata.file_path", rf"([^/]*)\{PART_SUFFIX}/[^/]*$", 1)


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read all committed rows, or a keyed table's current snapshot. Missing columns read as null.

    Without ``schema``, every file footer is read to infer a merged schema.
    """
    if keyed_table := KeyedTable.found_at(spark, path):
        return (
            conform_to_schema(keyed_table.read(), _to_struct_type(schema))
            if schema
            else keyed_table.read()
        )
    reader = spark.read.option("recursiveFileLookup", True)
    return (
        reader.schema(schema) if schema else reader.option("mergeSchema", True)
    ).parquet(path)


def stream_table_parts(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    read_limits: ReadLimits = ReadLimits(),
) -> StreamSource:
    """Stream an append-only table's existing and new rows. Micro-batches contain whole parts."""
    return stream_folder(spark, path, "parquet", schema, read_limits)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    checkpoint: str,
    read_limits: ReadLimits = ReadLimits(),
) -> DataFrame:
    """Stream any table's existing and new rows, with no ordering guarantee.

    A keyed table's initial snapshot is copied to ``checkpoint`` so that compaction doesn't re-emit
    those rows. The stream fails if a later write to a keyed table may have removed a row.
    """
    schema = _to_struct_type(schema)
    snapshot_dir = Folder.at(spark, f"{checkpoint}/start")
    if not snapshot_dir.names():
        if keyed_table := KeyedTable.found_at(spark, path):
            version = keyed_table.version()
            write_table(
                conform_to_schema(keyed_table.read(version), schema),
                f"{snapshot_dir.path}/{version}",
            )
        else:
            Folder.at(spark, path).create()
            (snapshot_dir / "-1").create()
    [version] = map(int, snapshot_dir.names())

    def stream_parquet(source_path: str, read_schema: StructType) -> DataFrame:
        return spark.readStream.load(
            source_path, "parquet", read_schema, **read_limits.options()
        )

    incremental_df = filter_added_after(
        stream_parquet(path, StructType([*schema]).add(ADDED, "boolean")), version
    )
    return (
        incremental_df
        if version < 0
        else stream_parquet(f"{snapshot_dir.path}/{version}", schema).union(
            incremental_df
        )
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
