"""Streaming file source that reads a folder in bounded micro-batches."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.folders import Folder

# Subfolders with these suffixes ("parts") are immutable and published by atomic rename. Their rows
# are unordered, so a part must never be split across micro-batches.
PART_SUFFIX, BUNDLE_SUFFIX = ".part", ".bundle"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class ReadLimits(NamedTuple):
    """Batch size and file age limits for a streaming file source.

    Attributes:
        max_files: Approximate number of files per micro-batch, oldest first. A batch may exceed
            this to read a part in full. Drain any backlog before removing this limit.
        max_age: Maximum file age relative to the newest file seen, such as "7d". Older files are
            ignored. Spark tracks every file within this age, so set it for long-running streams.
            The default avoids skipping restored files or the first files of a slow write.
    """

    max_files: int | None = None
    max_age: str = "36500d"

    def options(self) -> dict[str, object]:
        rate_limit = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return {"recursiveFileLookup": True, "maxFileAge": self.max_age, **rate_limit}


@dataclass(frozen=True)
class StreamSource:
    """A streaming DataFrame with an optional reader for micro-batches that contain only file paths.

    ``read`` takes the micro-batch and the stream's checkpoint path, and returns the files' rows.
    """

    stream: DataFrame
    read: Callable[[DataFrame, str], DataFrame] | None = None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> StreamSource:
        """Return a new source with the stateless transformation ``func`` applied to its rows."""
        if self.read is None:
            return StreamSource(func(self.stream))
        return StreamSource(
            self.stream,
            lambda batch_df, checkpoint: func(self.read(batch_df, checkpoint)),
        )

    def rows_of(self, batch_df: DataFrame, checkpoint: str) -> DataFrame:
        return self.read(batch_df, checkpoint) if self.read else batch_df


def stream_folder(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    limits: ReadLimits,
    **options: object,
) -> StreamSource:
    """Stream the folder's existing and newly arriving files, processing each file once."""
    Folder.at(spark, path).create()
    if not limits.max_files:
        reader = spark.readStream.options(**limits.options(), **options)
        return StreamSource(reader.load(path, file_format, schema))

    def read_batch(listing_df: DataFrame, checkpoint: str) -> DataFrame:
        reader = listing_df.sparkSession.read
        paths = _resolve_batch_paths(listing_df, Folder.at(spark, checkpoint) / "parts")
        return reader.load(
            paths, file_format, schema, recursiveFileLookup=True, **options
        )

    listing_stream = spark.readStream.load(
        path, "binaryFile", _LISTING_SCHEMA, **limits.options()
    )
    return StreamSource(listing_stream.select("path"), read_batch)


def _resolve_batch_paths(listing_df: DataFrame, claims_dir: Folder) -> list[str]:
    """Return a batch's standalone files and the parts not claimed by an earlier batch.

    The read limits bound the size of the listing collected to the driver.
    """
    standalone_paths, hashes_by_part = [], {}
    for row in listing_df.collect():
        parent, _, name = row.path.rpartition("/")
        if parent.endswith((PART_SUFFIX, BUNDLE_SUFFIX)):
            hashes_by_part.setdefault(parent, set()).add(_digest(name))
        else:
            standalone_paths.append(row.path)
    return standalone_paths + [
        part
        for part, hashes in hashes_by_part.items()
        if _claim_part(part, hashes, claims_dir)
    ]


def _claim_part(part_path: str, name_hashes: set[str], claims_dir: Folder) -> bool:
    """Claim the part if it is unclaimed, and return whether this batch owns it.

    A marker in ``claims_dir`` records one file name hash from the first batch to see the part.
    Modification times can't identify that batch, because Spark breaks ties arbitrarily.
    """
    part_hash = _digest(part_path)
    marker_dir = claims_dir / f"{part_hash[:2]}/{part_hash}"
    if markers := marker_dir.names():
        return markers[0] in name_hashes
    (marker_dir / min(name_hashes)).create()
    return True


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
