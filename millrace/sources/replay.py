"""Replay a stored table to a streaming job, for backfills and test runs.

The rows are staged unchanged in a single parallel write, then moved to the target batch by batch.
Each replay function returns a generator that yields after every batch, and at least once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, width_bucket

from millrace.folders import Folder
from millrace.sources.files import BUNDLE_SUFFIX, PART_SUFFIX
from millrace.sources.landing import BUNDLE_OPTIONS, MAX_LINES_PER_FILE

MIN_REPLAY_BATCHES = 2
ROWS_PER_REPLAY_BATCH = 5_000_000_000

_MIN_LINES_PER_FILE = 3000


def equal_width_buckets(
    df: DataFrame, column: Column | str, min_buckets: int = MIN_REPLAY_BATCHES
) -> Column:
    """Assign batch numbers from equal-width buckets of a numeric column, more for larger tables."""
    row_count, min_value, max_value = df.agg(
        count("*"), F.min(column), F.max(column)
    ).first()
    num_buckets = max(min_buckets, math.ceil(row_count / ROWS_PER_REPLAY_BATCH))
    bucket = width_bucket(column, lit(min_value), lit(max_value), num_buckets)
    return least(bucket, lit(num_buckets))


def replay_table(df: DataFrame, batch_col: Column, path: str) -> Iterator[None]:
    """Append the rows to the table at ``path``, in ascending order of ``batch_col``."""
    return _replay(df, batch_col, path, PART_SUFFIX, "parquet", {})


def replay_landing(files_df: DataFrame, batch_col: Column, path: str) -> Iterator[None]:
    """Replay archived landing files as compressed bundles, in ascending order of ``batch_col``."""
    # Each landing file is read by a single task, so aim for one file per core.
    lines_per_core = files_df.count() // (
        MIN_REPLAY_BATCHES * files_df.sparkSession.sparkContext.defaultParallelism
    )
    lines_per_file = min(max(lines_per_core, _MIN_LINES_PER_FILE), MAX_LINES_PER_FILE)
    options = BUNDLE_OPTIONS | {
        "maxRecordsPerFile": str(lines_per_file),
        "compression": "gzip",
    }
    return _replay(files_df, batch_col, path, BUNDLE_SUFFIX, "json", options)


def _replay(
    df: DataFrame,
    batch_col: Column,
    path: str,
    suffix: str,
    file_format: str,
    options: dict[str, str],
) -> Iterator[None]:
    target_dir = Folder.at(df.sparkSession, path).create()
    staging_dir = target_dir.hidden_sibling()
    batched_df = df.withColumn("instalment", batch_col.cast("bigint"))
    batched_df.write.save(
        staging_dir.path, file_format, partitionBy="instalment", **options
    )
    batch_numbers = sorted(int(name.partition("=")[2]) for name in staging_dir.names())
    for batch_number in batch_numbers:
        (staging_dir / f"instalment={batch_number}").move_to(
            target_dir / f"replay-{batch_number}{suffix}"
        )
        yield
    if not batch_numbers:
        yield
