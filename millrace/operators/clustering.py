"""Cluster rows into files to enable data skipping for filters on the clustering columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    length,
    regexp_extract,
    row_number,
    spark_partition_id,
    xxhash64,
)

ROWS_PER_FILE = 2_000_000
MIN_FILES = 4


def cluster_by(
    df: DataFrame,
    columns: Sequence[str],
    row_count: int,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Range-partition the rows by ``columns`` and sort within each partition.

    ``row_count`` is only used to size the files, so an estimate is enough. A hash salt spreads a
    value with too many rows for one file across adjacent files. The salt includes the input
    partition ID, so even identical rows can be split.
    """
    num_files = max(MIN_FILES, math.ceil(row_count / rows_per_file))
    salted = df.withColumn("_spread", xxhash64(*df.columns, spark_partition_id()))
    partitioned = salted.repartitionByRange(num_files, *columns, "_spread")
    return partitioned.drop("_spread").sortWithinPartitions(*columns)


def with_file_index(df: DataFrame, name: str = "file_index") -> DataFrame:
    """Add each row's zero-based file index, numbering the files of a single write in task order."""
    with_file = df.withColumn("_file", col("_metadata.file_name"))
    task_id = regexp_extract("_file", r"\d+", 0).try_cast("bigint")
    # The unpartitioned window holds only one row per file.
    index = row_number().over(Window.orderBy(task_id, length("_file"), "_file")) - 1
    files = with_file.select("_file").distinct().withColumn(name, index)
    return with_file.join(files, "_file").drop("_file")
