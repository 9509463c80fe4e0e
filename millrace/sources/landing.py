"""Read and write the landing folder, where change events arrive as JSON.

Producers write one event per file, which may span multiple lines. Millions of small files are slow
to list and open, so the folder may also contain ``*.jsonl`` files with one event per line, and
*bundles*: ``*.bundle`` subfolders in which each JSON line represents one landed file and includes
its arrival number. Files are read whole, so each should stay below a few hundred megabytes.

In every format, an event is read as ``file_no``, ``landed_at`` and the unparsed ``body``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    current_timestamp,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    posexplode_outer,
    regexp_replace,
    shiftleft,
    split,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)

from millrace.folders import Folder
from millrace.sources.files import (
    BUNDLE_SUFFIX,
    ReadLimits,
    StreamSource,
    stream_folder,
)

LANDED_SCHEMA = "file_no bigint, landed_at timestamp, body string"
LINES_SUFFIX = ".jsonl"
MAX_LINES_PER_FILE = 200_000
BUNDLE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_PATH_COL = "_path"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read all files currently in the landing folder, except zero-byte files."""
    return _to_landed_rows(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    ).drop(_PATH_COL)


def stream_landing(
    spark: SparkSession, path: str, limits: ReadLimits = ReadLimits()
) -> StreamSource:
    """Stream existing and newly arriving landing files, processing each file once."""
    source = stream_folder(spark, path, "text", "value string", limits, wholetext=True)
    return source.transform(_to_landed_rows)


def find_empty_files(landed_df: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the zero-byte files in a :func:`stream_landing` micro-batch as landed rows.

    Scans yield no rows for these files, so they are read from the checkpoint's file source log.
    """
    source_log_glob = f"{checkpoint}/sources/0/{batch_id}{{,.compact}}"
    source_log_df = landed_df.sparkSession.read.json(
        source_log_glob, "path string, timestamp bigint, batchId bigint"
    )
    path = _strip_uri_scheme(col("path"))
    modified_at = timestamp_millis("timestamp")
    files_df = source_log_df.filter(
        (col("batchId") == batch_id) & ~_is_line_delimited(path)
    ).select(
        _derive_file_number(path, modified_at).alias("file_no"),
        modified_at.alias("landed_at"),
        lit("").alias("body"),
        path.alias(_PATH_COL),
    )
    return files_df.join(landed_df.select(_PATH_COL), _PATH_COL, "left_anti").drop(
        _PATH_COL
    )


def write_landing(events_df: DataFrame, path: str) -> None:
    """Atomically write all event bodies to the landing folder, keeping ``file_no`` if present."""
    has_file_no = "file_no" in events_df.columns
    name = f"events-{uuid.uuid4().hex}{BUNDLE_SUFFIX if has_file_no else LINES_SUFFIX}"
    with (Folder.at(events_df.sparkSession, path) / name).staged() as staging:
        if has_file_no:
            bundle_df = events_df.select(
                "file_no", current_timestamp().alias("landed_at"), "body"
            )
            writer = bundle_df.write.format("json").options(**BUNDLE_OPTIONS)
        else:
            writer = events_df.select("body").write.format("text")
        writer.save(staging, maxRecordsPerFile=MAX_LINES_PER_FILE)


def _to_landed_rows(files: DataFrame) -> DataFrame:
    path = _strip_uri_scheme(col("_metadata.file_path"))
    modified_at = col("_metadata.file_modification_time")
    lines = array_remove(split("value", "\n"), "")
    with_metadata_df = files.select(
        path.alias(_PATH_COL),
        modified_at.alias("landed_at"),
        _derive_file_number(path, modified_at).alias("file_no"),
        when(_is_line_delimited(path), lines).otherwise(array("value")).alias("bodies"),
    )
    # Use an outer generator so Spark doesn't infer a filter that would split each file twice.
    exploded_df = with_metadata_df.select(
        "*", posexplode_outer("bodies").alias("line", "body")
    )
    plain_record = expr("struct(file_no + line AS file_no, landed_at, body)")
    bundle_record = from_json(
        "body", LANDED_SCHEMA, {**BUNDLE_OPTIONS, "mode": "FAILFAST"}
    )
    record = when(
        col(_PATH_COL).contains(f"{BUNDLE_SUFFIX}/"), bundle_record
    ).otherwise(plain_record)
    # The generator blocks predicate pushdown, so each line is parsed only once.
    return exploded_df.filter("line IS NOT NULL").select(
        inline(array(record)), _PATH_COL
    )


def _is_line_delimited(path: Column) -> Column:
    return path.rlike(rf"\{LINES_SUFFIX}(/|$)|\{BUNDLE_SUFFIX}/")


def _strip_uri_scheme(uri: Column) -> Column:
    """Strip the URI scheme, which Spark formats inconsistently."""
    return regexp_replace(uri, "^[^/]*/+", "")


def _derive_file_number(path: Column, modified_at: Column) -> Column:
    """Derive a file number from the modification time in epoch seconds plus 31 low-order bits.

    For whole-second timestamps, the low bits hold a 30-bit hash of the path. Otherwise they hold
    the millisecond and 20 bits of that hash. The ordering is deterministic in both cases.
    """
    millisecond = pmod(unix_millis(modified_at), 1000)
    path_hash = xxhash64(path)
    millis_and_hash = shiftleft(1024 + millisecond, 20) + pmod(path_hash, 1 << 20)
    low_bits = when(millisecond == 0, pmod(path_hash, 1 << 30)).otherwise(
        millis_and_hash
    )
    return shiftleft(unix_seconds(modified_at), 31) + low_bits
