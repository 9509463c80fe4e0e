"""Packing of tokenised documents into fixed-capacity training sequences.

Only the length histogram is collected to the driver. The resulting plan assigns a slot to the n-th
piece of each length. Spark then ranks the pieces and joins them to their slots.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_slices,
)
from millrace.llm.frames import (
    hash_range_bucket,
    limit_arrow_batches,
    get_shuffle_partitions,
    materialise,
    sum_preceding,
    unwrap_struct,
)
from millrace.llm.patterns import Pattern, plan_patterns
from millrace.llm.tokens import Encoder

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "abreast",
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise ``text``, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (a checksum of the token ids
    as little-endian 32-bit integers) and, if ``with_ids`` is set, ``ids``. Pieces are aligned to
    the end of the document, so only the first can be shorter than ``capacity``.

    A null or empty text produces only ``end_id``. Duplicate rows produce duplicate pieces, and
    other columns are ignored. Texts are never truncated. Empty input returns no rows.
    ``tokenizer_file`` only needs to exist on the driver.
    """
    limit_arrow_batches(documents)
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for part in text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][part])
                ids = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                pieces = _build_piece_batch(batch["doc_id"][part], ids, sizes, capacity)
                yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are numbered from 0 and filled contiguously. Raises ``ValueError`` if any ``length``
    is null or outside [1, ``capacity``]. Duplicate rows each get their own slot, and the result is
    deterministic. Pieces of equal length are ranked in hash buckets to avoid skew from the many
    full-length pieces.
    """
    bucketed = (
        materialise(pieces)
        .select(struct("*").alias("piece"), "length", xxhash64("*").alias("turn"))
        .withColumn(
            "slice", hash_range_bucket(col("turn"), get_shuffle_partitions(pieces))
        )
    )
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in bucketed.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    # Safe to broadcast: the slot table has a few rows per length, regardless of the piece count.
    slots = broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan_patterns(histogram)))
    )

    buckets = bucketed.groupBy("length", "slice").count()
    buckets = buckets.withColumn("base", sum_preceding("count", ["length"], "slice"))
    row_num = row_number().over(Window.partitionBy("length", "slice").orderBy("turn"))
    ranked = bucketed.join(buckets, ["length", "slice"]).withColumn(
        "rank", col("base") + row_num - 1
    )
    return unwrap_struct(
        ranked.join(slots, "length").filter("rank >= first_rank AND rank < end_rank"),
        "piece",
        sequence_id=expr("first_sequence + (rank - first_rank) div abreast"),
        offset=expr("first_offset + (rank - first_rank) % abreast * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    doc_idx = parent_indices(counts)
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    ends = sizes[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    checksums = [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": pa.array(checksums, pa.int64()),
            "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
        }
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Map piece rank ranges to sequences and offsets, with one row per pattern and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, group in groupby(pattern):
            pieces_per_seq = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_seq * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    sequence_id,
                    offset,
                    pieces_per_seq,
                )
            )
            offset += pieces_per_seq * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
