"""Reduce each document to its shingle count and the shingles it shares with other documents.

Jaccard similarity needs nothing else, and for most documents this is very little data. Shingles
are compared by 64-bit hash, in buckets whose number scales with the corpus. Shared shingles are
then shuffled to the bucket of each document that contains them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from millrace.llm.arrays import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    split_words,
    text_slices,
)
from millrace.llm.frames import limit_arrow_batches

_WHITE_SPACE = b" \t\n\v\f\r"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A row either describes one document or packs postings: shingles and their doc ids ("holders").
_SHUFFLE_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int64()),
    }
)
_PROFILE_SCHEMA = "doc_id long, size long, shingles array<long>"
_SHUFFLE_SCHEMA = f"bucket long, {_PROFILE_SCHEMA}, holders array<long>"


def find_shared_shingles(
    documents: DataFrame, width: int, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and its shared ``shingles``.

    Each bucket receives the shingles of about ``bucket_bytes`` of text. A batch sends at most two
    postings per shingle to that shingle's bucket; the rest are already known to be shared.
    """
    limit_arrow_batches(documents)
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    total_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + 16)).first()[0] or 0
    )
    num_buckets = max(
        total_bytes // bucket_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                shingles, sizes = shingle_sets(batch["text"][row_slice], width)
                yield from _build_shuffle_batches(
                    batch["doc_id"][row_slice].to_numpy(), shingles, sizes, num_buckets
                )

    def emit_shared(shuffle_rows: pa.Table) -> pa.Table:
        return _emit_shared_shingles(shuffle_rows, num_buckets)

    # Sort so that a retried task builds the same batches and emits the same postings.
    shuffle_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        shingle_partition, _SHUFFLE_SCHEMA
    )
    shared_df = shuffle_df.groupBy("bucket").applyInArrow(emit_shared, _SHUFFLE_SCHEMA)
    return shared_df.groupBy("bucket").applyInArrow(_build_profiles, _PROFILE_SCHEMA)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their count. A short text has one shingle."""
    words, counts = split_words(texts, _WHITE_SPACE)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad each text so that its shingles don't include words from the next text.
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def _build_shuffle_batches(
    doc_ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(shingles)
    is_known_shared = np.zeros(len(shingles), bool)
    sorted_shingles = shingles[order]
    is_known_shared[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = True
    known_shared = list_array(
        shingles[is_known_shared],
        lengths_to_offsets(is_known_shared)[lengths_to_offsets(sizes)],
    )
    doc_buckets = _document_buckets(doc_ids, num_buckets)
    yield pa.record_batch(
        [doc_buckets, doc_ids, sizes, known_shared, pa.nulls(len(sizes))],
        _SHUFFLE_ARROW_SCHEMA,
    )
    candidates = shingles[~is_known_shared]
    yield _pack_postings(
        candidates,
        doc_ids[parent_indices(sizes)[~is_known_shared]],
        candidates % num_buckets,
    )


def _emit_shared_shingles(shuffle_rows: pa.Table, num_buckets: int) -> pa.Table:
    """Pass document rows through and route shared shingles to their documents' buckets."""
    doc_rows, shingles, doc_ids = _unpack_shuffle_rows(shuffle_rows)
    sorted_shingles = np.sort(shingles.to_numpy())
    is_shared = pc.is_in(
        shingles,
        pa.array(sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]),
    )
    shingles, doc_ids = (
        column.filter(is_shared).to_numpy() for column in (shingles, doc_ids)
    )
    shared_postings = _pack_postings(
        shingles, doc_ids, _document_buckets(doc_ids, num_buckets)
    )
    return pa.concat_tables([doc_rows, pa.table(shared_postings)])


def _build_profiles(shuffle_rows: pa.Table) -> pa.Table:
    """Merge a bucket's document rows and shared postings into one row per document."""
    doc_rows, shingles, doc_ids = _unpack_shuffle_rows(shuffle_rows)
    known_shared, counts = flatten_lists(doc_rows["shingles"])
    doc_ids = np.append(
        doc_ids.to_numpy(), np.repeat(doc_rows["doc_id"].to_numpy(), counts)
    )
    order = np.argsort(doc_ids, kind="stable")
    sizes = doc_rows.group_by("doc_id", use_threads=False).aggregate([("size", "max")])
    sizes = sizes.sort_by("doc_id").rename_columns({"size_max": "size"})
    offsets = np.append(
        np.searchsorted(doc_ids[order], sizes["doc_id"].to_numpy()), len(order)
    )
    shared_shingles = list_array(
        np.append(shingles.to_numpy(), known_shared)[order], offsets
    )
    return sizes.append_column("shingles", shared_shingles)


def _document_buckets(doc_ids: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((doc_ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(24)).view(
        np.int64
    ) % num_buckets


def _pack_postings(
    shingles: np.ndarray, doc_ids: np.ndarray, buckets: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, keeping equal doc ids adjacent to compress well."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    list_columns = [
        list_array(column[order], offsets) for column in (shingles, doc_ids)
    ]
    nulls = pa.nulls(len(offsets) - 1)
    return pa.record_batch(
        [buckets[order[offsets[:-1]]], nulls, nulls, *list_columns],
        _SHUFFLE_ARROW_SCHEMA,
    )


def _unpack_shuffle_rows(
    shuffle_rows: pa.Table,
) -> tuple[pa.Table, pa.ChunkedArray, pa.ChunkedArray]:
    """Return the document rows, and the flattened shingles and doc ids of the posting rows."""
    is_posting_row = shuffle_rows["doc_id"].is_null()
    shingles = pc.list_flatten(shuffle_rows["shingles"].filter(is_posting_row))
    return (
        shuffle_rows.filter(pc.invert(is_posting_row)),
        shingles,
        pc.list_flatten(shuffle_rows["holders"]),
    )
