"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample. Inference is a single scan with no shuffle: each text is
split into windows, each byte is classified, and the class probabilities are averaged per document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from millrace.llm import gru
from millrace.llm.arrays import parent_indices, concat_ranges, run_offsets, utf8_bytes
from millrace.llm.frames import limit_arrow_batches

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 4 * _WINDOW_BYTES
# Windows per inference batch, sized so that the hidden states fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1024
_MAX_UNITS = 128
_SAMPLE_HASH_RANGE = 1 << 52


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: gru.Network | None


def fit_language_model(
    labelled: DataFrame,
    documents_per_language: int = 900,
    max_languages: int = 500,
    units_per_language: int = 2,
    steps_per_language: int = 60,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples up to ``documents_per_language`` texts per language and takes a 256-byte excerpt from
    each at a pseudorandom offset. The sample is independent of row order and partitioning.
    Hidden size and training steps scale with the number of languages, counted as at least four.

    Raises ``ValueError`` if there are more than ``max_languages`` languages. With no training
    data, returns a model that always predicts ``und``.
    """
    valid_df = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts_df.take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"found more than {max_languages} languages")
    if not counts:
        return LanguageModel((), None)
    sample = sorted(
        _sample_excerpts(valid_df, counts, documents_per_language).collect()
    )
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), False, True
    )
    data, offsets = utf8_bytes(pa.array([row.excerpt for row in sample], pa.binary()))
    excerpt_idx, starts, ends = _window_bounds(offsets)
    scale = max(len(languages), 4)
    units = min(scale * units_per_language, _MAX_UNITS)
    steps = scale * steps_per_language
    network = gru.train(
        _extract_windows(data, starts, ends), labels[excerpt_idx], units, steps
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language, adding ``lang_pred``, ``score`` and ``byte_share``.

    ``score`` is the mean probability of the predicted language, and ``byte_share`` is the fraction
    of bytes classified as that language. Ties resolve to the language that sorts first.

    Only ``text`` is read, without truncation. Null texts and texts with no letters get ``und`` and
    zero for both metrics. All rows are preserved, including duplicates, and existing columns with
    the output names are overwritten. Empty input returns no rows.
    """
    limit_arrow_batches(documents)

    @arrow_udf("lang_pred string, score double, byte_share double")
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(model, texts)

    # Mark the UDF nondeterministic so that a downstream filter doesn't run inference twice.
    result = predict.asNondeterministic()(
        when(col("text").rlike(r"\p{L}"), col("text"))
    )
    fields = {
        name: col("lang_pred")[name] for name in ("lang_pred", "score", "byte_share")
    }
    return documents.withColumn("lang_pred", result).withColumns(fields)


def _sample_excerpts(
    df: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return excerpts of the ``sample_size`` distinct texts with the lowest hashes per language.

    The approximate ``counts`` set a hash threshold that drops most other rows before the shuffle.
    """
    text_hash = pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE))
    limit = 2 * sample_size + 50
    fractions = map_from_arrays(
        lit([*counts]), lit([limit / n for n in counts.values()])
    )
    max_offset = greatest(octet_length("text") - _EXCERPT_BYTES, lit(0))
    start = (text_hash % (max_offset + 1) + 1).cast("int")
    excerpts = df.filter(
        text_hash / _SAMPLE_HASH_RANGE < fractions[col("lang")]
    ).select(
        "lang",
        text_hash.alias("draw"),
        substring(col("text").cast("binary"), start, _EXCERPT_BYTES).alias("excerpt"),
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        excerpts.distinct()
        .withColumn("turn", row_number)
        .filter(col("turn") <= sample_size)
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    languages = np.array(model.languages or [UNDETERMINED], object)
    prob_sum, votes = np.zeros((2, len(texts), len(languages)))
    text_idx, starts, ends = _window_bounds(offsets)
    for batch_start in range(
        0, len(starts) if model.network else 0, _WINDOW_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        probs = model.network.probabilities(
            _extract_windows(data, starts[batch], ends[batch])
        )
        is_predicted = (probs == probs.max(axis=1, keepdims=True)) & (probs > 0)
        run_starts = run_offsets(text_idx[batch])[:-1]
        for acc, per_byte in ((prob_sum, probs), (votes, is_predicted)):
            per_window = per_byte.sum(axis=0, dtype=np.float32).T
            acc[text_idx[batch][run_starts]] += np.add.reduceat(
                per_window, run_starts, dtype=float
            )
    best = prob_sum.argmax(axis=1)
    score, share = (
        t[np.arange(len(best)), best] / np.maximum(sizes, 1) for t in (prob_sum, votes)
    )
    labels = pa.array(np.where(sizes > 0, languages[best], UNDETERMINED), pa.string())
    columns = [labels, score.round(5).clip(0, 1), share]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "byte_share"])


def _window_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into near-equal windows and return their text indices, starts and ends."""
    sizes = np.diff(offsets)
    counts = -(-sizes // _WINDOW_BYTES)
    text_idx = parent_indices(counts)
    window_idx = concat_ranges(np.zeros_like(counts), counts)
    offset = offsets[text_idx]
    size = sizes[text_idx]
    count = counts[text_idx]
    return (
        text_idx,
        offset + window_idx * size // count,
        offset + (window_idx + 1) * size // count,
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    indices = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.intp(gru.PAD))
