from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.frames import materialise
from millrace.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from millrace.llm.patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_patterns,
)
from millrace.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support import create_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "a",
    "'s",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    path = tokenizer_path(name)
    encoder = Encoder(Path(path).read_text("utf-8"))
    tokenizer = load_reference_tokenizer(path)

    @settings(deadline=None)
    @given(st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
        ]

    assert_matches_reference()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_packing_plan_preserves_length_histogram(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])).items():
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_fitted_repeats_are_a_least_squares_optimum():
    histogram = np.array([0, *np.random.default_rng(4).integers(0, 10**6, 48)])
    patterns = enumerate_full_patterns(histogram)
    weights = np.linspace(0, 1, 49)
    repeats = fit_repeats(patterns, histogram, weights)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=49) for pattern in patterns]
    )
    neg_gradient = packing_matrix @ (weights * (histogram - repeats @ packing_matrix))
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.2
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-3
    )


def test_pattern_packing_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 600
    histogram += np.bincount([40, 30, 30], minlength=101) * 3000
    assert (
        plan_patterns(histogram).total()
        < 0.95 * best_fit_decreasing(histogram.tolist()).total()
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, n % 23)) for n in range(150)),
        "long " * 5000,
    ]
    docs_df = create_documents_df(spark, texts)
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 20")), "length", "piece"
    )
    pieces_df = with_conflicting_columns(
        tokenize_and_chunk(docs_df, tokenizer_path(), 32, 2), "offset", "rank", "slice"
    )
    packed_df = materialise(pack_pieces(pieces_df, 32))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }

    tokenizer = load_reference_tokenizer(tokenizer_path())
    actual = Counter()
    expected = Counter()
    for row in collect_records(packed_df):
        token_ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        assert zlib.crc32(np.array(token_ids, "<u4")) == row["ids_crc32"]
        actual[row["doc_id"], row["piece"], row["start"], tuple(token_ids)] += 1
    for doc_id in [*range(len(texts)), 20]:
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        ends = range(len(token_ids), 0, -32)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[doc_id, piece_index, start, tuple(token_ids[start:end])] += 1
    assert actual == expected
    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 32 and len(lengths) <= 1.03 * math.ceil(sum(lengths) / 32)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(create_df(spark, "length long", [(3,), (9,), (None,)]), 8)


def test_empty_input_returns_no_pieces(spark):
    assert not collect_records(queries.pack_documents(create_documents_df(spark, [])))
