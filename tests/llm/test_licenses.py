from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_templates import LICENSE_TEMPLATES
from millrace.llm.licenses import scan_licenses
from millrace.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_records,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    template.label: template.text
    for template in LICENSE_TEMPLATES
    if not template.is_name
}
LICENSE_LABELS_BY_NAME = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=8), max_size=4),
    st.text("abcd", max_size=16),
)
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    for end, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        match = text[end - length : end]
        assert automaton.ends[state] == {
            sequence_id: (sequence.find(match) + length, sequence.rfind(match) + length)
            for sequence_id, sequence in enumerate(sequences)
            if length and match in sequence
        }
        full_matches = {
            n for n in automaton.wholes[state] if len(sequences[n]) <= length
        }
        assert full_matches == {
            n for n, s in enumerate(sequences) if text[:end].endswith(s)
        }


def test_merges_matches_in_edited_notice_into_one_span(spark):
    words = LICENSE_NOTICES["mit"].split()
    edited = [("changed" if pos % 15 == 7 else word) for pos, word in enumerate(words)]
    fragmented = [*words[:20], *["filler"] * 50, *words[20:40]]
    docs_df = create_documents_df(
        spark,
        [
            f"Header. {' '.join(edited)}",
            " ".join(fragmented),
            LICENSE_NOTICES["gpl"],
            None,
        ],
    )
    results = collect_records(
        scan_licenses(
            with_conflicting_columns(docs_df.union(docs_df), "spans", "start", "body")
        )
    )
    edited, fragmented, verbatim, null_doc = sorted(
        results, key=lambda row: row["doc_id"]
    )

    [span] = [span for span in edited["spans"] if span["label"] == "mit"]
    assert (span["start"], span["template_start"], edited["labels"]) == (1, 0, ["mit"])
    assert 0.85 < edited["score"] < 1
    assert (
        len([s for s in fragmented["spans"] if s["label"] == "mit"]) == 2
        and fragmented["labels"] == []
    )
    assert [
        span["coverage"] for span in verbatim["spans"] if span["label"] == "gpl"
    ] == [1, 1]
    assert null_doc == {
        "doc_id": 3,
        "n_words": 0,
        "spans": [],
        "labels": [],
        "score": 0,
    }


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            *EDGE_CASE_TEXTS,
            "MIT_license, mit\nLICENSE mit licenses émit license",
            "ends in mit",
            "license: GNU Lesser General Public License; Apache-License",
            "word " * 200_000 + "general general public license",
            LICENSE_NOTICES["apache"],
        ],
    ],
    ids=["empty", "odd"],
)
def test_license_name_detection_matches_brute_force(spark, tmp_path, texts):
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results_by_id = {
        row["doc_id"]: row
        for row in collect_records(queries.license_scan(spark, str(tmp_path)))
    }
    assert len(results_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        matches = [
            (pos, label)
            for name, label in LICENSE_LABELS_BY_NAME.items()
            for phrase in [name.encode().split()]
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        row = results_by_id[doc_id]
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
