from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm.frames import materialise
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    random_words,
    collect_records,
    with_conflicting_columns,
)
from tests.support import create_df

# Synthetic address for testing.
EMAIL_ADDRESS = "jo.doe7@mail.example.com"


def test_each_stage_processes_previous_stage_output(spark):
    texts = [" ".join(random_words(n, 60)) for n in range(20)]
    texts += [
        f"{texts[3]} more",
        texts[4],
        f"Write to {EMAIL_ADDRESS}",
        None,
        "",
        "1234",
    ]
    rows = [
        (n, text, "en", [None, "a"][n % 2], len(text or ""))
        for n, text in enumerate(texts)
    ]
    docs_df = input_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "score", "size", "row"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialise(stage(spark, docs_df, ""))
        outputs[name] = collect_records(docs_df)
    ids = {
        name: Counter(row["doc_id"] for row in records)
        for name, records in outputs.items()
    }

    assert ids["language_id"] == Counter(range(23))
    assert ids["near_duplicates"] == ids["pii"] == Counter([*range(20), 22])
    assert [
        row["doc_id"] for row in outputs["pii"] if row["text"] != texts[row["doc_id"]]
    ] == [22]
    assert set(ids["mixing"]) <= set(ids["pii"]) and set(ids["mixing"].values()) == {
        1,
        2,
    }
    assert (
        abs(sum(len(row["text"].split()) for row in outputs["mixing"]) - 1.5 * 1203)
        <= 60
    )
    assert all(
        EMAIL_ADDRESS not in row["text"] and row["size"] == "clash"
        for row in outputs["mixing"]
    )
    assert ids["packing"] == ids["mixing"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not collect_records(corpus_pipeline.run(spark, str(tmp_path)))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, name):
    rows = [
        (1, None, "en", "a", 1),
        (2, "", None, None, None),
        (None, "no id", "en", "b", 5),
    ]
    rows += [(3, "twice", "en", "a", 5)] * 2 + [
        (4, "Twice", "en", "a", 5),
        (5, "w " * 10_000),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "lang_pred", "entities", "positions"
    )
    actual = collect_records(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    expected = {
        "language_id": [None, 3, 3, 4, 5],
        "near_duplicates": [1, 2, None, 3, 3, 5],
        "pii": [1, 2, None, 3, 3, 4, 5],
        "mixing": [None, 3, 3, 4] * 2 + [5],
        "packing": [1, 2, None, 3, 3, 4] + [5] * 10,
    }
    assert Counter(row["doc_id"] for row in actual) == Counter(expected[name])
