"""Licence detection in documents, including edited or truncated licence text.

Each task streams its texts through a suffix automaton built from the templates. Only the few long
matches are shuffled. They are then chained into spans, each covering part of one template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    inline_outer,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import lengths_to_offsets, split_words, text_slices
from millrace.llm.frames import limit_arrow_batches
from millrace.llm.license_templates import LICENSE_TEMPLATES, Template
from millrace.llm.suffix_automaton import SuffixAutomaton

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_FIELDS = ("template", "start", "end", "first_end", "last_end")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 10,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Detect licences and return ``doc_id``, ``n_words``, ``spans``, ``labels`` and ``score``.

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased. A span is
    either a complete licence name or a chain of in-order matches against a notice, each at least
    ``min_match`` words long and at most ``max_gap`` words apart. It holds the template's ``label``
    and index, ``start`` and ``end`` word offsets in both the document and the template, and the
    template ``coverage``. ``labels`` is the sorted list of labels that reach ``min_coverage``, and
    ``score`` is the maximum coverage.

    Null or empty texts have no words, no spans and a score of 0. Rows are deduplicated on
    ``doc_id`` and ``text``, and other columns are ignored. Texts are never truncated. Empty input
    returns no rows.
    """
    limit_arrow_batches(documents)
    matcher = _Matcher(templates, min_match)
    match_type = ", ".join(f"{name}: long" for name in _MATCH_FIELDS)

    @arrow_udf(f"n_words long, matches array<struct<{match_type}>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [matcher.find(texts[part]) for part in text_slices(texts)]
        )

    scanned = documents.select(
        "doc_id", xxhash64("text").alias("body"), scan("text").alias("all")
    )
    matches = scanned.select(
        "doc_id", "body", "all.n_words", inline_outer("all.matches")
    )
    doc_keys = ["doc_id", "body", "n_words"]
    chains = _chain_matches(
        matches.repartition(*doc_keys).distinct(), doc_keys, matcher, max_gap
    )

    template_idx = col("template").cast("int")
    covered_words = least("matched", col("template_end") - col("template_start"))
    span = struct(
        "start",
        "end",
        get(lit([template.label for template in templates]), template_idx).alias(
            "label"
        ),
        template_idx.alias("template"),
        "template_start",
        "template_end",
        (covered_words / get(lit(matcher.lengths), template_idx)).alias("coverage"),
    )
    spans = sort_array(collect_list(when(template_idx.isNotNull(), span)))
    accepted_spans = F.filter("spans", lambda s: s.coverage >= min_coverage)
    return (
        chains.groupBy(doc_keys)
        .agg(spans.alias("spans"))
        .select(
            "doc_id",
            "n_words",
            "spans",
            sort_array(array_distinct(accepted_spans["label"])).alias("labels"),
            coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
        )
    )


def _chain_matches(
    matches: DataFrame, doc_keys: list[str], matcher: _Matcher, max_gap: int
) -> DataFrame:
    """Merge nearby matches into one row per chain. Unmatched documents keep one row of nulls."""
    window = Window.partitionBy(*doc_keys, "template").orderBy("end")
    start = col("start")
    end = col("end")
    previous_end = lag("end").over(window)
    extends_chain = (
        ~get(lit(matcher.is_name), col("template").cast("int"))
        & (start - previous_end <= max_gap)
        & (col("last_end") > lag("first_end").over(window))
    )
    new_words = end - when(extends_chain, greatest(start, previous_end)).otherwise(
        start
    )
    flagged = matches.withColumns(
        {"opens": ~extends_chain.eqNullSafe(True), "new_words": new_words}
    )
    return (
        flagged.withColumn("chain", count_if("opens").over(window))
        .groupBy(*doc_keys, "template", "chain")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.min(col("first_end") - (end - start)).alias("template_start"),
            F.max("last_end").alias("template_end"),
            F.sum("new_words").alias("matched"),
        )
    )


class _Matcher:
    """Matches texts against the templates using their vocabulary and suffix automaton."""

    def __init__(self, templates: Sequence[Template], min_match: int) -> None:
        texts = pa.array([template.text for template in templates], pa.string())
        words, lengths = split_words(texts, _SEPARATORS)
        if not len(lengths) or not lengths.all():
            raise ValueError("there must be templates, and each must have a word")
        encoded = words.dictionary_encode()
        sequences = np.split(encoded.indices.to_numpy(), np.cumsum(lengths)[:-1])
        self.lengths = lengths.tolist()
        self.is_name = [template.is_name for template in templates]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self._min_match = min_match
        self._shortest = min(min_match, *self.lengths)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and template matches for each text.

        Out-of-vocabulary words reset the automaton, so only runs of known words are scanned.
        """
        words, counts = split_words(texts, _SEPARATORS)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        tokens = np.insert(tokens, lengths_to_offsets(counts), -1)
        text_starts = lengths_to_offsets(counts + 1) + 1
        runs = (np.flatnonzero(np.diff(tokens >= 0)) + 1).reshape(-1, 2)
        runs = runs[runs[:, 1] - runs[:, 0] >= self._shortest]
        text_indices = np.searchsorted(text_starts, runs[:, 0], side="right") - 1

        matches: list[list[tuple]] = [[] for _ in counts]
        offsets = (runs[:, 0] - text_starts[text_indices]).tolist()
        for text_idx, offset, (start, end) in zip(
            text_indices.tolist(), offsets, runs.tolist()
        ):
            matches[text_idx] += self._matches(tokens[start:end].tolist(), offset)
        match_type = pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        columns = [counts, pa.array(matches, match_type)]
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])

    def _matches(self, tokens: list[int], offset: int) -> Iterator[tuple]:
        """Yield full name matches and maximal notice matches of at least ``min_match`` words."""
        prev_state = prev_length = 0
        statistics = self._automaton.matching_statistics([*tokens, -1])
        for end, (state, length) in enumerate(statistics, offset + 1):
            for template_idx in self._automaton.wholes[state]:
                if (
                    self.is_name[template_idx]
                    and (size := self.lengths[template_idx]) <= length
                ):
                    yield template_idx, end - size, end, size, size
            if prev_length >= self._min_match and length <= prev_length:
                for template_idx, ends in self._automaton.ends[prev_state].items():
                    if not self.is_name[template_idx]:
                        yield template_idx, end - 1 - prev_length, end - 1, *ends
            prev_state, prev_length = state, length
