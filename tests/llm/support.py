"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [None, "", " \t\n", "1234 %%%", "one", "İ ß\u00a0𝔘 \x00 é"]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create one document per text, with its index as ``doc_id`` and nulls in the other columns."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*names, "a.b c")})


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(num_words)]


def connected_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
