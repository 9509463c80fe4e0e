"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the columns of ``docs``, whatever their names. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from millrace.folders import discarding_intermediates
from millrace.llm.frames import materialise
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.language_id import fit_language_model, identify_languages
from millrace.llm.mixing import training_order
from millrace.llm.queries import load, pack_documents, with_curriculum, with_surrogates

# Low enough to keep a document that is split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Without labelled documents to train on, every document that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_row(docs, "text"), model)
    return _unwrap_row(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.75.
    """
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for the modified documents."""
    masked_df = with_surrogates(_wrap_row(docs, "doc_id", "text"))
    if "n_chars" in docs.columns:
        length = when(size("entities") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        masked_df = masked_df.withColumn("row", col("row").withField("n_chars", length))
    return _unwrap_row(masked_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled up to twice according to the source mix."""
    curriculum_df = with_curriculum(_wrap_row(docs, "doc_id", "text", "source"))
    return _unwrap_row(training_order(curriculum_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including repeated rows, into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with discarding_intermediates():
            docs = materialise(stage(spark, docs, sf_dir))
    return docs


def _wrap_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and nest the original columns in ``row`` to avoid collisions."""
    row = struct("*").withField("text", lit(None).cast("string"))
    return docs.select(*columns, row.alias("row"))


def _unwrap_row(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns from ``row``, taking ``text`` from the operator's output."""
    row = col("row").withField("text", col("text"))
    return wrapped_df.select(row.alias("row")).select("row.*")
