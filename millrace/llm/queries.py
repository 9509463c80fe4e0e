"""Predefined corpus jobs over a directory with ``documents``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    crc32,
    length,
    size,
    sort_array,
    when,
)

from millrace.folders import Folder
from millrace.llm.embedding_dedup import find_embedding_duplicates
from millrace.llm.jaccard_join import jaccard_components
from millrace.llm.language_id import fit_language_model, identify_languages
from millrace.llm.license_templates import LICENSE_TEMPLATES
from millrace.llm.licenses import scan_licenses
from millrace.llm.mixing import plan_curriculum, round_robin_schedules
from millrace.llm.packing import tokenize_and_chunk, pack_pieces
from millrace.llm.pii import replace_personal_data
from millrace.llm.text_density import extract_main_text
from millrace.llm.top_k import top_inner_products
from millrace.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    apply_rules,
    classify_by_template,
)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Sampling weights at the start, middle and end of training, with areas under the curve of 5, 2
# and 1. Weight shifts from the large sources to the scarce ones towards the end.
CURRICULUM = ((6.0, 5.5, 3.0), (1.5, 1.75, 3.0), (0.5, 0.75, 2.0))

# Licence names whose individual occurrences are counted in the licence report.
BASE_LICENSE_NAMES = ("mit license", "apache license", "general public license")

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# URL keywords that flag a page as gambling, adult, drug or advertising spam.
SPAM_WORDS = "ads adserver bets betting casino gambling payday pills poker porn viagra xxx".split()

# Anyone with the key can test guesses against surrogates, so set your own for real data.
SURROGATE_KEY_SETTING = "spark.millrace.surrogates.secret"
PUBLIC_SURROGATE_KEY = "millrace"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if too small for Spark to split."""
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = Folder.at(spark, path).size() < num_cores * _SMALL_TABLE_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df


def with_surrogates(documents: DataFrame) -> DataFrame:
    """Replace PII with surrogates, using the secret key from the session config."""
    secret_key = documents.sparkSession.conf.get(
        SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY
    )
    return replace_personal_data(documents, secret_key)


def with_curriculum(documents: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size, with at most two epochs per document."""
    return plan_curriculum(
        documents, round_robin_schedules(CURRICULUM), volume=1.5, max_epochs=2
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, with_ids=False
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out of training."""
    documents = load(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "byte_share"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and locate mentions of the three most common ones."""
    base_template_ids = [
        i
        for i, template in enumerate(LICENSE_TEMPLATES)
        if template.text in BASE_LICENSE_NAMES
    ]
    base_spans = F.filter("spans", lambda span: span.template.isin(base_template_ids))
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, ordered by first position in the mix."""
    plan = with_curriculum(
        load(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine >= 0.9), connected component and keep flag."""
    return find_embedding_duplicates(
        load(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def jaccard_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_components(
        load(spark, data_dir, "documents"), threshold=0.75, width=5
    )


JACCARD_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII replaced by surrogates, plus the count and types replaced."""
    return with_surrogates(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("entities").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("entities")), ",").alias("kinds"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL rule, falling back to templates learnt from rules and spam words."""
    pages_with_rules = apply_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    is_spam = concat("host", "path").rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    should_block = coalesce(col("verdict") == BLOCK, when(is_spam, True))
    # Labelling targets pages to block, so an unlabelled page is more likely to be benign.
    classified_pages = classify_by_template(
        pages_with_rules, should_block, TreeSettings(unlabelled_weight=0.25)
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 1,024 tokens."""
    return pack_documents(load(spark, data_dir, "documents"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(load(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    embeddings = load(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20, scale=64
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
