"""PII pseudonymisation with consistent surrogates, using only DataFrame operations.

Extracts mentions, assigns a surrogate to each distinct entity, and rebuilds the texts. Unlike
placeholders, surrogates keep the text natural and preserve references to the same entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from millrace.llm.entities import ENTITY_KINDS, NAME, WORD_END, WORD_START
from millrace.llm.frames import materialise, unwrap_struct
from millrace.llm.surrogates import (
    apply_original_format,
    normalise_entity,
    interleave,
    keyed_seed,
    generate_surrogate,
)
from millrace.operators.joins import lookup_join

_ANY_ENTITY_PATTERN = "|".join(kind.in_text for kind in ENTITY_KINDS)
_ENTITY_KEYS = ["kind", "entity"]


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``, listing each replaced mention's kind in order.

    Covers email and IP addresses, phone, card and social security numbers, secrets and names. A
    name is a known given name plus the next word, or the word following a title. Once detected, its
    standalone occurrences in the same text are also replaced. Entities map one-to-one to surrogates
    across the corpus; see ``assign_surrogates``.

    Null texts and texts with no mentions are unchanged and get an empty ``entities`` array. All
    rows are preserved, including duplicates, and an existing ``entities`` column is overwritten.
    Texts are never truncated. Empty input returns no rows.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("body")).alias("place")
    mentions = materialise(_extract_mentions(documents.select(doc_key, "text")))
    surrogates = assign_surrogates(mentions.select(_ENTITY_KEYS).distinct(), key)
    formatted = apply_original_format(col("kind"), col("value"), col("surrogate"))
    replacement = concat("lead", formatted, "tail").alias("new")
    edits = (
        lookup_join(mentions, surrogates, _ENTITY_KEYS)
        .groupBy("place")
        .agg(
            sort_array(collect_set(struct("number", "kind", replacement))).alias(
                "edits"
            ),
            collect_set(when(col("kind").endswith("name"), col("value"))).alias(
                "names"
            ),
        )
    )
    joined = documents.select(doc_key, struct("*").alias("document")).join(
        edits, "place", "left"
    )
    text = col("document.text")
    rewritten = interleave(
        split(text, _build_mention_pattern(col("names"))), col("edits.new")
    )
    return unwrap_struct(
        joined.withColumn(
            "document",
            col("document").withField(
                "text", when(col("edits").isNull(), text).otherwise(rewritten)
            ),
        ),
        "document",
        entities=coalesce("edits.kind", array()),
    )


def assign_surrogates(
    entities: DataFrame, key: str, max_attempts: int = 36
) -> DataFrame:
    """Assign each distinct ``(kind, entity)`` a unique ``surrogate`` that is not a real entity.

    Candidates are seeded by ``key``. On a collision, the entity that sorts first keeps the
    candidate and the others retry, as does any entity whose candidate is an entity in the corpus.
    Given names are permuted among themselves instead, since every common one is real. The result is
    deterministic for the same key and entities.
    """
    pending = materialise(entities)
    reserved = pending.filter("kind != 'given_name'").withColumnRenamed(
        "entity", "surrogate"
    )
    assigned = []
    kind, entity = map(col, _ENTITY_KEYS)
    for attempt in range(max_attempts):
        # Use explode so that the seed is evaluated once per entity, not once per character.
        seed = explode(array(keyed_seed(kind, entity, key, attempt)))
        candidates = pending.withColumn("seed", seed).select(
            *_ENTITY_KEYS,
            generate_surrogate(kind, entity, col("seed"), key, attempt).alias(
                "surrogate"
            ),
        )
        deduped = candidates.groupBy("kind", "surrogate").agg(
            F.min(entity).alias("entity")
        )
        assigned.append(
            materialise(
                lookup_join(deduped, reserved, ["kind", "surrogate"], "left_anti")
            )
        )
        pending = materialise(pending.join(assigned[-1], _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.unionByName(assigned[-1].drop("entity"))
    raise ValueError(
        f"some entities found no free surrogate in {max_attempts} attempts"
    )


def _build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches any entity kind or any whole-word occurrence of ``names``."""
    alternatives = concat_ws(
        "|", lit(_ANY_ENTITY_PATTERN), sort_array(names, asc=False)
    )
    return concat(lit(f"{WORD_START}(?:"), alternatives, lit(f"){WORD_END}"))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention with its index (``number``), parts and normalised entity."""
    first_pass = regexp_extract_all(
        "text", lit(f"{WORD_START}(?:{_ANY_ENTITY_PATTERN}){WORD_END}"), 0
    )
    names = array_distinct(
        F.filter("plain", lambda mention: mention.rlike(f"^{NAME}$"))
    )
    with_names = regexp_extract_all("text", _build_mention_pattern(names), 0)
    matches = when(size(names) > 0, with_names).otherwise(col("plain"))
    mentions = texts.withColumn("plain", first_pass)
    mentions = mentions.select("place", posexplode(matches).alias("number", "mention"))

    def parse_mention(name: str, pattern: str) -> Column:
        groups = enumerate(("lead", "value", "tail"), 1)
        parts = (
            regexp_extract("mention", pattern, n).alias(part) for n, part in groups
        )
        return when(
            col("mention").rlike(pattern), struct(lit(name).alias("kind"), *parts)
        )

    parts = coalesce(*(parse_mention(kind.name, kind.alone) for kind in ENTITY_KINDS))
    parsed = mentions.select("place", "number", inline(array(parts)))
    return parsed.withColumn("entity", normalise_entity(col("kind"), col("value")))
