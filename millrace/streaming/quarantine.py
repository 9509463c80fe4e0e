"""Quarantine changes that fail data quality checks and replay them after repair."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, sha2, struct, to_json

from millrace.feed import Feed
from millrace.folders import materialize
from millrace.operators.quality import (
    FAILED_CHECKS_COL,
    Check,
    log_report,
    quarantine_split,
    validate_suite,
)
from millrace.operators.stamps import BRONZE_AUDIT_COLUMNS, stamp_processed
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.merges import merge_in_order

# Source layer recorded on rows that are merged into silver after a repair.
QUARANTINE = "quarantine"

# Arrival numbers may repeat across producers, so rows are keyed by a hash of all their columns.
_DIGEST_COL = "_digest"


class QuarantineTable:
    """Stores bronze rows that failed any of the ``checks``, with the names of the failed checks."""

    def __init__(
        self, spark: SparkSession, path: str, feed: Feed, checks: Sequence[Check]
    ) -> None:
        self._feed, self._checks = feed, checks
        schema = feed.schema(
            **BRONZE_AUDIT_COLUMNS,
            **{FAILED_CHECKS_COL: "string", _DIGEST_COL: "string"},
        )
        self._table = KeyedTable(spark, path, [_DIGEST_COL], schema).ensure()

    def read(self) -> DataFrame:
        return self._table.read().drop(_DIGEST_COL)

    def screen(
        self, batch_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> tuple[DataFrame, int]:
        """Log check results, quarantine invalid rows, and return the valid rows and invalid count."""
        if not log_report(validate_suite(batch_df, self._checks)):
            return batch_df, 0
        valid_df, invalid_df = quarantine_split(batch_df, self._checks)
        if self._table.has(idempotency_key):
            return valid_df, invalid_df.count()
        observation = Observation()
        invalid_df = invalid_df.withColumn(_DIGEST_COL, sha2(to_json(struct("*")), 256))
        self._table.upsert(
            invalid_df.observe(observation, count("*").alias("rows")), idempotency_key
        )
        return valid_df, observation.get["rows"]

    def replay(self, repairs: Mapping[str, Column], silver: KeyedTable) -> None:
        """Apply ``repairs`` and move rows that now pass from quarantine to silver by ordered merge.

        Rows that still fail are left unchanged. This is idempotent and safe to retry after a failure.
        """
        quarantined_df = self._table.read().select("*", struct("*").alias("_as_stored"))
        repaired_df, _ = quarantine_split(
            quarantined_df.withColumns(dict(repairs)), self._checks
        )
        repaired_df = materialize(repaired_df)
        changes_df = repaired_df.drop("_as_stored", FAILED_CHECKS_COL, _DIGEST_COL)
        merge_in_order(silver, stamp_processed(changes_df, QUARANTINE), self._feed)
        released_df = repaired_df.select("_as_stored.*")
        self._table.replace(released_df, released_df.limit(0))
