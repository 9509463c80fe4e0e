"""Silver to gold: sales metrics per group, updated incrementally with each micro-batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.operators.filters import filter_ops
from millrace.operators.metrics import (
    METRICS,
    SALE_MEASURE_COLUMNS,
    MeasureColumns,
    compute_sales_metrics,
)
from millrace.operators.stamps import AGGREGATED_AT_COL, with_aggregated_at
from millrace.operators.tallies import (
    apply_aggregate_deltas,
    compute_aggregate_deltas,
    compute_aggregates,
)
from millrace.sources.files import ReadLimits, StreamSource
from millrace.sources.keyed_table import ADDED, VERSION, KeyedTable
from millrace.sources.marks import IdempotencyKey
from millrace.sources.tables import stream_table_parts, read_table_stream
from millrace.streaming.batches import (
    DEFAULT_TRIGGER,
    BatchOutcome,
    Reporter,
    cached,
    for_each_batch,
    log_batch,
    start_micro_batch_query,
)
from millrace.streaming.silver import silver_table, start_ordered_merge

# Gold defaults: the trigger interval, the relative standard deviation of approximate order counts,
# and the number of batches between compactions of the running totals.
GOLD_TRIGGER = "30 seconds"
ORDERS_RSD = 0.05
COMPACTION_INTERVAL = 10

# IncrementalAggregates tags each gold write with the silver version that it reflects.
_SILVER = "silver"

# Grouping column names, or a mapping of aliases to expressions.
Grouping = Sequence[str] | Mapping[str, Column]


def read_gold(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """Read each group's metrics and last-updated timestamp."""
    return KeyedTable(spark, path, by).read().select(*by, *METRICS, AGGREGATED_AT_COL)


def is_level_with(spark: SparkSession, gold: str, silver: str) -> bool:
    """Return whether an incrementally maintained gold table reflects the latest silver version."""
    return (
        KeyedTable(spark, gold, []).position(_SILVER)
        == KeyedTable(spark, silver, []).version()
    )


def start_running_totals(
    spark: SparkSession,
    sales: str,
    gold: str,
    checkpoint: str,
    feed: Feed,
    by: Grouping,
    *,
    measures: MeasureColumns = SALE_MEASURE_COLUMNS,
    rsd: float = ORDERS_RSD,
    compact_every: int = COMPACTION_INTERVAL,
    intake: ReadLimits = ReadLimits(),
    trigger: str = GOLD_TRIGGER,
    report: Reporter = log_batch,
) -> StreamingQuery:
    """Aggregate an append-only sales table, upserting totals for the groups each batch changes.

    The state is a fixed-size sketch and a sum per group, so order counts are approximate and rows
    can't be retracted. Updates and deletes fail the stream; use :class:`IncrementalAggregates`
    to handle them.
    """
    sales_df = filter_ops(
        read_table_stream(spark, sales, feed.schema(), checkpoint, intake), feed
    )
    totals_df = compute_sales_metrics(
        sales_df.withColumns(_grouping_exprs(by)), list(by), rsd, measures
    )
    totals_df = with_aggregated_at(totals_df)
    table = KeyedTable(spark, gold, list(by), totals_df.schema).ensure()

    def upsert_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.upsert(batch_df, idempotency_key)
        if idempotency_key.position % compact_every == 0 and table.has_patches():
            table.compact(table.keys)

    return for_each_batch(
        StreamSource(totals_df),
        upsert_batch,
        checkpoint,
        "gold",
        trigger,
        report,
        cache=True,
    )


class IncrementalAggregates:
    """Maintain exact metrics over a silver table, handling updates, deletes and group changes.

    Silver's patches record the rows that each merge removed and added. These are applied to gold as
    signed deltas, so the cost scales with the size of the changes rather than the affected groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        silver: str,
        gold: str,
        feed: Feed,
        by: Grouping,
        measures: MeasureColumns = SALE_MEASURE_COLUMNS,
    ) -> None:
        if list(feed.keys) != [measures.order]:
            raise ValueError(
                "distinct orders add up only if each order is one key of silver"
            )
        self._spark = spark
        self._silver_path = silver
        self._feed = feed
        self._by = _grouping_exprs(by)
        self._measures = measures
        self._silver = silver_table(spark, silver, feed).ensure()
        self._gold = KeyedTable(
            spark, gold, list(by), self._tally(self._silver.read()).schema
        )

    def catch_up(self) -> None:
        """Update gold to the latest silver version, however many versions it is behind.

        Gold is fully recomputed if it is new, or if an intervening silver write didn't record the
        rows that it replaced.
        """
        applied_version = self._gold.position(_SILVER)
        latest_version = self._silver.version()
        if applied_version == latest_version:
            return
        if applied_version is not None and applied_version > latest_version:
            raise ValueError(
                f"gold is ahead of {self._silver_path}, so it follows another table"
            )
        idempotency_key = IdempotencyKey(_SILVER, latest_version)
        changes_df = (
            None
            if applied_version is None
            else self._silver.changes(applied_version, latest_version)
        )
        if changes_df is None:
            self._gold.overwrite(
                self._tally(self._silver.read(latest_version)), idempotency_key
            )
        else:
            self._apply(changes_df, idempotency_key)

    def start(
        self,
        checkpoint: str,
        *,
        intake: ReadLimits = ReadLimits(),
        trigger: str = GOLD_TRIGGER,
        report: Reporter = log_batch,
    ) -> StreamingQuery:
        """Start a separate streaming query that updates gold whenever silver has new patches."""

        def handle_batch(
            patches_df: DataFrame, idempotency_key: IdempotencyKey
        ) -> BatchOutcome:
            self.catch_up()
            return BatchOutcome(patches_df.count())

        self.catch_up()
        # Patches only trigger a batch, which always advances to the latest version, so no file limit.
        read_limits = intake._replace(max_files=None)
        source = stream_table_parts(
            self._spark, self._silver.patches_path, f"{VERSION} long", read_limits
        )
        return start_micro_batch_query(
            source, handle_batch, checkpoint, "gold", trigger, report
        )

    def start_with_silver(
        self,
        bronze_path: str,
        checkpoint: str,
        *,
        intake: ReadLimits = ReadLimits(),
        trigger: str = DEFAULT_TRIGGER,
        report: Reporter = log_batch,
    ) -> StreamingQuery:
        """Merge bronze into silver and update gold in the same micro-batch.

        If the job stops between the two writes, gold catches up on restart.
        """
        self.catch_up()
        return start_ordered_merge(
            self._spark,
            bronze_path,
            self._silver_path,
            checkpoint,
            self._feed,
            after_merge=self.catch_up,
            intake=intake,
            trigger=trigger,
            report=report,
        )

    def _sales(self, silver_df: DataFrame) -> DataFrame:
        return filter_ops(silver_df, self._feed).withColumns(self._by)

    def _tally(self, silver_df: DataFrame) -> DataFrame:
        return with_aggregated_at(
            compute_aggregates(self._sales(silver_df), list(self._by), self._measures)
        )

    def _apply(self, changes_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Apply changes to gold, reading each side once and caching its row per affected group."""
        deltas_df = compute_aggregate_deltas(
            self._sales(changes_df), list(self._by), self._measures, VERSION, ADDED
        )
        deltas_df.persist()
        try:
            with cached(self._gold.rows_for(deltas_df, unique=True)) as (totals_df, _):
                self._gold.merge(
                    deltas_df,
                    lambda existing_df: self._adjust(existing_df, deltas_df),
                    idempotency_key,
                    stored=totals_df,
                )
        finally:
            deltas_df.unpersist()

    def _adjust(self, totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return with_aggregated_at(
            apply_aggregate_deltas(totals_df, deltas_df, list(self._by))
        )


def _grouping_exprs(by: Grouping) -> dict[str, Column]:
    return dict(by) if isinstance(by, Mapping) else {name: col(name) for name in by}
