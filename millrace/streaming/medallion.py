"""End-to-end medallion pipeline under one base directory: landing, bronze, silver and gold.

::

    <base>/landing
    <base>/generations/<n>/{bronze,quarantine,silver,applied,gold,checkpoints}

The latest generation is active. A full refresh builds a new generation and retains the old ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.feed import Feed
from millrace.folders import Folder
from millrace.operators.filters import filter_keyed_changes
from millrace.operators.latest import latest_changes
from millrace.operators.metrics import SALE_MEASURE_COLUMNS, MeasureColumns
from millrace.operators.quality import (
    Check,
    StreamingQualityGate,
    enforce_quality_gate,
    validate_suite,
)
from millrace.operators.stamps import stamp_processed
from millrace.sources.files import ReadLimits
from millrace.sources.merges import (
    explode_accepted_changes,
    compute_first_seen_outcomes,
    build_outcome_rows,
)
from millrace.sources.tables import append_part
from millrace.streaming.batches import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    Reporter,
    log_batch,
    stop_streams,
    wait_for_first_trigger,
)
from millrace.streaming.bronze import read_bronze, start_bronze_ingest
from millrace.streaming.gold import (
    GOLD_TRIGGER,
    IncrementalAggregates,
    read_gold,
    start_running_totals,
)
from millrace.streaming.quarantine import QuarantineTable
from millrace.streaming.silver import read_silver, silver_table, start_merge

# Bronze subdirectories after a full refresh: rows ingested by the refresh, and rows streamed since.
_REBUILT = "bronze/rebuilt"
_STREAMED = "bronze/streamed"


class Triggers(NamedTuple):
    bronze: str = DEFAULT_TRIGGER
    silver: str = DEFAULT_TRIGGER
    gold: str = GOLD_TRIGGER

    @classmethod
    def all(cls, trigger: str) -> Triggers:
        return cls(trigger, trigger, trigger)


@dataclass(frozen=True)
class MedallionPipeline:
    """Three independently checkpointed streaming queries, connected only through their tables.

    Attributes:
        by: Grouping columns for gold, or a mapping of column names to expressions over silver.
        measures: The columns that gold counts and sums.
        first_seen: Apply only the first change per key and op, in arrival order. By default the
            change with the highest sequence wins, unless one without a sequence arrives after it.
        require_sequence: Skip changes without a sequence and log a warning.
        checks: Data quality checks that bronze rows must pass before they are merged.
        quarantining: Quarantine rows that fail a check. By default a failure stops the pipeline.
        running_gold: Add every applied create and update to gold, with approximate order counts and
            no retractions. By default gold equals the aggregates of the current silver rows.
        landing: Landing directory for incoming events. Defaults to ``<base>/landing``.
        existing: Existing tables to use as 'bronze', 'silver' or 'gold' until a full refresh.
        intake: File read limits for each stream.
    """

    spark: SparkSession
    base: str
    feed: Feed
    by: Sequence[str] | Mapping[str, Column]
    measures: MeasureColumns = SALE_MEASURE_COLUMNS
    first_seen: bool = False
    require_sequence: bool = False
    checks: Sequence[Check] = ()
    quarantining: bool = False
    running_gold: bool = False
    landing: str | None = None
    existing: Mapping[str, str] = field(default_factory=dict)
    intake: ReadLimits = ReadLimits()
    report: Reporter = log_batch

    @property
    def landing_path(self) -> str:
        return self.landing or f"{self.base}/landing"

    def path(self, layer: str) -> str:
        """Return the active generation's path for a layer, such as 'bronze', 'silver' or 'gold'."""
        generation = self._newest_generation()
        default_path = f"{self._generation(generation).path}/{layer}"
        return default_path if generation else self.existing.get(layer, default_path)

    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.path("bronze"), self.feed)

    def silver(self) -> DataFrame:
        return read_silver(self.spark, self.path("silver"), self.feed)

    def gold(self) -> DataFrame:
        return read_gold(self.spark, self.path("gold"), list(self.by))

    def quarantine(self) -> QuarantineTable:
        return QuarantineTable(
            self.spark, self.path("quarantine"), self.feed, self.checks
        )

    @contextmanager
    def running(
        self, triggers: Triggers = Triggers()
    ) -> Iterator[list[StreamingQuery]]:
        """Run the streams for the duration of a ``with`` block, resuming from their checkpoints.

        Yields the queries in pipeline order. Missing tables are created first. Each query starts
        after the upstream one has processed its backlog, so the backlog never waits for a trigger.
        """
        queries: list[StreamingQuery] = []
        try:
            for query in self._start_streams(triggers):
                queries.append(query)
                wait_for_first_trigger(query)
            yield queries
        finally:
            stop_streams(queries)

    def run_once(self) -> None:
        """Process all available landing files through every layer, then return."""
        for query in self._start_streams(Triggers.all(AVAILABLE_NOW)):
            query.awaitTermination()

    def full_refresh(self) -> None:
        """Rebuild all layers from the landing directory alone. All streams must be stopped first.

        Readers switch to the new tables atomically, and only if bronze passed its checks and all
        writes succeeded. The exception is ``running_gold``, where gold is built after the switch.
        """
        feed = self._merged_feed()
        with self._generation(self._newest_generation() + 1).staged() as root:
            # The new checkpoint records the ingested files, so streams started later don't
            # reprocess them.
            paths = (
                self.landing_path,
                f"{root}/{_REBUILT}",
                f"{root}/checkpoints/bronze",
            )
            ingest_query = start_bronze_ingest(
                self.spark, *paths, feed, **self._options(AVAILABLE_NOW)
            )
            ingest_query.awaitTermination()
            bronze_df = read_bronze(self.spark, f"{root}/bronze", feed)
            max_row_count = bronze_df.count()
            if self.quarantining:
                bronze_df, _ = QuarantineTable(
                    self.spark, f"{root}/quarantine", feed, self.checks
                ).screen(bronze_df)
            elif self.checks:
                enforce_quality_gate(validate_suite(bronze_df, self.checks))
            if self.first_seen:
                outcomes = compute_first_seen_outcomes(
                    filter_keyed_changes(bronze_df, feed), feed
                )
                silver_df, applied_df = build_outcome_rows(
                    outcomes, feed
                ), explode_accepted_changes(outcomes, feed)
            else:
                silver_df = applied_df = latest_changes(bronze_df, feed)
            silver = silver_table(self.spark, f"{root}/silver", feed)
            silver.overwrite(stamp_processed(silver_df), row_count=max_row_count)
            if self.running_gold:
                append_part(applied_df, f"{root}/applied", "rebuilt")
            else:
                self._totals(f"{root}/silver", f"{root}/gold").catch_up()
        if self.running_gold:
            self._start_gold(AVAILABLE_NOW).awaitTermination()

    def _start_streams(self, triggers: Triggers) -> Iterator[StreamingQuery]:
        """Lazily start and yield the bronze, silver and gold queries."""
        # Skip rows ingested by a full refresh, since silver already reflects them.
        bronze_path = self.path(_STREAMED if self._newest_generation() else "bronze")
        paths = self.landing_path, bronze_path, self.path("checkpoints/bronze")
        yield start_bronze_ingest(
            self.spark, *paths, self.feed, **self._options(triggers.bronze)
        )
        yield start_merge(
            self.spark,
            bronze_path,
            self.path("silver"),
            self.path("checkpoints/silver"),
            self._merged_feed(),
            first_seen=self.first_seen,
            before_merge=(
                StreamingQualityGate(self.checks)
                if self.checks and not self.quarantining
                else None
            ),
            quarantine=self.quarantine() if self.quarantining else None,
            applied_log=self.path("applied") if self.running_gold else None,
            **self._options(triggers.silver),
        )
        yield self._start_gold(triggers.gold)

    def _start_gold(self, trigger: str) -> StreamingQuery:
        gold_path = self.path("gold")
        checkpoint = self.path("checkpoints/gold")
        options = self._options(trigger)
        if not self.running_gold:
            return self._totals(self.path("silver"), gold_path).start(
                checkpoint, **options
            )
        paths = self.path("applied"), gold_path, checkpoint
        return start_running_totals(
            self.spark, *paths, self.feed, self.by, measures=self.measures, **options
        )

    def _totals(self, silver_path: str, gold_path: str) -> IncrementalAggregates:
        return IncrementalAggregates(
            self.spark, silver_path, gold_path, self.feed, self.by, self.measures
        )

    def _merged_feed(self) -> Feed:
        return replace(self.feed, requires_sequence=self.require_sequence)

    def _options(self, trigger: str) -> dict[str, object]:
        return {"intake": self.intake, "trigger": trigger, "report": self.report}

    def _newest_generation(self) -> int:
        return max(
            map(int, Folder.at(self.spark, f"{self.base}/generations").names()),
            default=0,
        )

    def _generation(self, number: int) -> Folder:
        return Folder.at(self.spark, f"{self.base}/generations/{number}")
