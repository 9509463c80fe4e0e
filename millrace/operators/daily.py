"""Daily views of a change log, by UTC ingestion date.

Windows run on data already reduced to one row per key and day, so the number of days bounds their
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from millrace.feed import CREATE, DELETE, UPDATE, Feed
from millrace.functions import money
from millrace.functions.conditions import is_distinct_from, first_matching_label
from millrace.functions.times import parse_event_date, utc_date
from millrace.operators.filters import is_sequenced, filter_sequenced_changes
from millrace.operators.history import (
    change_timelines,
    log_timelines,
    row_state,
    transitions,
)
from millrace.operators.latest import greatest_per_key
from millrace.operators.reshape import explode_non_null
from millrace.operators.stamps import INGESTED_AT_COL
from millrace.operators.timelines import max_before

INGEST_DATE = "ingest_date"


def day_end_states(log: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's end-of-day ``state`` for every ``ingest_date`` with a newer change.

    ``old`` is the previous state, and ``until`` is the date on which ``state`` was superseded.
    """
    date = utc_date(INGESTED_AT_COL).alias(INGEST_DATE)
    window = _daily_window(*feed.keys)
    is_newest = col(feed.sequence) == F.max(feed.sequence).over(window)
    lag_lead_cols = {
        "old": lag("state").over(window),
        "until": lead(INGEST_DATE).over(window),
    }

    def compute_daily_states(changes: DataFrame) -> DataFrame:
        dated = changes.select(
            *feed.keys, date, feed.sequence, row_state(feed).alias("state")
        )
        latest_per_day = greatest_per_key(
            dated, [*feed.keys, INGEST_DATE], feed.sequence
        )
        non_stale = latest_per_day.withColumn("_is_newest", is_newest).filter(
            "_is_newest"
        )
        return non_stale.withColumns(lag_lead_cols).drop("_is_newest", feed.sequence)

    return log_timelines(log, feed, [INGESTED_AT_COL]).per_key(compute_daily_states)


def net_changes(log: DataFrame, feed: Feed) -> DataFrame:
    """Return at most one change (``net_op``) per key and day that produces the end-of-day state."""
    net_op = when(isnull("old"), CREATE).when(isnull("state"), DELETE).otherwise(UPDATE)
    return (
        day_end_states(log, feed)
        .filter(is_distinct_from(col("old"), col("state")))
        .withColumn("shown", coalesce("state", "old"))
        .select(INGEST_DATE, *feed.keys, "shown.*", net_op.alias("net_op"))
    )


def merge_outcomes(log: DataFrame, feed: Feed) -> DataFrame:
    """Count each day's log rows by ordered-merge outcome, with a running ``live_rows`` total."""
    dated = log.select(
        *feed.keys,
        feed.sequence,
        feed.arrival,
        feed.op,
        utc_date(INGESTED_AT_COL).alias(INGEST_DATE),
    )
    received = dated.groupBy(INGEST_DATE).agg(
        count_if(~is_sequenced(feed)).alias("invalid"),
        count_if(is_sequenced(feed)).alias("_valid"),
    )

    timelines = change_timelines(
        filter_sequenced_changes(dated, feed), feed, log.count(), feed.arrival
    )
    last_applied = max_before(
        struct(feed.sequence, (~feed.is_delete()).alias("is_live"))
    )
    is_present = expr("_standing.is_live IS TRUE")
    outcomes = {
        "stale": col(f"_standing.{feed.sequence}") > col(feed.sequence),
        "inserted": ~feed.is_delete() & ~is_present,
        "updated": ~feed.is_delete(),
        "deleted": is_present,
        "ignored": lit(True),
    }
    counts = (count_if(col("_outcome") == name).alias(name) for name in outcomes)
    applied = (
        timelines.scan(_standing=last_applied)
        .rows.withColumn("_outcome", first_matching_label(outcomes))
        .groupBy(INGEST_DATE)
        .agg(count("*").alias("_distinct"), *counts)
    )

    daily = received.join(applied, INGEST_DATE, "left").fillna(0)
    live_rows = F.sum(col("inserted") - col("deleted")).over(
        Window.orderBy(INGEST_DATE)
    )
    redelivered = (col("_valid") - col("_distinct")).alias("redelivered")
    return daily.select(
        INGEST_DATE, "invalid", redelivered, *outcomes, live_rows.alias("live_rows")
    )


def revenue_ledger(log: DataFrame, feed: Feed, account_col: str) -> DataFrame:
    """Compute daily deltas and running balances of orders and revenue per ``account_col``.

    Each change posts a reversing entry for the old state and a new entry for the new state.
    """

    def build_entry(state_col: str, sign: int) -> Column:
        amount = money.amount(f"{state_col}.quantity", f"{state_col}.price")
        revenue = money.negate_if(lit(sign < 0), amount)
        entry = struct(
            f"{state_col}.{account_col}",
            lit(sign).alias("orders"),
            revenue.alias("revenue"),
        )
        return when(isnotnull(state_col), entry)

    changes = transitions(
        log, feed.narrowed(account_col, "quantity", "price"), [INGESTED_AT_COL]
    ).rows
    entries = explode_non_null(
        changes,
        [utc_date(INGESTED_AT_COL).alias(INGEST_DATE)],
        [build_entry("old", -1), build_entry("new", 1)],
    )
    daily = entries.groupBy(account_col, INGEST_DATE).agg(
        F.sum("orders").alias("orders"), money.total(col("revenue")).alias("revenue")
    )
    window = _daily_window(account_col)
    return daily.select(
        account_col,
        INGEST_DATE,
        col("orders").alias("orders_delta"),
        _to_double_or_zero(col("revenue")).alias("revenue_delta"),
        F.sum("orders").over(window).alias("orders_balance"),
        _to_double_or_zero(money.total(col("revenue"), window)).alias(
            "revenue_balance"
        ),
    )


def revenue_restatements(log: DataFrame, feed: Feed, event_time_col: str) -> DataFrame:
    """Compute orders and revenue per ``sale_date``, both as of that day's close and as of now."""
    states = day_end_states(log, feed.narrowed(event_time_col, "quantity", "price"))
    intervals = states.select(
        parse_event_date(f"state.{event_time_col}").alias("sale_date"),
        money.amount("state.quantity", "state.price").alias("amount"),
        col(INGEST_DATE).alias("since"),
        "until",
    )
    filters = {
        "closing": expr("since <= sale_date AND (until IS NULL OR sale_date < until)"),
        "final": isnull("until"),
    }
    measures = []
    for view, condition in filters.items():
        revenue = _to_double_or_zero(money.total(when(condition, col("amount"))))
        measures += [
            count_if(condition).alias(f"{view}_orders"),
            revenue.alias(f"{view}_revenue"),
        ]
    filtered = intervals.filter(
        isnotnull("sale_date") & (filters["closing"] | filters["final"])
    )
    return filtered.groupBy("sale_date").agg(*measures)


def _to_double_or_zero(revenue: Column) -> Column:
    return coalesce(money.to_double(revenue), lit(0.0))


def _daily_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(INGEST_DATE)
