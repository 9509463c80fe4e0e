"""Predict the probability that a new sale will be deleted, based on its create event.

A logistic regression on price, quantity and time of day gives the baseline log-odds. Product and
customer random effects, estimated from the residuals and shrunk towards zero, are then added. The
effects are joined in as tables, so nothing collected to the driver grows with the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    isnotnull,
    lit,
    log,
    pmod,
    when,
)

from millrace.feed import CREATE, DELETE, Feed
from millrace.folders import materialize
from millrace.functions.times import DAY_SECONDS, parse_event_timestamp, period_number
from millrace.operators.filters import filter_ops
from millrace.operators.history import log_timelines
from millrace.operators.joins import lookup_join
from millrace.operators.latest import least_per_key
from millrace.operators.stamps import INGESTED_AT_COL

CANCELLED = "cancelled"

_TIME_OF_DAY_BUCKETS = 8
# Keeps the coefficients finite when a feature separates the classes perfectly.
_REGULARISATION = 1e-3
_TOLERANCE = 1e-4
# Prior variance of each product's or customer's random effect.
_PRIOR_VARIANCE = 0.1


def label_creates(change_log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each key's first create event, with ``cancelled`` true if a delete follows it."""
    sequence = col(feed.sequence)

    def get_first_creates(changes_df: DataFrame) -> DataFrame:
        return least_per_key(
            filter_ops(changes_df, feed, [CREATE, DELETE]),
            feed.keys,
            when(~feed.is_delete(), sequence),
            _last_delete=F.max(when(feed.is_delete(), sequence)),
        ).filter(isnotnull(sequence))

    creates_df = log_timelines(change_log_df, feed, [INGESTED_AT_COL]).per_key(
        get_first_creates
    )
    is_cancelled = coalesce(col("_last_delete") > sequence, lit(False))
    return creates_df.withColumn(CANCELLED, is_cancelled).drop("_last_delete")


def score_cancellations(creates_df: DataFrame, is_training: Column) -> DataFrame:
    """Add a ``risk`` score to every create event, fitting on the training rows' labels only."""
    label = when(is_training, col(CANCELLED).cast("double"))
    examples_df = materialize(
        creates_df.withColumns({"_label": label, "_signals": _build_features()})
    )
    training_count, cancelled_count = examples_df.agg(
        count("_label"), count_if(col("_label") == 1)
    ).first()
    if cancelled_count in (0, training_count):
        smoothed_rate = lit((cancelled_count + 1) / (training_count + 2))
        return examples_df.select(*creates_df.columns, smoothed_rate.alias("risk"))

    examples_df = examples_df.withColumn("_log_odds", _fit_log_odds(examples_df))
    scored_df = examples_df
    log_odds = col("_log_odds")
    for name in ("product_id", "customer_id"):
        scored_df = lookup_join(
            scored_df, _fit_random_effects(examples_df, name), [name], "left"
        )
        log_odds += coalesce(f"_{name}_shift", lit(0.0))
    return scored_df.select(*creates_df.columns, _sigmoid(log_odds).alias("risk"))


def _build_features() -> Column:
    """Build the feature array for the regression. All values are finite."""
    period = period_number(
        parse_event_timestamp("event_ts"), DAY_SECONDS // _TIME_OF_DAY_BUCKETS
    )
    features = [
        pmod(period, _TIME_OF_DAY_BUCKETS).eqNullSafe(bucket)
        for bucket in range(_TIME_OF_DAY_BUCKETS)
    ]
    for name in ("quantity", "price"):
        is_valid = coalesce((col(name) > 0) & (col(name) < float("inf")), lit(False))
        features += [is_valid, when(is_valid, log(name)).otherwise(0.0)]
    return array(*(feature.cast("double") for feature in features))


def _fit_log_odds(examples_df: DataFrame) -> Column:
    training_df = examples_df.filter("_label IS NOT NULL")
    model = LogisticRegression(
        labelCol="_label", regParam=_REGULARISATION, tol=_TOLERANCE
    ).fit(
        training_df.select("_label", array_to_vector(col("_signals")).alias("features"))
    )
    terms = (
        get("_signals", i) * w
        for i, w in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))


def _fit_random_effects(examples_df: DataFrame, name: str) -> DataFrame:
    """Estimate each id's random effect by one Newton step from zero towards the posterior mode."""
    probability = _sigmoid(col("_log_odds"))
    gradient = F.sum(col("_label") - probability)
    fisher_information = F.sum(probability * (1 - probability))
    effect = gradient / (fisher_information + 1 / _PRIOR_VARIANCE)
    return (
        examples_df.filter("_label IS NOT NULL")
        .groupBy(name)
        .agg(effect.alias(f"_{name}_shift"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
