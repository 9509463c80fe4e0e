"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    audits,
    envelopes,
    estimates,
    exports,
    gold_streams,
    history,
    ingest,
    links,
    maintenance,
    medallion,
    merges,
    monitors,
    predictions,
    quality,
    reports,
    silver_streams,
)

# Listed in pipeline order. Every public function defined in these modules is registered as a job.
_JOB_MODULES = (
    exports,
    envelopes,
    ingest,
    quality,
    merges,
    silver_streams,
    gold_streams,
    medallion,
    monitors,
    history,
    maintenance,
    audits,
    reports,
    estimates,
    links,
    predictions,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
