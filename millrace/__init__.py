"""Change data capture on stock PySpark: from JSON change events to current state and aggregates."""

from millrace.feed import Feed
from millrace.session import build_session

__all__ = ["Feed", "build_session"]
