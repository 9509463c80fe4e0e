"""Idempotency keys for detecting duplicate writes."""

from __future__ import annotations

from typing import NamedTuple


class IdempotencyKey(NamedTuple):
    """Identifies a write by its input source and position so that replays can be detected."""

    source: str
    position: int

    def __str__(self) -> str:
        return f"{self.source}.{self.position}"

    @classmethod
    def parse(cls, text: str) -> IdempotencyKey:
        source, _, position = text.rpartition(".")
        return cls(source, int(position))
