"""Change feed definition, passed to every operator instead of hard-coding column names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

# CDC operation codes.
CREATE, UPDATE, DELETE = "c", "u", "d"
UPSERT_OPS = (CREATE, UPDATE)
ALL_OPS = (CREATE, UPDATE, DELETE)


@dataclass(frozen=True)
class Feed:
    """Schema and ordering rules for a source table's change feed.

    Attributes:
        fields: The source table's columns and their SQL types, in order.
        keys: The primary key fields.
        sequence: The column that orders a key's changes; higher is later. May be one of ``fields``.
        arrival: The integer column that records arrival order. Ties on key and sequence go to the
            earliest arrival. If unset, they go to the change with the greatest values.
        op: The column that holds the operation code. If unset, every change is an upsert.
        requires_sequence: Whether ordered merges skip changes with a null sequence. If false, such
            a change overrides all earlier arrivals.
    """

    fields: Mapping[str, str]
    keys: tuple[str, ...]
    sequence: str = "seq"
    arrival: str | None = "file_no"
    op: str | None = "cdc_op"
    requires_sequence: bool = True

    def __post_init__(self) -> None:
        if not self.keys or not set(self.keys) <= set(self.fields):
            raise ValueError(
                f"keys must be some of {list(self.fields)}, got {self.keys!r}"
            )
        if invalid_names := [name for name in self.columns if not name.isidentifier()]:
            raise ValueError(
                f"column names must be plain identifiers, got {invalid_names}"
            )

    @property
    def values(self) -> list[str]:
        """The names of the non-key fields."""
        return [name for name in self.fields if name not in self.keys]

    @property
    def columns(self) -> dict[str, str]:
        """The columns and types of a flattened change record: arrival, sequence, fields and op."""
        columns = {self.arrival: "bigint", self.sequence: "bigint", **self.fields}
        columns[self.op] = "string"
        return {name: sql_type for name, sql_type in columns.items() if name}

    def schema(self, **extra_columns: str) -> str:
        """Return the DDL schema of a flattened change record with ``extra_columns`` appended."""
        return ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in {**self.columns, **extra_columns}.items()
        )

    def widened(self, **fields: str) -> Feed:
        """Return a copy with ``fields`` added to the source schema."""
        return replace(self, fields={**self.fields, **fields})

    def narrowed(self, *value_cols: str) -> Feed:
        """Return a copy pruned to the keys, sequence and ``value_cols`` to reduce shuffle size."""
        selected_cols = {*self.keys, self.sequence, *value_cols}
        return replace(
            self,
            fields={
                name: sql_type
                for name, sql_type in self.fields.items()
                if name in selected_cols
            },
        )

    def by_arrival(self) -> Feed:
        """Return a copy ordered by arrival (last write wins), for sources without a sequence."""
        if not self.arrival:
            raise ValueError("the feed has no arrival number")
        return replace(self, sequence=self.arrival)

    def is_delete(self) -> Column:
        return col(self.op).eqNullSafe(DELETE) if self.op else lit(False)

    def precedence(self) -> Column:
        """Return a sort key that is highest for the change that sets a row's current state."""
        return expr(self.precedence_sql())

    def precedence_sql(self) -> str:
        """Return the precedence expression as a SQL string so that it can be persisted."""
        if self.arrival:
            tie_break = f"if({self.sequence} IS NULL, {self.arrival}, ~{self.arrival})"
            return f"struct({self.sequence}, {tie_break} AS tie_break)"
        order_cols = dict.fromkeys([self.sequence, *self.values])
        return f"struct({', '.join(f'`{name}`' for name in order_cols)})"
