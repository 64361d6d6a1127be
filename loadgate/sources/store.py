"""Table storage interfaces used by load jobs."""

from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadgate.functions.text import column

# Maps canonical column names to their aliases in tables created manually from the documented schema.
_COLUMN_ALIASES = {"release_year": "year", "reject_id": "id", "audit_id": "id"}


def resolve_column_aliases(
    names: Iterable[str], table_columns: Collection[str]
) -> dict[str, str]:
    """Map canonical ``names`` to their aliases where ``table_columns`` uses the alias instead."""
    names = list(names)
    candidates = {
        name: _COLUMN_ALIASES.get(name) for name in names if name not in table_columns
    }
    return {
        canonical: alias
        for canonical, alias in candidates.items()
        if alias in {*table_columns} - {*names}
    }


def normalise_column_names(df: DataFrame, *names: str) -> DataFrame:
    """Rename any aliased columns to the given canonical ``names``."""
    aliases = resolve_column_aliases(names, df.columns)
    return df.withColumnsRenamed(
        {alias: canonical for canonical, alias in aliases.items()}
    )


@dataclass(frozen=True)
class StampColumns:
    """The columns that a store populates with each new row's unique ID and load timestamp."""

    id_column: str
    time_column: str


@dataclass(frozen=True)
class Route:
    """The row filter and column projection for one target table."""

    condition: Column
    columns: Mapping[str, Column]
    stamp: StampColumns | None = None

    @classmethod
    def everything(cls, df: DataFrame, stamp: StampColumns | None = None) -> Self:
        return cls(lit(True), {name: column(name) for name in df.columns}, stamp)

    def fitted_to(self, table_columns: Collection[str]) -> Self:
        """Return a copy of this route that uses the column aliases found in ``table_columns``."""
        stamp = self.stamp
        aliases = resolve_column_aliases(
            [*self.columns, *([stamp.id_column] if stamp else [])], table_columns
        )
        columns = {
            aliases.get(name, name): value for name, value in self.columns.items()
        }
        if stamp and stamp.id_column in aliases:
            stamp = replace(stamp, id_column=aliases[stamp.id_column])
        return replace(self, columns=columns, stamp=stamp)


@dataclass(frozen=True)
class WriteResult:
    """The rows that one write added to a table."""

    count: int
    rows: DataFrame

    def __str__(self) -> str:
        return f"wrote {self.count} rows"


class Appender(Protocol):
    def append(
        self, table: str, df: DataFrame, stamp: StampColumns | None = None
    ) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""

    def append_routed(
        self, df: DataFrame, routes: Mapping[str, Route]
    ) -> dict[str, WriteResult]:
        """Append each row to the first table whose route matches, in a single pass."""


class Store(Protocol):
    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Return all rows of a table."""

    def count(self, table: str) -> int:
        """Return a table's row count, or 0 if it does not exist."""

    def is_done(self, label: str) -> bool:
        """Return whether a transaction with this label has been committed."""

    def change(self, label: str = "") -> AbstractContextManager[Appender]:
        """Open a transaction that commits atomically on exit, or rolls back on an exception."""
