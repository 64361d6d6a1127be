"""Streaming upserts into a keyed table, without a full rewrite for every micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from loadgate.sources.store import WriteResult
from loadgate.sources.warehouse import Transaction, Warehouse

_MAX_PENDING_BATCHES = 200


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    ``merge`` returns the aggregates that reduce a key's rows to one row with the same columns.
    They must be commutative and associative, like sum and max. An upsert appends the batch as a
    delta, which is merged on read. The table is compacted only when delta rows outnumber base rows
    or ``_MAX_PENDING_BATCHES`` is reached, to amortise the cost of rewriting it across batches.
    """

    name: str
    keys: list[str]
    merge: Callable[[], list[Column]]

    def upsert(self, txn: Transaction, df: DataFrame) -> WriteResult:
        base_count, *delta_counts = [
            part.count for part in txn.parts_of(self.name)
        ] or [0]
        if sum(delta_counts) > base_count or len(delta_counts) >= _MAX_PENDING_BATCHES:
            return txn.replace(
                self.name, self._fold(df.unionByName(txn.read(self.name)))
            )
        return txn.append(self.name, self._fold(df))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key, as of the last committed batch."""
        return self._fold(warehouse.read(self.name))

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.merge())
