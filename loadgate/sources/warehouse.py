"""Parquet tables with atomic multi-table transactions.

Spark commits one write at a time, but a load touches at least two tables. Each write therefore
goes to a new folder, which becomes part of a table only once a commit record references it::

    <root>/data/<write id>/...     immutable Parquet files written by Spark
    <root>/commits/00000001.json   the folders a transaction added to and removed from its tables

A run that stops before writing its commit record has no effect on readers. This module never
deletes files, so a running query can keep reading the snapshot it started with.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)
from pyspark.sql.types import NumericType

from loadgate.functions.text import column
from loadgate.operators.joins import lookup
from loadgate.sources.location import Location
from loadgate.sources.routing import Layout, write_routed
from loadgate.sources.scratch import SizedDataFrame
from loadgate.sources.store import Route, StampColumns, WriteResult

# Streaming queries in the same application commit from different threads.
_COMMIT_LOCK = Lock()
# Every Nth commit checkpoints the full state, so opening a warehouse can skip earlier commits.
_CHECKPOINT_INTERVAL = 64


class ConcurrentChangeError(RuntimeError):
    """Another run committed first. Nothing was changed; run the job again."""


@dataclass(frozen=True)
class Part:
    """The data added to one table by a single write.

    A ``standalone`` folder may have partition subfolders and must be scanned separately.
    """

    table: str
    write_id: str
    path: str
    layout: Layout
    count: int
    standalone: bool


def _read_parts_with_write_id(spark: SparkSession, parts: Iterable[Part]) -> DataFrame:
    """Read parts with their ``_write_id``. Numeric types are widened; missing columns are null."""
    paths_by_scan = defaultdict(list)
    for part in parts:
        standalone_id = part.write_id if part.standalone else None
        paths_by_scan[part.layout, standalone_id] += [part.path] if part.count else []
    id_from_path = regexp_extract("_metadata.file_path", ".*/data/([0-9a-f]{32})/", 1)
    scans = (
        layout.read(
            spark,
            paths,
            _write_id=lit(standalone_id) if standalone_id else id_from_path,
        )
        for (layout, standalone_id), paths in paths_by_scan.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), scans
    )


def _read_parts(spark: SparkSession, parts: Iterable[Part]) -> DataFrame:
    return _read_parts_with_write_id(spark, parts).drop("_write_id")


class Transaction:
    """A set of writes that stay invisible to readers until the warehouse commits them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: list[Part],
        last_ids: dict[str, int],
    ) -> None:
        self.parts = parts
        self.last_ids = last_ids
        self._spark = spark
        self._folder = folder
        self._layouts = {(part.table, part.layout) for part in parts}

    def parts_of(self, table: str) -> list[Part]:
        return [part for part in self.parts if part.table == table]

    def read(self, table: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return _read_parts(self._spark, self.parts_of(table))

    def adopt(
        self, table: str, path: str, stamp: StampColumns | None = None
    ) -> WriteResult:
        """Register existing Parquet files as part of a table without copying them."""
        df = self._spark.read.parquet(path)
        id_column = column(stamp.id_column) if stamp else lit(None)
        row_count, last_id = df.agg(F.count("*"), F.max(id_column)).first()
        location = str(Location(self._spark, path))
        layout = Layout.of(df.schema)
        part = Part(table, uuid4().hex, location, layout, row_count, standalone=True)
        return self._add(part, last_id)

    def append(
        self,
        table: str,
        rows: DataFrame,
        stamp: StampColumns | None = None,
        partition_by: str = "",
    ) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""
        return self._write(rows, {table: Route.everything(rows, stamp)}, partition_by)[
            table
        ]

    def append_routed(
        self, rows: DataFrame, routes: Mapping[str, Route]
    ) -> dict[str, WriteResult]:
        """Append each row to the first table whose route matches it, in a single pass."""
        return self._write(rows, routes)

    def clear(self, *tables: str) -> None:
        """Truncate tables, so that they contain only the rows appended afterwards."""
        self.parts = [part for part in self.parts if part.table not in tables]

    def replace(self, table: str, rows: DataFrame) -> WriteResult:
        """Overwrite a table with ``rows``, which may be derived from the table itself."""
        self.clear(table)
        return self.append(table, rows)

    def remove(self, table: str, keys: SizedDataFrame) -> None:
        """Delete the rows that match ``keys``, rewriting only the folders that contain a match."""
        join_keys = keys.rows.columns
        candidates = [
            p for p in self.parts_of(table) if {*join_keys} <= {*p.layout.struct.names}
        ]
        if not (candidates and keys.count):
            return
        stored_keys_df = _read_parts_with_write_id(self._spark, candidates).select(
            *join_keys, "_write_id"
        )
        matched_df = (
            lookup(stored_keys_df, keys, join_keys, "left_semi")
            .select("_write_id")
            .distinct()
        )
        write_ids = {write_id for (write_id,) in matched_df.take(len(candidates))}
        if affected_parts := [
            part for part in candidates if part.write_id in write_ids
        ]:
            stored_df = _read_parts(self._spark, affected_parts)
            remaining_df = lookup(stored_df, keys, join_keys, "left_anti").select(
                *map(column, stored_df.columns)
            )
            self.parts = [part for part in self.parts if part not in affected_parts]
            self.append(table, remaining_df)

    def _write(
        self, rows: DataFrame, routes: Mapping[str, Route], partition_by: str = ""
    ) -> dict[str, WriteResult]:
        write_id, results = uuid4().hex, {}
        stamped_routes = {
            table: self._stamped(table, route) for table, route in routes.items()
        }
        outputs = write_routed(
            rows, stamped_routes, f"{self._folder}/{write_id}", partition_by
        )
        for table, out in outputs.items():
            part = Part(
                table, write_id, out.path, out.layout, out.count, bool(partition_by)
            )
            results[table] = self._add(part, out.last_id)
        return results

    def _stamped(self, table: str, route: Route) -> Route:
        """Adapt a route to the table's columns and add its id and load time columns, if any.

        Ids start above the table's high-water mark. They are unique but not consecutive.
        """
        layouts = (layout for name, layout in self._layouts if name == table)
        route = route.fitted_to(
            {name for layout in layouts for name in layout.struct.names}
        )
        if route.stamp is None:
            return route
        row_id = monotonically_increasing_id() + self.last_ids.get(table, 0) + 1
        load_time = {route.stamp.time_column: current_timestamp()}
        return replace(
            route, columns={route.stamp.id_column: row_id, **route.columns, **load_time}
        )

    def _add(self, part: Part, last_id: int | None) -> WriteResult:
        self._check_types(part)
        self.parts.append(part)
        if last_id is not None:
            self.last_ids[part.table] = max(last_id, self.last_ids.get(part.table, 0))
        return WriteResult(part.count, _read_parts(self._spark, [part]))

    def _check_types(self, part: Part) -> None:
        layouts = {existing_part.layout for existing_part in self.parts_of(part.table)}
        stored_types = {
            field.name: field.dataType for layout in layouts for field in layout.struct
        }
        for field in part.layout.struct:
            types = {field.dataType, stored_types.get(field.name, field.dataType)}
            if len(types) > 1 and not all(
                isinstance(dtype, NumericType) for dtype in types
            ):
                raise TypeError(
                    f"{part.table}.{field.name} holds {stored_types[field.name]}"
                )


class Warehouse:
    """The tables under one folder, each with one writer at a time. Open one per job or thread."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._commits = 0
        self._parts: dict[tuple[str, str], Part] = {}
        self._last_ids: dict[str, int] = {}
        self._labels: dict[str, str] = {}

    def has(self, table: str) -> bool:
        return bool(self.parts(table))

    def count(self, table: str) -> int:
        """Return a table's row count from commit metadata, or 0 if the table does not exist."""
        return sum(part.count for part in self.parts(table))

    def is_done(self, label: str) -> bool:
        """Return whether a transaction with this label has been committed."""
        self._catch_up()
        return label in self._labels.values()

    def parts(self, table: str) -> list[Part]:
        """Return a table's current parts, oldest first."""
        self._catch_up()
        return [part for part in self._parts.values() if part.table == table]

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        if parts := self.parts(table):
            return _read_parts(self.spark, parts)
        raise LookupError(f"no table {table!r} in {self.root}")

    @contextmanager
    def change(self, label: str = "", series: str = "") -> Iterator[Transaction]:
        """Commit the block's writes atomically, with ``label`` as an optional idempotency key.

        The commit fails if another run has modified any of the same tables in the meantime, so
        read a table inside the block if its new content depends on the old. Within a ``series``,
        such as a stream's micro-batches, only the latest label is retained.
        """
        self._refuse_repeat(label)
        snapshot = list(self._parts.values())
        last_ids = dict(self._last_ids)
        txn = Transaction(self.spark, f"{self.root}/data", list(snapshot), last_ids)
        yield txn

        base_parts = set(snapshot)
        txn_parts = set(txn.parts)
        changed_tables = {part.table for part in base_parts ^ txn_parts}
        if not (changed_tables or label):
            return
        with _COMMIT_LOCK:
            self._refuse_repeat(label)
            if conflicts := changed_tables & {
                part.table for part in base_parts ^ set(self._parts.values())
            }:
                raise ConcurrentChangeError(
                    f"another run changed {', '.join(sorted(conflicts))}"
                )
            self._commit(
                added=[part for part in txn.parts if part not in base_parts],
                last_ids={
                    table: last_ids[table] for table in changed_tables & set(last_ids)
                },
                retired=base_parts - txn_parts,
                labels={series or label: label} if label else {},
            )

    def clone(self, root: str) -> "Warehouse":
        """Create a shallow clone in a new folder, sharing this warehouse's data files."""
        self._catch_up()
        target = Warehouse(self.spark, root)
        if self._parts:
            target._commit(self._parts.values(), self._last_ids, {})
        return target

    def compact(self, table: str) -> None:
        """Compact a table's small files into one folder of evenly sized files."""
        with self.change() as txn:
            txn.replace(table, txn.read(table).hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List folders of superseded and failed writes, safe to delete once no job is running."""
        self._catch_up()
        active_ids = {part.write_id for part in self._parts.values()}
        data_dir = self.root / "data"
        return [
            f"{data_dir}/{name}" for name in data_dir.names() if name not in active_ids
        ]

    def _refuse_repeat(self, label: str) -> None:
        if self.is_done(label):
            raise ConcurrentChangeError(f"{label!r} has been committed already")

    def _record(self, version: int) -> Location:
        return self.root / f"commits/{version:08d}.json"

    def _commit(
        self,
        added: Iterable[Part],
        last_ids: dict[str, int],
        labels: dict[str, str],
        retired: Collection[Part] = (),
    ) -> None:
        version = self._commits + 1
        if is_checkpoint := version % _CHECKPOINT_INTERVAL == 0:
            added = [
                *(part for part in self._parts.values() if part not in retired),
                *added,
            ]
            last_ids = self._last_ids | last_ids
            labels = self._labels | labels
        commit = {
            "restates": is_checkpoint,
            "labels": labels,
            "added": list(map(asdict, added)),
            "retired": [(part.table, part.write_id) for part in retired],
            "last_ids": last_ids,
        }
        temp_file = self.root / f"commits/draft-{uuid4().hex}"
        temp_file.write_text(json.dumps(commit))
        try:
            temp_file.rename_to(self._record(version))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                "another run committed at the same moment"
            ) from error

    def _records_to_skip(self) -> int:
        version = 0
        while self._record(version + _CHECKPOINT_INTERVAL).exists():
            version += _CHECKPOINT_INTERVAL
        is_checkpoint = version and json.loads(self._record(version).read_text()).get(
            "restates"
        )
        return version - 1 if is_checkpoint else 0

    def _catch_up(self) -> None:
        self._commits = self._commits or self._records_to_skip()
        while (commit_file := self._record(self._commits + 1)).exists():
            commit = json.loads(commit_file.read_text())
            for table, write_id in commit["retired"]:
                self._parts.pop((table, write_id), None)
            for part_fields in commit["added"]:
                part = Part(**part_fields | {"layout": Layout(**part_fields["layout"])})
                self._parts[part.table, part.write_id] = part
            self._last_ids |= commit["last_ids"]
            self._labels |= commit.get("labels", {})
            # Commit records written by version 0.1 have a single label instead.
            if label := commit.get("label"):
                self._labels[label] = label
            self._commits += 1
