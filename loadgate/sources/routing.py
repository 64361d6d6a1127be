"""Write several tables in a single pass over their shared input.

Two filtered writes would read and validate the input twice, and caching it does not scale. Instead,
a single write is partitioned by target table. Every file contains the columns of all tables, with
nulls in those that belong to other tables, which adds negligible overhead in Parquet.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, raise_error, when
from pyspark.sql.types import StructField, StructType

from loadgate.functions.codegen import isolate_codegen
from loadgate.functions.text import column
from loadgate.session import configured
from loadgate.sources.store import Route

_ROUTE_COLUMN = "route_no"


@dataclass(frozen=True)
class Layout:
    """A table's schema as JSON, and the ``prefix`` of its column names in the data files."""

    schema: str
    prefix: str = ""

    @classmethod
    def of(cls, file_fields: Iterable[StructField], prefix: str = "") -> "Layout":
        fields = [
            StructField(field.name.removeprefix(prefix), field.dataType)
            for field in file_fields
        ]
        return cls(StructType(fields).json(), prefix)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    def read(
        self, spark: SparkSession, paths: Iterable[str], **extra_columns: Column
    ) -> DataFrame:
        """Read the table's columns from the Parquet files at ``paths``, plus ``extra_columns``."""
        file_schema = StructType(
            [StructField(self.prefix + f.name, f.dataType) for f in self.struct]
        )
        df = spark.read.schema(file_schema).parquet(*paths)
        projected_df = df.select(
            *map(column, file_schema.names), *extra_columns.values()
        )
        return projected_df.toDF(*self.struct.names, *extra_columns)


@dataclass(frozen=True)
class RouteOutput:
    """One table's output location and metrics. The folder may not exist if ``count`` is 0."""

    path: str
    layout: Layout
    count: int
    last_id: int | None


def _get_column_prefixes(routes: Iterable[Route]) -> list[str]:
    """Return each route's column prefix, empty unless its names collide with an earlier route's."""
    prefixes, seen_names = [], set()
    for route_no, route in enumerate(routes):
        names = {name.lower() for name in route.columns}
        prefixes.append(f"route{route_no}_" if names & seen_names else "")
        seen_names |= names
    return prefixes


def _project_route_columns(
    rows: DataFrame, routes: list[Route], prefixes: list[str]
) -> DataFrame:
    cases = (when(route.condition, route_no) for route_no, route in enumerate(routes))
    routed_df = rows.withColumn(
        _ROUTE_COLUMN, coalesce(*cases, raise_error("a row matches no route"))
    )
    columns = {
        prefix + name: when(col(_ROUTE_COLUMN) == route_no, value)
        for route_no, (route, prefix) in enumerate(zip(routes, prefixes, strict=True))
        for name, value in route.columns.items()
    }
    if len(routes) > 1:
        columns = {name: isolate_codegen(value) for name, value in columns.items()}
    return routed_df.select(_ROUTE_COLUMN, *columns.values()).toDF(
        _ROUTE_COLUMN, *columns
    )


def write_routed(
    rows: DataFrame, routes: Mapping[str, Route], folder: str, partition_by: str = ""
) -> dict[str, RouteOutput]:
    """Write each row to its first matching route, collecting counts and max IDs in the same pass.

    Map columns are not supported with multiple routes. A single route may be partitioned by one
    of its columns.
    """
    route_list = list(routes.values())
    prefixes = _get_column_prefixes(route_list)
    wide_df = _project_route_columns(rows, route_list, prefixes)
    observation = Observation()

    metric_exprs = []
    for route_no, (route, prefix) in enumerate(zip(route_list, prefixes, strict=True)):
        metric_exprs.append(
            count_if(col(_ROUTE_COLUMN) == route_no).alias(f"count{route_no}")
        )
        if route.stamp:
            metric_exprs.append(
                F.max(column(prefix + route.stamp.id_column)).alias(f"id{route_no}")
            )
    observed_df = wide_df.observe(observation, *metric_exprs)
    if len(route_list) > 1:
        partition_by = _ROUTE_COLUMN
    else:
        observed_df = observed_df.drop(_ROUTE_COLUMN)
    # Allow a concurrent writer per route to avoid a sort by route. Spark reads this setting during
    # both planning and execution, so keep it set for the duration of every partitioned write.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(route_list) + 1)}
    with configured(rows.sparkSession, writer_conf if partition_by else {}):
        observed_df.write.parquet(folder, partitionBy=partition_by or None)

    metrics, outputs = observation.get, {}
    for route_no, (table, route) in enumerate(routes.items()):
        prefix = prefixes[route_no]
        outputs[table] = RouteOutput(
            path=(
                f"{folder}/{_ROUTE_COLUMN}={route_no}"
                if len(route_list) > 1
                else folder
            ),
            layout=Layout.of(
                (wide_df.schema[prefix + name] for name in route.columns), prefix
            ),
            count=metrics[f"count{route_no}"],
            last_id=metrics.get(f"id{route_no}"),
        )
    return outputs
