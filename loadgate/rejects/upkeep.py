"""Reject table maintenance: move fixed rows to staging and archive old ones."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    struct,
    to_json,
    transform,
    when,
)

from loadgate.functions.json_text import get_member, parse_object
from loadgate.functions.text import or_empty
from loadgate.functions.times import utc_month
from loadgate.operators.validation import Validation
from loadgate.sources.scratch import measure_size, snapshot
from loadgate.sources.store import Route
from loadgate.sources.warehouse import Warehouse
from loadgate.spec import DatasetSpec

logger = logging.getLogger(__name__)


def get_latest_fixes(fixes: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the latest ``new_value`` per reject and header, ignoring headers not in the spec."""
    return (
        fixes.where(col("header_name").isin(spec.headers))
        .groupBy("reject_id", "header_name")
        .agg(max_by("new_value", struct("fixed_at", "fix_id")).alias("new_value"))
    )


def _with_fixes_applied(
    rejects: DataFrame, fixes: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return the fixed rejects with one column per header, the stored row and its parsed payload."""
    fix_map = map_from_entries(
        collect_list(struct("header_name", or_empty("new_value")))
    )
    fixes_by_reject = (
        get_latest_fixes(fixes, spec).groupBy("reject_id").agg(fix_map.alias("_fixes"))
    )
    joined = rejects.join(fixes_by_reject, "reject_id").select(
        struct(*rejects.columns).alias("_stored"),
        parse_object(col("raw_record")).alias("_payload"),
        "_fixes",
    )
    new_values = col("_fixes")
    old_values = col("_payload")
    fixed_cols = {
        header: or_empty(coalesce(new_values[header], old_values[header]))
        for header in spec.headers
    }
    return joined.withColumns(fixed_cols)


def _updated_payload(spec: DatasetSpec) -> Column:
    """Serialize the fixed values to JSON, followed by any extra keys from the original payload."""
    payload = col("_payload")
    headers = lit(spec.headers)
    extra_keys = array_except(coalesce(map_keys(payload), headers), headers)
    fixed_values = array(*(col(f"`{header}`") for header in spec.headers))
    values = concat(
        fixed_values, transform(extra_keys, lambda key: get_member(payload, key))
    )
    return to_json(map_from_arrays(concat(headers, extra_keys), values))


def replay_fixes(
    fixes: DataFrame, spec: DatasetSpec, warehouse: Warehouse
) -> DataFrame:
    """Apply fixes to stored rejects, revalidate them and return each one's outcome.

    Rejects that now pass move to staging; the rest are updated with their new payload and error
    reason. All changes are committed atomically, and replaying the same fixes is idempotent.
    """
    targets = spec.targets
    with warehouse.change() as transaction:
        rejects = warehouse.read(targets.rejects)
        validation = Validation(_with_fixes_applied(rejects, fixes, spec), spec)
        outcomes = snapshot(
            validation.rows.select(
                "_stored",
                validation.is_valid.alias("is_released"),
                validation.error_reason.alias("error_reason"),
                _updated_payload(spec).alias("raw_record"),
                *(
                    when(validation.is_valid, validation.value(name)).alias(name)
                    for name in spec.names
                ),
            )
        )
        stored = col("_stored")
        is_released = col("is_released")
        updated = stored.withField("raw_record", col("raw_record"))
        updated = updated.withField("error_reason", col("error_reason"))
        changed = outcomes.rows.where(is_released | (updated != stored))
        if not changed.isEmpty():
            transaction.remove(
                targets.rejects, outcomes.bounding(changed.select("_stored.reject_id"))
            )
            routes = {
                targets.staging: Route(
                    is_released, {name: col(name) for name in spec.names}
                ),
                targets.rejects: Route(
                    ~is_released, {n: updated[n] for n in rejects.columns}
                ),
            }
            released, still_rejected = transaction.append_routed(
                changed, routes
            ).values()
            logger.info(
                "released %d rejects and updated %d",
                released.count,
                still_rejected.count,
            )
    return outcomes.rows.select(
        "_stored.reject_id", "is_released", "error_reason", *spec.names
    )


def archive_table_name(rejects_table: str) -> str:
    return f"{rejects_table}_archive"


def archive_rejects(
    fixes: DataFrame, cutoff: datetime, table: str, warehouse: Warehouse
) -> int:
    """Move rejects created before ``cutoff`` that have no fix to an archive partitioned by month.

    The append and the delete are committed atomically. Returns the number of archived rows.
    """
    with warehouse.change() as transaction:
        expired = warehouse.read(table).where(col("created_at") < lit(cutoff))
        to_archive = expired.join(
            fixes.select("reject_id").distinct(), "reject_id", "left_anti"
        )
        with_month = to_archive.withColumn("archive_month", utc_month("created_at"))
        archived = transaction.append(
            archive_table_name(table), with_month, partition_by="archive_month"
        )
        transaction.remove(table, measure_size(archived.rows.select("reject_id")))
    logger.info(
        "moved %d rejects from %s to %s",
        archived.count,
        table,
        archive_table_name(table),
    )
    return archived.count


def read_live_and_archived(table: str, warehouse: Warehouse) -> DataFrame:
    """Union live and archived rejects, with ``stored_in`` and ``archive_month`` (null if live)."""
    live = warehouse.read(table).withColumn("stored_in", lit("live"))
    archived = warehouse.read(archive_table_name(table)).withColumn(
        "stored_in", lit("archive")
    )
    leading_cols = ["reject_id", "stored_in", "archive_month"]
    combined = live.unionByName(archived, allowMissingColumns=True)
    return combined.select(
        *leading_cols, *(name for name in combined.columns if name not in leading_cols)
    )
