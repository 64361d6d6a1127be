"""Entry points for the reject reports and jobs, run against the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from loadgate.datasets.movies import STRICT_MOVIES
from loadgate.plans.load import REJECT_STAMP
from loadgate.rejects import bookkeeping, causes, payloads, recovery, upkeep
from loadgate.settings import TABLES
from loadgate.sources.tables import read_table, create_sandbox_warehouse

ARCHIVE_BEFORE = datetime(2025, 3, 1, tzinfo=UTC)


def unpack_reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the JSON payloads of stored rejects into columns for inspection and repair."""
    return payloads.unpack_payloads(
        read_table(spark, data_dir, "stg_rejects"), "reject_id"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects per error message, including how many have no other error."""
    return causes.count_reasons(read_table(spark, data_dir, "stg_rejects"))


def reject_reason_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring errors, which suggest a shared upstream cause."""
    return causes.compute_reason_cooccurrence(
        read_table(spark, data_dir, "stg_rejects")
    )


def reject_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and week-over-week reject counts per error message."""
    return causes.compute_daily_trend(read_table(spark, data_dir, "stg_rejects"))


def top_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten invalid values per error message, to help feed owners prioritize fixes."""
    return causes.find_top_invalid_values(read_table(spark, data_dir, "raw_movies"))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejects per reason for manual review, so rare reasons are included."""
    return causes.sample_by_reason(read_table(spark, data_dir, "stg_rejects"))


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and stored reject counts per file to detect incomplete or unlogged runs."""
    runs = read_table(spark, data_dir, "load_runs")
    return bookkeeping.compare_run_counts(
        runs, read_table(spark, data_dir, "stg_rejects")
    )


def reconcile_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejects that are missing or duplicated in the CSV log or the reject table."""
    log = read_table(spark, data_dir, "reject_log")
    return bookkeeping.compare_log_with_table(
        log, read_table(spark, data_dir, "stg_rejects")
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to its first attempt and count the rows reloaded by retries."""
    return bookkeeping.trace_retries(read_table(spark, data_dir, "load_runs"))


def backfill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill blank revenue and metascore values from earlier deliveries of the same film."""
    return recovery.forward_fill(read_table(spark, data_dir, "raw_movies"))


def reject_time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejects were superseded by a later valid record and which remain unresolved."""
    return recovery.compute_time_to_repair(read_table(spark, data_dir, "raw_movies"))


def replay_fixed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay fixes on a sandbox copy of the reject table and return each fixed reject's outcome."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, {TABLES.rejects: REJECT_STAMP}
    )
    fixes = read_table(spark, data_dir, "reject_fixes")
    return upkeep.replay_fixes(fixes, STRICT_MOVIES, warehouse)


def archive_old_rejects(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Archive old rejects with no fixes in a sandbox copy and return where each reject is stored."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, {TABLES.rejects: REJECT_STAMP}
    )
    fixes = read_table(spark, data_dir, "reject_fixes")
    upkeep.archive_rejects(fixes, cutoff, TABLES.rejects, warehouse)
    return upkeep.read_live_and_archived(TABLES.rejects, warehouse)
