"""Reconcile the counts and logs of load runs against the reject table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_add, when, zeroifnull

from loadgate.functions.text import or_empty
from loadgate.operators.graph import find_roots
from loadgate.operators.joins import lookup
from loadgate.plans.export import LOG_HEADER
from loadgate.rejects.payloads import unpack_payloads
from loadgate.sources.scratch import measure_size, snapshot


def compare_run_counts(runs: DataFrame, rejects: DataFrame) -> DataFrame:
    """Check per file that the reported row counts balance and match the stored reject count."""
    source_file = or_empty("source_file").alias("source_file")
    is_finished = col("finished_at").isNotNull()
    is_balanced = (
        col("rows_read") == try_add("rows_inserted", "rows_rejected")
    ).eqNullSafe(True)
    reported = runs.groupBy(source_file).agg(
        count("*").alias("runs"),
        count_if(~is_finished).alias("stopped_runs"),
        count_if(is_finished & ~is_balanced).alias("unbalanced_runs"),
        F.sum(when(is_finished, col("rows_rejected"))).alias("reported_rejects"),
    )
    stored = rejects.groupBy(source_file).agg(count("*").alias("stored_rejects"))
    status = (
        when(col("runs") == 0, "no_run")
        .when(col("stored_rejects") < col("reported_rejects"), "short")
        .when(col("stored_rejects") > col("reported_rejects"), "surplus")
        .otherwise("ok")
    )
    return (
        reported.join(stored, "source_file", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def compare_log_with_table(log: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the rejects whose row counts differ between the log and the table.

    Both sides are counted in one aggregation, which avoids a join and a second shuffle.
    """
    compare_cols = [or_empty(name).alias(name) for name in LOG_HEADER]
    logged = log.select(*compare_cols, lit(True).alias("is_logged"))
    unpacked = unpack_payloads(rejects, "source_file", "error_reason")
    stored = unpacked.select(*compare_cols, lit(False).alias("is_logged"))
    return (
        logged.union(stored)
        .groupBy(*LOG_HEADER)
        .agg(
            count_if(col("is_logged")).alias("log_rows"),
            count_if(~col("is_logged")).alias("table_rows"),
        )
        .where(col("log_rows") != col("table_rows"))
    )


def trace_retries(runs: DataFrame) -> DataFrame:
    """Trace each run to its first attempt and count the rows reloaded by its retry chain.

    A run's parent is the run it retries, provided that run exists and started strictly earlier,
    which also prevents cycles. ``surplus_rows`` is the total inserted by all runs with the same
    first attempt, minus the largest number inserted by any one of them.
    """
    parent_runs = measure_size(
        runs.select("run_id", "started_at").toDF("retry_of", "parent_started_at")
    )
    parent = when(col("parent_started_at") < col("started_at"), col("retry_of"))
    retries = runs.select("run_id", "retry_of", "started_at")
    edges = lookup(retries, parent_runs, ["retry_of"], "left")
    roots = find_roots(
        edges.select(col("run_id").alias("node"), parent.alias("parent"))
    )

    lineage = roots.rows.toDF("run_id", "first_run_id", "retries_before")
    inserted = zeroifnull("rows_inserted")
    chain_stats = snapshot(
        lineage.join(runs, "run_id")
        .groupBy("first_run_id")
        .agg(
            count("*").alias("family_runs"),
            (F.sum(inserted) - F.max(inserted)).alias("surplus_rows"),
        )
    )
    return lookup(lineage, chain_stats, ["first_run_id"]).select(
        *lineage.columns, "family_runs", "surplus_rows"
    )
