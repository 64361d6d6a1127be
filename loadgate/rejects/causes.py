"""Analyze reject reasons by frequency, co-occurrence and trend.

There are far fewer distinct reasons than rejects, so each report aggregates by the full reason
first and only then splits it into individual error messages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from loadgate.datasets import movies
from loadgate.functions.reasons import UNKNOWN_ERROR, split_messages
from loadgate.functions.text import or_empty
from loadgate.functions.times import utc_date
from loadgate.operators.ranking import top_n_per_group


def _explode_messages(default: str | None = UNKNOWN_ERROR) -> Column:
    return explode(split_messages("error_reason", default)).alias("message")


def count_reasons(rejects: DataFrame) -> DataFrame:
    """Count the rejects and files per error message, and the rejects where it is the only error."""
    reason_counts = rejects.groupBy("error_reason", "source_file").agg(
        count("*").alias("rows"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    is_sole_cause = size(split_messages("error_reason")) <= 1
    messages = reason_counts.select(
        "*", is_sole_cause.alias("is_sole"), _explode_messages()
    )
    message_counts = messages.groupBy("message").agg(
        F.sum("rows").alias("rejects"),
        F.sum(when(col("is_sole"), col("rows")).otherwise(0)).alias("sole_cause"),
        count_distinct("source_file").alias("files"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    share = col("rejects") / rejects.agg(count("*")).scalar()
    return message_counts.select(
        "message",
        "rejects",
        "sole_cause",
        "files",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def compute_reason_cooccurrence(rejects: DataFrame) -> DataFrame:
    """Count co-occurring message pairs and compute their ``lift`` (observed / expected by chance).

    Pairs are generated within a single reason, which has at most one message per rule.
    """
    reason_counts = rejects.groupBy("error_reason").agg(count("*").alias("rows"))
    message_counts = (
        reason_counts.select("rows", _explode_messages(None))
        .groupBy("message")
        .agg(F.sum("rows"))
    )
    later_messages = F.slice("messages", col("index") + 2, size("messages"))
    pair_counts = (
        reason_counts.withColumn("messages", sort_array(split_messages("error_reason")))
        .select("rows", "messages", posexplode("messages").alias("index", "message_a"))
        .select("rows", "message_a", explode(later_messages).alias("message_b"))
        .groupBy("message_a", "message_b")
        .agg(F.sum("rows").alias("together"))
    )
    total_rejects = rejects.agg(count("*").cast("double")).scalar()
    lift = (
        col("together")
        * total_rejects
        / (col("rejects_a").cast("double") * col("rejects_b"))
    )
    return (
        pair_counts.join(message_counts.toDF("message_a", "rejects_a"), "message_a")
        .join(message_counts.toDF("message_b", "rejects_b"), "message_b")
        .select(
            "message_a",
            "message_b",
            "together",
            "rejects_a",
            "rejects_b",
            lift.alias("lift"),
        )
    )


def compute_daily_trend(rejects: DataFrame) -> DataFrame:
    """Count rejects per message and UTC day, with rolling sums for the last and previous 7 days."""
    daily_counts = (
        rejects.where(col("created_at").isNotNull())
        .groupBy("error_reason", utc_date("created_at").alias("reject_day"))
        .count()
        .select(_explode_messages(), "reject_day", "count")
        .groupBy("message", "reject_day")
        .agg(F.sum("count").alias("rejects"))
    )
    window = Window.partitionBy("message").orderBy(unix_date("reject_day"))
    return daily_counts.withColumns(
        {
            "last_7_days": F.sum("rejects").over(window.rangeBetween(-6, 0)),
            "previous_7_days": zeroifnull(
                F.sum("rejects").over(window.rangeBetween(-13, -7))
            ),
        }
    )


def find_top_invalid_values(deliveries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top invalid values per strict error message, ranked by distinct record count."""
    counts = (
        movies.validate_deliveries(deliveries)
        .failures("record_id", "feed")
        .groupBy("message", or_empty("cell").alias("cell"), "feed")
        .agg(count_distinct("record_id").alias("records"))
        .groupBy("message", "cell")
        .agg(F.sum("records").alias("records"), count("*").alias("feed_count"))
    )
    ranked = top_n_per_group(counts, ["message"], [desc("records"), asc("cell")], limit)
    return ranked.select("message", "place", "cell", "records", "feed_count")


def sample_by_reason(
    rejects: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``sample_size`` rejects per reason.

    Sample weights sum to the table's row count. Selecting the lowest seeded hashes of
    ``reject_id`` makes the sample uniform and deterministic regardless of row order or task retries.
    """
    normalized = rejects.withColumn("error_reason", or_empty("error_reason"))
    sort_keys = [xxhash64(lit(seed), "reject_id"), col("reject_id")]
    sampled = top_n_per_group(
        normalized, ["error_reason"], sort_keys, sample_size, place="sample_no"
    )
    group_sizes = normalized.groupBy("error_reason").agg(count("*").alias("group_rows"))
    weight = (col("group_rows") / least("group_rows", lit(sample_size))).alias(
        "sample_weight"
    )
    return sampled.join(group_sizes, "error_reason").select(
        "error_reason",
        "sample_no",
        "group_rows",
        weight,
        "reject_id",
        "source_file",
        "raw_record",
    )
