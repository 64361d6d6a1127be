"""Feed monitoring: volume, reject rates, freshness, drift and cross-row anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from loadgate.datasets import movies
from loadgate.functions.times import seconds_between, utc_date
from loadgate.operators.joins import lookup
from loadgate.operators.ordered import (
    with_window_aggregates,
    previous_non_null,
    sum_before,
)
from loadgate.operators.ranking import quantile, compute_order_statistics
from loadgate.sources.scratch import SizedDataFrame, snapshot

LATE_AFTER_SECONDS = 86_400
DRIFT_BINS = 10


def build_scorecard(deliveries: DataFrame) -> DataFrame:
    """Count rows, resent rows and strict and lenient rejects by feed and day, by feed and overall.

    Duplicates of a record share its feed, day and file, so distinct records are counted once per
    file and only the small file-level aggregate is rolled up.
    """
    strict, lenient = movies.validate_both_profiles(deliveries)
    file_keys = ["feed", "arrival_day", "source_file"]
    count_cols = ["rows_read", "strict_rejects", "lenient_rejects"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    file_stats = (
        lenient.rows.withColumn("arrival_day", utc_date("arrived_at"))
        .groupBy(*file_keys, "record_id")
        .agg(
            count("*").alias("rows_read"),
            count_if(~strict.is_valid).alias("strict_rejects"),
            count_if(~lenient.is_valid).alias("lenient_rejects"),
        )
        .groupBy(*file_keys)
        .agg(*sum_exprs, count("*").alias("records"))
    )
    file_count = count_distinct("source_file").alias("files")
    metrics = [*sum_exprs, F.sum("records").alias("records"), file_count]
    per_feed = file_stats.groupingSets(
        [["feed", "arrival_day"], ["feed"]], "feed", "arrival_day"
    )
    grand_total = file_stats.agg(*metrics).fillna(0)
    totals = per_feed.agg(*metrics).unionByName(grand_total, allowMissingColumns=True)
    grain = when(col("feed").isNull(), "total").when(
        col("arrival_day").isNull(), "feed"
    )
    return totals.select(
        grain.otherwise("feed_day").alias("grain"),
        coalesce("feed", lit("all")).alias("feed"),
        coalesce(col("arrival_day").cast("string"), lit("all")).alias("arrival_day"),
        "rows_read",
        (col("rows_read") - col("records")).alias("resent_rows"),
        "files",
        "strict_rejects",
        "lenient_rejects",
        try_divide("strict_rejects", "rows_read").alias("strict_share"),
    )


def detect_reject_rate_spikes(
    deliveries: DataFrame,
    baseline_files: int = 5,
    factor: float = 2.0,
    min_rows: int = 20,
) -> DataFrame:
    """Flag files whose reject rate exceeds ``factor`` times that of their feed's preceding files.

    The rolling baseline is the difference of two running totals, so no task needs a whole feed.
    """
    validation = movies.validate_deliveries(deliveries)
    file_stats = validation.rows.groupBy("feed", "source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        count("*").alias("rows_read"),
        count_if(~validation.is_valid).alias("rows_rejected"),
    )
    running_totals = with_window_aggregates(
        file_stats,
        ["feed"],
        ["arrived_at", "source_file"],
        file_no=sum_before(lit(1)),
        read_before=sum_before("rows_read"),
        rejected_before=sum_before("rows_rejected"),
    )
    lagged_totals = running_totals.select(
        "feed", col("file_no") + baseline_files, "read_before", "rejected_before"
    ).toDF("feed", "file_no", "read_expired", "rejected_expired")

    reject_rate = col("rows_rejected") / col("rows_read")
    baseline_rate = try_divide(
        col("rejected_before") - zeroifnull("rejected_expired"),
        col("read_before") - zeroifnull("read_expired"),
    )
    is_spike = (col("rows_read") >= min_rows) & (reject_rate > factor * baseline_rate)
    return running_totals.join(lagged_totals, ["feed", "file_no"], "left").select(
        "feed",
        "source_file",
        "rows_read",
        "rows_rejected",
        reject_rate.alias("reject_share"),
        baseline_rate.alias("baseline_share"),
        is_spike.eqNullSafe(True).alias("is_spike"),
    )


def compute_freshness(deliveries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Summarise capture-to-arrival latency of distinct records per feed, including empty feeds."""
    delay = col("delay")
    record_count = col("records")
    delay_counts = snapshot(
        deliveries.select("record_id", "feed", "captured_at", "arrived_at")
        .distinct()
        .groupBy("feed", seconds_between("captured_at", "arrived_at").alias("delay"))
        .agg(count("*").alias("records"), F.max("arrived_at").alias("last_arrival"))
    ).rows
    categories = {
        "undated": delay.isNull(),
        "ahead": delay < 0,
        "late": delay > LATE_AFTER_SECONDS,
    }
    totals = delay_counts.groupBy("feed").agg(
        F.sum(record_count).alias("records"),
        *(
            F.sum(when(condition, record_count)).alias(name)
            for name, condition in categories.items()
        ),
        F.max(delay).alias("max_delay"),
        F.max("last_arrival").alias("last_arrival"),
    )
    quantiles = {"median_delay": quantile(1, 2), "p95_delay": quantile(19, 20)}
    return (
        totals.join(
            compute_order_statistics(
                delay_counts, ["feed"], "delay", quantiles, "records"
            ),
            "feed",
            "left",
        )
        .join(feeds.select("feed"), "feed", "full")
        .fillna(0, ["records", *categories])
        .select("feed", "records", *categories, *quantiles, "max_delay", "last_arrival")
    )


def find_rank_gaps_and_ties(deliveries: DataFrame) -> DataFrame:
    """Find gaps and ties in each file's ranks, which indicate missing or duplicated lines."""
    rank_counts = (
        movies.select_valid_values(deliveries, ["rank_num"], "source_file", "record_id")
        .groupBy("source_file", "rank_num")
        .agg(count_distinct("record_id").alias("records"))
    )

    def build_anomaly(
        anomaly_type: str, first_rank: Column, last_rank: Column, record_count: Column
    ) -> Column:
        bounds = first_rank.alias("first_rank"), last_rank.alias("last_rank")
        return struct(
            *bounds,
            lit(anomaly_type).alias("fault"),
            record_count.cast("bigint").alias("records"),
        )

    rank = col("rank_num")
    record_count = col("records")
    expected_rank = zeroifnull("below") + 1
    gap = when(
        rank > expected_rank, build_anomaly("gap", expected_rank, rank - 1, lit(0))
    )
    tie = when(record_count > 1, build_anomaly("tie", rank, rank, record_count))
    return (
        with_window_aggregates(
            rank_counts, ["source_file"], ["rank_num"], below=previous_non_null(rank)
        )
        .select("source_file", inline(array(gap, tie)))
        .where(col("fault").isNotNull())
    )


def find_vote_decreases(deliveries: DataFrame) -> DataFrame:
    """Find valid records with fewer votes than the previous record for the same feed and film."""
    timestamped_df = deliveries.where(col("captured_at").isNotNull())
    valid_df = movies.validate_deliveries(timestamped_df).clean(
        "feed", *movies.CAPTURE_ORDER
    )
    records = valid_df.select(
        "feed", *movies.FILM_KEY, *movies.CAPTURE_ORDER, "votes"
    ).distinct()
    lag_exprs = {
        "previous_id": previous_non_null("record_id"),
        "previous_votes": previous_non_null("votes"),
    }
    return (
        with_window_aggregates(
            records, ["feed", *movies.FILM_KEY], movies.CAPTURE_ORDER, **lag_exprs
        )
        .where(col("votes") < col("previous_votes"))
        .select("record_id", "feed", *movies.FILM_KEY, "votes", *lag_exprs)
    )


def _compute_bin_proportions(
    df: DataFrame, bin_edges: SizedDataFrame, group_cols: list[str]
) -> DataFrame:
    """Return each group's value count and bin proportions, Laplace-smoothed to avoid zeros."""
    edge_cols = [name for name in bin_edges.rows.columns if name.startswith("cut_")]
    bin_no = sum((col(name) < col("field_value")).cast("int") for name in edge_cols)
    proportions = (
        (count_if(col("bin_no") == bin_index) + 1) / (count("*") + DRIFT_BINS)
        for bin_index in range(DRIFT_BINS)
    )
    binned_df = lookup(df, bin_edges, ["field_name"]).withColumn("bin_no", bin_no)
    return binned_df.groupBy(*group_cols).agg(
        count("*").alias("values"), array(*proportions).alias("shares")
    )


def compute_drift(
    deliveries: DataFrame, staged_df: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Compute the population stability index (PSI) per feed and measure against staging deciles."""
    baseline = movies.unpivot_finite_measures(staged_df)
    deciles = {f"cut_{k}": quantile(k, DRIFT_BINS) for k in range(1, DRIFT_BINS)}
    bin_edges = snapshot(
        compute_order_statistics(baseline, ["field_name"], "field_value", deciles)
    )

    valid_df = movies.validate_deliveries(deliveries).clean("record_id", "feed")
    records = valid_df.select("record_id", "feed", *movies.MEASURES).distinct()
    current_bins = _compute_bin_proportions(
        movies.unpivot_finite_measures(records, "feed"),
        bin_edges,
        ["feed", "field_name"],
    )
    baseline_bins = _compute_bin_proportions(baseline, bin_edges, ["field_name"]).toDF(
        "field_name", "old_values", "old_shares"
    )

    psi_terms = zip_with(
        "shares",
        "old_shares",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias(
        "drift_index"
    )
    return (
        current_bins.join(baseline_bins, "field_name")
        .select("feed", "field_name", col("values").alias("new_values"), psi)
        .withColumn("is_drifted", col("drift_index") > threshold)
    )
