"""Entry points for the data quality reports, run against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from loadgate.datasets import movies
from loadgate.quality import feeds, headers, profiles, rule_tables, sketches, verdicts
from loadgate.sources.location import Location
from loadgate.sources.scratch import scratch_path, snapshot
from loadgate.sources.tables import create_empty_warehouse, read_table, table_path
from loadgate.spec import LENIENT, STRICT, Source


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movies")


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's validation result and error messages under the strict profile."""
    return movies.validate_deliveries(
        _read_deliveries(spark, data_dir), STRICT
    ).verdicts("record_id")


def validate_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's validation result and error messages under the lenient profile."""
    return movies.validate_deliveries(
        _read_deliveries(spark, data_dir), LENIENT
    ).verdicts("record_id")


def parse_numbers_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in the numeric columns with the strict profile."""
    return verdicts.parse_distinct_numbers(
        _read_deliveries(spark, data_dir), movies.NUMERIC_COLUMNS, STRICT
    )


def parse_numbers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value in the numeric columns with the lenient profile."""
    return verdicts.parse_distinct_numbers(
        _read_deliveries(spark, data_dir), movies.NUMERIC_COLUMNS, LENIENT
    )


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that one validation profile accepts and the other rejects."""
    return verdicts.find_profile_disagreements(_read_deliveries(spark, data_dir))


def preview_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the lenient load, returning up to five sample rows and the row count per outcome."""
    validation = movies.validate_deliveries(_read_deliveries(spark, data_dir), LENIENT)
    return verdicts.preview_outcomes(validation, "record_id", "title")


def check_cells_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every cell that violates a rule in the rule table."""
    rules = read_table(spark, data_dir, "field_rules")
    return rule_tables.find_rule_violations(_read_deliveries(spark, data_dir), rules)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per feed that each candidate rule set would newly accept or reject."""
    rules = read_table(spark, data_dir, "field_rules")
    return rule_tables.compute_rule_change_impact(
        _read_deliveries(spark, data_dir), rules
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each uploaded file's header with the expected movie header."""
    return headers.compare_headers(
        read_table(spark, data_dir, "movie_files"), movies.STRICT_MOVIES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, padding, cardinality and value length of each raw movie column."""
    return profiles.profile_columns(_read_deliveries(spark, data_dir), movies.COLUMNS)


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's number formats, such as units, currency symbols and decimal commas."""
    return profiles.profile_formats(
        _read_deliveries(spark, data_dir), movies.NUMERIC_COLUMNS, "feed"
    )


def infer_dataset_spec(
    spark: SparkSession, data_dir: str, spec_path: str = ""
) -> DataFrame:
    """Infer types and bounds from the raw movie data, and also write them as a YAML spec."""
    inferred = snapshot(
        profiles.infer_rules(_read_deliveries(spark, data_dir), movies.COLUMNS)
    ).rows
    source = Source(str(Location(spark, table_path(data_dir, "raw_movies"))), "parquet")
    draft = profiles.build_draft_spec("raw_movies", source, movies.COLUMNS, inferred)
    Location(spark, spec_path or scratch_path(spark, "spec") + ".yaml").write_text(
        draft.to_yaml()
    )
    return inferred


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, resent rows and rejects per feed and day, per feed and overall."""
    return feeds.build_scorecard(_read_deliveries(spark, data_dir))


def reject_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's reject rate with that of the previous five files from the same feed."""
    return feeds.detect_reject_rate_spikes(_read_deliveries(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per feed and identify feeds that have sent no data."""
    return feeds.compute_freshness(
        _read_deliveries(spark, data_dir), read_table(spark, data_dir, "feeds")
    )


def rank_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and ties in each delivery's rank sequence."""
    return feeds.find_rank_gaps_and_ties(_read_deliveries(spark, data_dir))


def votes_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where a film's vote count decreases, which indicates stale or incorrect data."""
    return feeds.find_vote_decreases(_read_deliveries(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feeds whose valid numeric values drift from staging, e.g. after a unit change."""
    return feeds.compute_drift(
        _read_deliveries(spark, data_dir), read_table(spark, data_dir, "stg_movies")
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count from stored daily sketches."""
    warehouse = create_empty_warehouse(spark)
    with warehouse.change() as transaction:
        daily_sketches = sketches.build_daily_sketches(
            _read_deliveries(spark, data_dir), movies.COLUMNS
        )
        transaction.append("column_summaries", daily_sketches)
    return sketches.estimate_distinct_counts(
        warehouse.read("column_summaries"), movies.COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per numeric field and feed, to check whether the bounds fit the data."""
    deliveries = _read_deliveries(spark, data_dir)
    return sketches.estimate_percentiles(deliveries, movies.NUMERIC_COLUMNS, "feed")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholders and other frequent values that make up at least 1% of a raw column."""
    return sketches.find_frequent_values(
        _read_deliveries(spark, data_dir), movies.COLUMNS
    )


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many films each pair of feeds shares, to identify interchangeable feeds."""
    return sketches.estimate_feed_overlap(_read_deliveries(spark, data_dir))
