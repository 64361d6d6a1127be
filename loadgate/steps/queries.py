"""Queries that run individual checks, rules and conversions on the deliveries in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count

from loadgate.datasets import movies
from loadgate.datasets.movies import STRICT_MOVIES
from loadgate.functions.numbers import WIDEST_INTEGER
from loadgate.operators.checks import convert_columns
from loadgate.operators.ranking import top_n_per_group
from loadgate.operators.validation import Validation, keep, raw_record
from loadgate.plans.audit import parse_entries, wrap_log_rows
from loadgate.plans.export import LOG_HEADER
from loadgate.plans.movies import PREVIEW_ROWS, build_delivery_load
from loadgate.quality.verdicts import count_outcomes
from loadgate.settings import TABLES
from loadgate.sources.tables import read_table
from loadgate.spec import LENIENT, PROFILES, STRICT, DatasetSpec, Field, Rule


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_movies")


def _build_type_spec(column_type: str, stored_as: str = "") -> DatasetSpec:
    """Build a spec that only type-checks the movie columns of the given type."""
    names = (field.name for field in STRICT_MOVIES.columns if field.type == column_type)
    fields = (Field(name, column_type, stored_as=stored_as) for name in names)
    return DatasetSpec(column_type, tuple(fields))


def _get_invalid_cells(deliveries_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    return Validation(deliveries_df, spec).failures("record_id").drop("message")


def _get_out_of_range_cells(
    deliveries_df: DataFrame, rules: Iterable[Rule]
) -> DataFrame:
    messages = {rule.column: rule.if_out_of_range for rule in rules}
    failures_df = Validation(
        deliveries_df, STRICT_MOVIES.only(*messages).by_name()
    ).failures("record_id")
    return failures_df.where(col("message").isin(*messages.values()))


def _get_rule_messages(deliveries_df: DataFrame, column_name: str) -> DataFrame:
    strict, lenient = movies.validate_both_profiles(deliveries_df)
    return lenient.rows.select(
        "record_id",
        col(column_name).alias("cell"),
        strict.message(column_name).alias("strict_message"),
        lenient.message(column_name).alias("lenient_message"),
    )


def _clean_text_columns(deliveries_df: DataFrame, profile: str) -> DataFrame:
    validation = movies.validate_deliveries(deliveries_df, profile)
    return validation.rows.select("record_id", *validation.values(*movies.TEXT_COLUMNS))


def _convert_valid_rows(deliveries_df: DataFrame, column_type: str) -> DataFrame:
    validation = Validation(deliveries_df, _build_type_spec(column_type))
    valid_df = keep(validation.rows, validation.is_valid).select(
        "record_id", *validation.spec.names
    )
    return convert_columns(valid_df, dict.fromkeys(validation.spec.names, column_type))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blank cells in the eight validated columns."""
    names = movies.CHECKED_COLUMNS
    spec = DatasetSpec("required", tuple(map(Field, names)), tuple(map(Rule, names)))
    return _get_invalid_cells(_read_deliveries(spark, data_dir), spec)


def check_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank cells in integer columns that fail strict integer parsing."""
    return _get_invalid_cells(
        _read_deliveries(spark, data_dir), _build_type_spec("integer", WIDEST_INTEGER)
    )


def check_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank ratings and revenues that fail strict numeric parsing."""
    return _get_invalid_cells(
        _read_deliveries(spark, data_dir), _build_type_spec("number")
    )


def check_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks, votes and revenues that violate their lower bound."""
    rules = (
        rule for rule in STRICT_MOVIES.rules if rule.bounds and rule.maximum is None
    )
    return _get_out_of_range_cells(_read_deliveries(spark, data_dir), rules)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years, runtimes, ratings and metascores that are out of range."""
    rules = (rule for rule in STRICT_MOVIES.rules if rule.maximum is not None)
    return _get_out_of_range_cells(_read_deliveries(spark, data_dir), rules)


def error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's error messages concatenated in rule order, with one column per profile."""
    strict, lenient = movies.validate_both_profiles(_read_deliveries(spark, data_dir))
    reasons_df = lenient.rows.select(
        "record_id", strict.error_reason, lenient.error_reason
    )
    return reasons_df.toDF("record_id", "strict_reason", "lenient_reason")


def rule_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each title under both profiles: it must not be blank."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "title")


def rule_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rank under both profiles: it must be a positive integer."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "rank_num")


def rule_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each year under both profiles: it must be an integer from 1900 to 2030."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "release_year")


def rule_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each runtime under both profiles: it must be an integer from 1 to 400."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "runtime_minutes")


def rule_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rating under both profiles: it must be a number from 0 to 10."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "rating")


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each vote count under both profiles: it must be a non-negative integer."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "votes")


def rule_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each revenue under both profiles: it must be a non-negative number."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "revenue_millions")


def rule_metascore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each metascore under both profiles: it must be an integer from 0 to 100."""
    return _get_rule_messages(_read_deliveries(spark, data_dir), "metascore")


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target, clean or reject, that the strict rules route each row to."""
    validation = movies.validate_deliveries(_read_deliveries(spark, data_dir))
    return validation.rows.select(
        "record_id", "source_file", validation.target.alias("target")
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the five text columns as the lenient load does: trim spaces and preserve nulls."""
    return _clean_text_columns(_read_deliveries(spark, data_dir), LENIENT)


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the five text columns as the strict load does: strip whitespace and fill nulls."""
    return _clean_text_columns(_read_deliveries(spark, data_dir), STRICT)


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the integer columns, with blanks as null, skipping rows that would fail the cast."""
    return _convert_valid_rows(_read_deliveries(spark, data_dir), "integer")


def coerce_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast rating and revenue, with blanks as null, skipping rows that would fail the cast."""
    return _convert_valid_rows(_read_deliveries(spark, data_dir), "number")


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that the strict load would stage."""
    return movies.validate_deliveries(_read_deliveries(spark, data_dir), STRICT).clean()


def clean_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that the lenient load would stage."""
    return movies.validate_deliveries(
        _read_deliveries(spark, data_dir), LENIENT
    ).clean()


def raw_record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for every row, the JSON payload each profile would store if it were rejected."""
    raw_df = movies.with_source_headers(_read_deliveries(spark, data_dir), "record_id")
    headers = STRICT_MOVIES.headers
    payloads = (
        raw_record(raw_df, headers, profile).alias(f"{profile}_payload")
        for profile in PROFILES
    )
    return raw_df.select("record_id", *payloads)


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows with their source, payload and all error reasons."""
    return build_delivery_load(_read_deliveries(spark, data_dir)).rows_for(
        TABLES.rejects
    )


def reject_log_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the reject log's rows to audit records."""
    return wrap_log_rows(
        read_table(spark, data_dir, "reject_log").withColumnsRenamed(LOG_HEADER)
    )


def reject_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending reject records with defaults for missing fields."""
    return parse_entries(read_table(spark, data_dir, "pending_rejects"))


def rows_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered rows."""
    return _read_deliveries(spark, data_dir).agg(count("*").alias("rows_read"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts that a strict load of the deliveries would report."""
    return count_outcomes(movies.validate_deliveries(_read_deliveries(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five clean and five rejected rows under the lenient rules.

    Rows are selected in ``record_id`` order, so the result is deterministic.
    """
    validation = movies.validate_deliveries(_read_deliveries(spark, data_dir), LENIENT)
    df = validation.verdicts(
        validation.target.alias("target"), "record_id", *validation.values("title")
    )
    return top_n_per_group(
        df.drop("is_valid"), ["target"], [asc("record_id")], PREVIEW_ROWS
    )
