"""Dry runs that report parsing and validation results without writing anything."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, count, count_if, row_number, trim, when

from loadgate.datasets import movies
from loadgate.operators import checks
from loadgate.operators.cells import melt
from loadgate.operators.validation import Validation, keep
from loadgate.spec import LENIENT, STRICT, Field


def parse_distinct_numbers(
    df: DataFrame, columns: list[str], profile: str
) -> DataFrame:
    """Count each distinct non-null value and parse it as integer and number under ``profile``."""
    cell = col("cell")
    cells = melt(df, columns).where(cell.isNotNull())
    return (
        cells.groupBy(cell)
        .agg(count("*").alias("occurrences"))
        .withColumns(
            {
                "is_blank": checks.is_missing(cell, profile),
                "as_integer": checks.read_text_cell(
                    cell, Field("cell", "integer"), profile
                ),
                "as_number": checks.read_text_cell(
                    cell, Field("cell", "number"), profile
                ),
            }
        )
    )


def find_profile_disagreements(deliveries: DataFrame) -> DataFrame:
    """Return distinct records accepted by exactly one profile, with the other's error reason."""
    strict, lenient = movies.validate_both_profiles(deliveries)
    return (
        keep(lenient.rows, strict.is_valid != lenient.is_valid)
        .select(
            "record_id",
            "feed",
            "source_file",
            when(strict.is_valid, STRICT).otherwise(LENIENT).alias("accepted_by"),
            concat(strict.error_reason, lenient.error_reason).alias("error_reason"),
        )
        .distinct()
    )


def count_outcomes(validation: Validation) -> DataFrame:
    """Return a single row with the number of rows a load would read, insert and reject."""
    return validation.rows.agg(
        count("*").alias("rows_read"),
        count_if(validation.is_valid).alias("rows_inserted"),
        count_if(~validation.is_valid).alias("rows_rejected"),
    )


def preview_outcomes(
    validation: Validation, key_col: str, label_col: str, limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` arbitrary rows per outcome, with key, trimmed label and outcome total.

    Only the totals need a full scan; the sample scans stop as soon as they reach the limit.
    """
    target = validation.target.alias("target")
    preview_cols = [
        key_col,
        trim(label_col).alias(label_col),
        validation.error_reason.alias("error_reason"),
    ]
    valid_sample, invalid_sample = (
        keep(validation.rows, condition).select(target, *preview_cols).limit(limit)
        for condition in (validation.is_valid, ~validation.is_valid)
    )
    totals = validation.rows.groupBy(target).agg(count("*").alias("target_rows"))
    sample_no = (
        row_number()
        .over(Window.partitionBy("target").orderBy(key_col))
        .alias("sample_no")
    )
    samples = valid_sample.union(invalid_sample).join(totals, "target")
    return samples.select(
        "target", sample_no, "target_rows", key_col, label_col, "error_reason"
    )
