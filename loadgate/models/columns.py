"""Classify upload columns by their values, so that renamed headers can be mapped."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    floor,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    replace,
    trim,
    when,
)

from loadgate.functions.numbers import strict_number
from loadgate.models.roles import HOLDOUT, TRAINING, UNKNOWN
from loadgate.operators.bayes import NaiveBayes
from loadgate.sources.scratch import snapshot
from loadgate.sources.uploads import UploadTable
from loadgate.spec import DatasetSpec

MIN_CELLS = 5

# Cap numbers at 2**24, so that a single outlier cannot dominate its column's average.
_MAX_MAGNITUDE = 24.0


def _bin_token(name: str, value: Column, bins_per_unit: float) -> Column:
    """Discretise a value into a feature token, using bins of width ``1 / bins_per_unit``."""
    return concat_ws(
        ":", lit(f"{name}/{bins_per_unit}"), floor(value * bins_per_unit).cast("string")
    )


def _boolean_features(cell: Column, number: Column) -> dict[str, Column]:
    """Return the boolean features of a cell, keyed by feature name."""
    decimals = length(cell) - instr(cell, ".")
    return {
        "whole_number": number.isNotNull() & ~cell.contains("."),
        "one_decimal": number.isNotNull() & cell.contains(".") & (decimals == 1),
        "more_decimals": number.isNotNull() & cell.contains(".") & (decimals > 1),
        "counts_up": (F.abs(number - col("record_no")) <= 3).eqNullSafe(True),
        "comma": cell.contains(","),
        "space": trim(cell).contains(" "),
        "two_plain_words": cell.rlike(r"\A\s*[^\s:;]+ \S+\s*\z"),
        "small_word": cell.rlike(" [a-z]"),
        "full_stop": cell.endswith("."),
    }


def _column_feature_tokens(cell: Column, number: Column) -> Column:
    """Aggregate a column into a fixed number of feature tokens, regardless of its row count."""
    space_count = octet_length(cell) - octet_length(replace(cell, lit(" ")))
    magnitude = least(log2(F.abs(number) + 1), lit(_MAX_MAGNITUDE))
    log_sizes = {
        "length": log2(length(cell)),
        "words": log2(space_count + 1),
        "magnitude": when(number.isNotNull(), magnitude),
    }
    feature_rates = {
        name: least(avg(feature.cast("int")), lit(0.99))
        for name, feature in _boolean_features(cell, number).items()
    }
    return array(
        *(
            _bin_token(name, rate, bins)
            for name, rate in feature_rates.items()
            for bins in (3, 10)
        ),
        *(
            _bin_token(name, avg(size), bins)
            for name, size in log_sizes.items()
            for bins in (0.5, 2)
        ),
    )


def predict_column_headers(
    uploads: DataFrame, spec: DatasetSpec, holdout_from: datetime
) -> DataFrame:
    """Predict the expected header for each column with an unknown name.

    Columns with expected names form the training set, except those that arrived on or after
    ``holdout_from``, which are predicted too. Names and positions are not used as features, and
    columns with fewer than ``MIN_CELLS`` non-empty cells are excluded.
    """
    header_name = col("header_name")
    split_role = when(col("arrived_at") >= lit(holdout_from), HOLDOUT).otherwise(
        TRAINING
    )
    role = when(header_name.isin(spec.headers), split_role).otherwise(UNKNOWN)
    tokens = _column_feature_tokens(col("cell"), col("number")).alias("tokens")
    features_df = snapshot(
        UploadTable(uploads)
        .records()
        .select("*", posexplode_outer("cells").alias("index", "cell"))
        .withColumn("header_name", get("header", "index"))
        .where(header_name.isNotNull() & (col("cell") != ""))
        .withColumn("number", strict_number(col("cell")))
        .groupBy(
            "file_id",
            (col("index") + 1).alias("column_no"),
            header_name,
            role.alias("row_role"),
        )
        .agg(count("*").alias("filled"), tokens)
        .where(col("filled") >= MIN_CELLS)
        .drop("filled")
    ).rows
    is_training = col("row_role") == TRAINING
    model = NaiveBayes.fit(
        features_df.where(is_training).select(header_name.alias("label"), "tokens")
    )
    return model.predict(features_df.where(~is_training)).withColumnRenamed(
        "label", "predicted_name"
    )
