"""Parse the JSON payloads of stored rejects into columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    map_keys,
    sort_array,
)

from loadgate.datasets.movies import STRICT_MOVIES
from loadgate.functions.json_text import parse_object
from loadgate.spec import DatasetSpec


def unpack_payloads(
    rejects: DataFrame, *passthrough_cols: str, spec: DatasetSpec = STRICT_MOVIES
) -> DataFrame:
    """Unpack reject payloads from any load into untrimmed strings with the staging column names.

    ``is_readable`` indicates whether the payload is a complete JSON object, and ``extra_keys``
    lists keys not in the spec. Missing keys yield null, as do all keys of a malformed payload.
    """
    payload = col("_payload")
    extra_keys = sort_array(array_except(map_keys(payload), lit(spec.headers)))
    return rejects.withColumn("_payload", parse_object(col("raw_record"))).select(
        *passthrough_cols,
        payload.isNotNull().alias("is_readable"),
        *(payload[field.header].alias(field.name) for field in spec.columns),
        array_join(extra_keys, "|").alias("extra_keys"),
    )
