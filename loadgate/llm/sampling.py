"""Draw a size-limited, stratified sample of labelled texts for classifier training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, octet_length, xxhash64

from loadgate.llm.arrays import lengths_to_offsets
from loadgate.llm.linear import SPARSE_ROW_SCHEMA, SparseRows
from loadgate.llm.tasks import sliced_udf
from loadgate.operators.joins import lookup
from loadgate.sources.scratch import snapshot


def sample_features(
    examples: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    max_rows: int,
    max_bytes: int,
) -> tuple[SparseRows, np.ndarray]:
    """Return features and labels for a sample of ``examples`` (columns ``text`` and ``label``).

    Each label gets an equal share of ``max_rows``, and sampling stops once the total size reaches
    ``max_bytes``. Texts are sampled by hash and never truncated, so duplicates count once and
    neither the sample nor its order depends on partitioning.
    """
    text_hash = xxhash64("text")
    label_stats = snapshot(
        examples.groupBy("label").agg(approx_count_distinct(text_hash).alias("texts"))
    )
    approx_rank = (text_hash / 2.0**64 + 0.5) * col("texts")
    ranked = lookup(examples, label_stats, ["label"]).withColumn("place", approx_rank)
    candidates = snapshot(
        ranked.where(col("place") * label_stats.count < max_rows).distinct()
    ).rows

    sizes = candidates.select("place", octet_length("text").alias("size"))
    top_rows = sizes.orderBy("place").limit(max_rows).toArrow()
    in_budget = lengths_to_offsets(top_rows["size"].to_numpy())[:-1] < max_bytes
    sample = candidates.where(
        col("place") <= float(top_rows["place"].to_numpy()[in_budget].max(initial=-1))
    )

    features_udf = sliced_udf(
        candidates.sparkSession,
        lambda texts: featurize(texts).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    table = sample.select(
        "place", "label", features_udf("text").alias("features")
    ).toArrow()
    table = table.sort_by([("place", "ascending"), ("label", "ascending")]).slice(
        0, max_rows
    )
    return SparseRows.from_arrow(table["features"]), table["label"].to_numpy()
