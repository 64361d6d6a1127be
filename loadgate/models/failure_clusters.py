"""Cluster files by validation failure pattern, so that each root cause is investigated once."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit, sqrt, struct

from loadgate.datasets.movies import CHECKED_COLUMNS, validate_deliveries
from loadgate.sources.scratch import snapshot


def compute_failure_rates(deliveries: DataFrame) -> DataFrame:
    """Return each file's count of distinct ``records`` and its failure rate per checked field."""
    validated = validate_deliveries(deliveries)
    failure_flags = (
        validated.message(name).isNotNull().cast("int").alias(name)
        for name in CHECKED_COLUMNS
    )
    records = validated.rows.select(
        "source_file", "record_id", *failure_flags
    ).distinct()
    failure_rates = (avg(name).alias(name) for name in CHECKED_COLUMNS)
    return records.groupBy("source_file").agg(
        count("*").alias("records"), *failure_rates
    )


def cluster_files(
    deliveries: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster files by failure rate with k-means; ``distance`` is to the cluster centroid."""
    failure_rates = snapshot(compute_failure_rates(deliveries))
    clustered_df = failure_rates.rows.withColumn("prediction", lit(0))
    rates_differ = (
        failure_rates.rows.select(*CHECKED_COLUMNS).distinct().limit(2).count() > 1
    )
    if rates_differ:
        assembler = VectorAssembler(inputCols=CHECKED_COLUMNS, outputCol="features")
        features_df = assembler.transform(failure_rates.rows)
        model = KMeans(k=num_clusters, seed=seed, initSteps=3, tol=1e-3).fit(
            features_df
        )
        clustered_df = model.transform(features_df).drop("features")

    means = struct(*(avg(name).alias(name) for name in CHECKED_COLUMNS))
    centroids = clustered_df.groupBy("prediction").agg(means.alias("centre"))
    distance = sqrt(
        sum((col(name) - col("centre")[name]) ** 2 for name in CHECKED_COLUMNS)
    )
    return clustered_df.join(broadcast(centroids), "prediction").select(
        "source_file",
        "records",
        (col("prediction") + 1).alias("cluster_no"),
        distance.alias("distance"),
    )
