"""Predict genres from descriptions for films that were staged without one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, size, when

from loadgate.catalog.credits import GENRE, credit_names
from loadgate.datasets.movies import FILM_KEY
from loadgate.functions.text import is_blank, words
from loadgate.models.roles import MISSING, TRAINING, assign_split_by_year
from loadgate.operators.bayes import NaiveBayes
from loadgate.sources.scratch import snapshot


def predict_genres(films: DataFrame) -> DataFrame:
    """Predict a genre for unlabelled and holdout films that have a description.

    A film yields one training example per genre, and words are deduplicated per description.
    """
    role = when(
        size("genres") > 0, assign_split_by_year(col("release_year"))
    ).otherwise(MISSING)
    features_df = snapshot(
        films.where(~is_blank(col("description")))
        .withColumn("genres", credit_names(GENRE))
        .withColumn("tokens", array_distinct(words(col("description"))))
        .select(*FILM_KEY, role.alias("row_role"), "genres", "tokens")
    ).rows
    is_training = col("row_role") == TRAINING
    training_df = features_df.where(is_training).select(
        explode("genres").alias("label"), "tokens"
    )
    predictions = NaiveBayes.fit(training_df).predict(
        features_df.where(~is_training).drop("genres")
    )
    return predictions.withColumnRenamed("label", "predicted_genre")
