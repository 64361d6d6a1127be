"""Row roles that mark whether a row is used for training, evaluation or prediction."""

from pyspark.sql import Column
from pyspark.sql.functions import when

TRAINING = "training"
HOLDOUT = "holdout"
MISSING = "missing"
UNKNOWN = "unknown"

HOLDOUT_YEAR_STEP = 5


def assign_split_by_year(release_year: Column) -> Column:
    """Hold out every fifth year, so that no film is in both the training and holdout sets."""
    return when(release_year % HOLDOUT_YEAR_STEP == 0, HOLDOUT).otherwise(TRAINING)
