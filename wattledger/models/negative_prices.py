"""Predict each period's probability of a negative price using only wind, demand and calendar features."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from wattledger.functions.columns import all_not_null, clamp
from wattledger.models.features import (
    calendar_features,
    demand_excess,
    with_market_means,
)
from wattledger.models.training import build_feature_vector, score, train
from wattledger.operators.enrich import SBP
from wattledger.schemas import PERIOD
from wattledger.session import small_splits

EXAMPLES_PER_FILE = 200_000


def _build_features() -> dict[str, Column]:
    return {
        "wind_cover": coalesce("wind_cover", "mean_wind_cover"),
        "wind_share": clamp(coalesce("wind_pct", "mean_wind_pct"), 0.0, 100.0) / 100,
        "wind_unknown": col("wind_cover").isNull(),
        "demand_excess": demand_excess(),
        "demand_unknown": col("demand_mw").isNull(),
        **calendar_features(),
    }


def build_classifier_examples(conditions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build the features and label for each priced period. Prices are not used as features."""
    priced_df = with_market_means(
        conditions, cutoff, "wind_cover", "wind_pct", "demand_mw"
    ).filter(all_not_null(SBP))
    return priced_df.select(
        *PERIOD,
        (col(SBP) < 0).cast("double").alias("label"),
        build_feature_vector(_build_features()),
    )


def train_classifier(
    examples: DataFrame, cutoff: dt.date, path: str, max_passes: int = 500
) -> None:
    """Fit a logistic regression to the examples before the cutoff, and save it.

    Each iteration reads cached partitions, which are several times their size on disk. Small input
    splits and files of at most ``EXAMPLES_PER_FILE`` rows keep per-task memory bounded.
    """
    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=max_passes, tol=1e-4
    )
    with small_splits(examples.sparkSession):
        train(examples, cutoff, estimator, path, (0.0, 1.0), len(_build_features()))


def classify_periods(examples: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Return the ``is_negative`` label and predicted ``probability`` for each priced period on or after the cutoff."""
    return score(examples, cutoff, path).select(
        *PERIOD,
        (col("label") == 1).alias("is_negative"),
        vector_to_array("probability")[1].alias("probability"),
    )
