"""Train and save a model on data before a cutoff date, then load it for scoring."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, coalesce, col, explode, lit

from wattledger.errors import ConvergenceError


def build_feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array, imputing nulls with 0. Features are defined so that 0 is the baseline."""
    return array(
        *(coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    ).alias("inputs")


def train(
    examples: DataFrame,
    cutoff: dt.date,
    estimator: Estimator,
    path: str,
    prior_labels: Sequence[float],
    width: int,
) -> None:
    """Fit the estimator on labelled examples before the cutoff and save the model to a new ``path``.

    Examples need a ``label`` and an ``inputs`` array of length ``width``. One all-zero example is
    added for each of the ``prior_labels``. These have negligible effect on real data, but give a
    sensible model when the training set is empty or has only one label. Raises ``ConvergenceError``
    without saving if the estimator reaches its iteration limit.
    """
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), width).alias("inputs"),
        explode(lit(list(prior_labels))).alias("label"),
    )
    train_df = examples.filter(
        (col("date") < cutoff) & col("label").isNotNull()
    ).select("inputs", "label")
    model = estimator.fit(_with_feature_vector(train_df.unionByName(prior_df)))
    if model.summary.totalIterations >= model.getMaxIter():
        raise ConvergenceError(
            f"the model did not settle in {model.getMaxIter()} passes"
        )
    PipelineModel([model]).save(path)


def score(examples: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Apply the model saved at ``path`` to the examples on or after the cutoff."""
    return PipelineModel.load(path).transform(
        _with_feature_vector(examples.filter(col("date") >= cutoff))
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))
