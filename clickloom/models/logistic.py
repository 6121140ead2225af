"""Logistic regression training, persistence and scoring helpers shared by the classifiers."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities are clipped by this margin so that they are never exactly 0 or 1.
_PROBABILITY_EPSILON = 1e-6


def fit_and_save(examples: DataFrame, model_dir: str, **params: float | bool) -> None:
    """Fit a model on the ``features``, ``label`` and ``weight`` columns and save it to a new directory."""
    LogisticRegression(weightCol="weight", maxIter=50, tol=1e-4, **params).fit(
        examples
    ).save(model_dir)


def with_probability(df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
    """Load a saved model and replace ``features`` with the predicted probability in ``output_col``."""
    scored = LogisticRegressionModel.load(model_dir).transform(df)
    probability = F.greatest(
        F.least(vector_to_array("probability")[1], F.lit(1 - _PROBABILITY_EPSILON)),
        F.lit(_PROBABILITY_EPSILON),
    )
    return scored.select(*df.columns, probability.alias(output_col)).drop("features")
