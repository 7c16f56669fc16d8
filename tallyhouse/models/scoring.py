"""Logistic regression classifier shared by the fraud, payment-failure and churn models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.workspace import materialize

# Round scores for reproducibility: further digits depend on task completion order.
_SCORE_DIGITS = 7


def log_scale(expr: str) -> str:
    """Return SQL for the log1p of a count or amount, treating null and negative values as 0."""
    return f"ln(1D + greatest({expr}, 0))"


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column from numeric or boolean SQL expressions. Nulls become 0."""
    feature_sql = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0D)" for feature in features
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_sql})")))


@dataclass(frozen=True)
class BinaryClassifier:
    """Estimates the probability that the boolean column ``label`` is true."""

    label: str
    features: tuple[str, ...]
    regularization: float = 1e-3

    def train(self, df: DataFrame, model_path: str) -> None:
        """Fit on the labelled rows and save the model to ``model_path``, which must not exist."""
        labelled = with_features(df.filter(f"{self.label} IS NOT NULL"), self.features)
        weighted = labelled.selectExpr(
            "features", f"double({self.label}) AS label", "1D AS weight"
        )
        # One low-weight synthetic row per class keeps the fit finite if either or both are missing.
        zero_vectors = with_features(
            df.sparkSession.range(0, 2, 1, 1), ["0"] * len(self.features)
        )
        synthetic = zero_vectors.selectExpr(
            "features", "double(id) AS label", "0.01D AS weight"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=self.regularization, maxIter=50, tol=1e-4
        )
        estimator.fit(materialize(weighted.unionByName(synthetic))).save(model_path)

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add a ``score`` column with the probability predicted by the model at ``model_path``."""
        scored = LogisticRegressionModel.load(model_path).transform(
            with_features(df, self.features)
        )
        score = F.round(vector_to_array("probability")[1], _SCORE_DIGITS)
        return scored.select(*df.columns, score.alias("score"))
