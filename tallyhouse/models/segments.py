"""Customer segmentation by balance and card activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from tallyhouse.functions.money import total
from tallyhouse.models.scoring import log_scale, with_features
from tallyhouse.operators.views import IS_SUCCESSFUL
from tallyhouse.plans.relations import aggregate
from tallyhouse.plans.workspace import run_concurrently, measured

_MEASURES = ("holding", "transaction_count", "volume")


def customer_segments(
    users: DataFrame,
    cards: DataFrame,
    ledger: DataFrame,
    num_segments: int = 5,
    seed: int = 42,
    num_runs: int = 3,
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on balance, transaction count and volume.

    Features are log-transformed and standardized. K-means can converge to a poor local optimum,
    so the lowest-cost model from ``num_runs`` initializations is used.
    """
    spending = aggregate(
        ledger.filter(f"{IS_SUCCESSFUL} AND amount > 0"),
        ["from_card_id AS id"],
        "count(*) AS uses",
        "sum(amount) AS spent",
    )
    per_owner = aggregate(
        cards.join(spending, "id", "left"),
        ["user_id"],
        f"greatest({total('balance')}, 0) AS holding",
        f"{total('uses')} AS transaction_count",
        f"{total('spent')} AS volume",
    )
    customers, stats = measured(
        users.selectExpr("id AS user_id").join(per_owner, "user_id", "left").fillna(0),
        *(f"avg({log_scale(name)}) AS mean_{name}" for name in _MEASURES),
        *(f"stddev_pop({log_scale(name)}) AS spread_{name}" for name in _MEASURES),
    )
    scaled_features = [
        f"({log_scale(name)} - {stats[f'mean_{name}']!r}D) / {stats[f'spread_{name}']!r}D"
        for name in _MEASURES
        if stats[f"spread_{name}"]
    ]
    if not scaled_features:
        return customers.selectExpr("*", "0 AS segment")
    dataset = with_features(customers, scaled_features)
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed + run,
            maxIter=30,
            tol=0.02,
            predictionCol="segment",
        )
        for run in range(num_runs)
    ]
    models = run_concurrently(
        users.sparkSession, *(partial(kmeans.fit, dataset) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).drop("features")
