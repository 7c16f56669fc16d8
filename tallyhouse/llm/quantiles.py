"""A mergeable quantile sketch (DDSketch), stored as rows of counts per logarithmic bucket.

Merging sums the counts, so it is exact: the result is independent of partitioning and merge order,
and sketches can be persisted and updated incrementally. See Masson, Rim and Lee, VLDB 2019.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.plans.relations import aggregate

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values up to about 1e-9 are treated as 0. The range from 1e-9 to 1e9 spans about 2,000 buckets.
_ZERO_BUCKET = math.ceil(math.log(1e-9, _BUCKET_GROWTH_FACTOR))


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count non-negative values per key and ``bucket`` as ``weight``. Nulls are skipped."""
    bucket = f"int(greatest(ceil(log({_BUCKET_GROWTH_FACTOR}D, {value_col})), {_ZERO_BUCKET})) AS bucket"
    return aggregate(
        df.filter(f"{value_col} IS NOT NULL"), [*keys, bucket], "count(*) AS weight"
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches at the same or a finer grain into one sketch per key."""
    return aggregate(sketches, [*keys, "bucket"], "sum(weight) AS weight")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the total ``weight`` and the named quantiles per key, within ``RELATIVE_ERROR``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative = merge(sketches, keys).selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY bucket) AS so_far",
        f"sum(weight) OVER ({partition_clause}) AS total",
        f"IF(bucket = {_ZERO_BUCKET}, 0D, 2 * pow({_BUCKET_GROWTH_FACTOR}D, bucket) / {_BUCKET_GROWTH_FACTOR + 1}D) AS value",
    )
    return aggregate(
        cumulative,
        keys,
        "sum(weight) AS weight",
        *(
            f"min(value) FILTER (WHERE so_far >= {probability}D * total) AS {name}"
            for name, probability in probabilities.items()
        ),
    )
