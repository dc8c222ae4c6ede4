"""Logistic regression on named columns, with a fallback for empty or single-class training data."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Categorical columns use feature hashing, which bounds the model size without dropping any values.
# With two hashes, values that collide in one are still distinguished by the other.
_NUM_HASHES = 2
_BUCKETS_PER_HASH = 1 << 12

Scorer = Callable[[DataFrame], DataFrame]


def fit_logistic_scorer(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Scorer:
    """Fit a logistic regression and return a scorer that adds the predicted probability as ``chance``.

    ``examples`` needs a boolean ``label`` and a sample ``weight``, and numeric features must not be null. Unless
    both classes are present, every row gets the same smoothed probability. The probability is a plain column
    expression, so scoring needs no model on the executors.
    """
    label_counts = dict(examples.groupBy("label").sum("weight").collect())
    if len(label_counts) < 2:
        base_rate = (label_counts.get(True, 0) + 0.5) / (sum(label_counts.values()) + 1)
        return lambda df: df.withColumn("chance", F.lit(base_rate))

    hashes = [
        F.xxhash64(F.lit(seed), name)
        for name in categorical_cols
        for seed in range(_NUM_HASHES)
    ]
    buckets = {
        f"slot_{i}": F.pmod(hashed, F.lit(_BUCKETS_PER_HASH)).cast("int")
        for i, hashed in enumerate(hashes)
    }
    train_df = examples.withColumns(buckets | {"label": F.col("label").cast("int")})
    one_hot_cols = [f"{name}_flags" for name in buckets]
    category_sizes = []
    if categorical_cols:
        encoder = OneHotEncoder(
            inputCols=list(buckets), outputCols=one_hot_cols, dropLast=False
        ).fit(train_df)
        train_df = encoder.transform(train_df)
        category_sizes = encoder.categorySizes
    train_df = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        train_df
    )

    numeric_coefs, *categorical_coefs = np.split(
        model.coefficients.toArray(), np.cumsum([len(numeric_cols), *category_sizes])
    )
    log_odds = model.intercept + sum(
        F.col(name) * coef for name, coef in zip(numeric_cols, numeric_coefs.tolist())
    )
    for bucket, coefs in zip(buckets.values(), categorical_coefs):
        coef_lookup = F.from_json(F.lit(json.dumps(coefs.tolist())), "array<double>")
        log_odds += F.coalesce(F.get(coef_lookup, bucket), F.lit(0.0))
    return lambda df: df.withColumn("chance", 1 / (1 + F.exp(-log_odds)))
