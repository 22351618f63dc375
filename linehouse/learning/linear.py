"""Fit generalized linear models with MLlib, save them as tables, and score them with column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    inline,
    least,
    lit,
    ln,
    struct,
)

from linehouse.session import checkpoint
from linehouse.sources.tables import StagedLoad, Store, Table

logger = logging.getLogger(__name__)

# Models are trained on data before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2026, 3, 1, tzinfo=timezone.utc)

WEIGHTS = Table("weights", {"feature": "string", "weight": "double"})
METRICS = Table("metrics", {"metric": "string", "value": "double"})

Weights = dict[str, float]

_INTERCEPT = "intercept"
_MIN_PROBABILITY = 1e-6


def fit(
    train_df: DataFrame,
    features: Sequence[str],
    label: Column,
    family: str,
    *,
    penalty: float,
    offset: Column | None = None,
    count: Column | None = None,
) -> Weights:
    """Fit a ``gaussian`` or ``binomial`` GLM with an optional ``offset``, using ``count`` as the sample weight.

    The ridge ``penalty`` is absolute, so it shrinks the model toward the offset on small samples and
    has less effect on large ones. Return no weights if the label or all features are constant.
    """
    prepared_df = checkpoint(
        train_df.select(
            *(col(name).cast("double") for name in features),
            label.cast("double").alias("label"),
            (lit(0.0) if offset is None else offset).alias("offset"),
            (lit(1.0) if count is None else count).alias("count"),
        )
    )
    variance_checks = (
        (F.min(name) < F.max(name)).alias(name) for name in (*features, "label")
    )
    stats = prepared_df.agg(F.sum("count").alias("n"), *variance_checks).first()
    varying_features = [name for name in features if stats[name]]
    if not stats["label"] or not varying_features:
        return {}
    estimator = GeneralizedLinearRegression(
        family=family,
        regParam=penalty / stats["n"],
        offsetCol="offset",
        weightCol="count",
        tol=1e-4,
    )
    model = estimator.fit(
        prepared_df.withColumn("features", array_to_vector(array(*varying_features)))
    )
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(varying_features, model.coefficients.toArray().tolist())),
    }


def linear_score(weights: Weights) -> Column:
    """Return the intercept plus the weighted sum of the feature columns."""
    terms = (
        col(name) * weight for name, weight in weights.items() if name != _INTERCEPT
    )
    return sum(terms, lit(weights.get(_INTERCEPT, 0.0)))


def save_model(load: StagedLoad, weights: Weights, metrics: DataFrame) -> None:
    """Save the weights and their holdout metrics, given as a single row, and log the metrics."""
    metric_values = metrics.first().asDict()
    logger.info("Held-out metrics of %s: %s", load.store.folder.uri, metric_values)
    for table, values in (
        (WEIGHTS, {_INTERCEPT: 0.0, **weights}),
        (METRICS, metric_values),
    ):
        pairs = (
            struct(lit(name), lit(value).cast("double"))
            for name, value in values.items()
        )
        df = load.store.spark.range(0, 1, 1, 1).select(inline(array(*pairs)))
        load.replace(table, df.toDF(*table.columns))


def load_model_values(store: Store, table: Table) -> dict[str, float]:
    """Load a saved model's ``WEIGHTS`` or ``METRICS`` as a dict keyed by name."""
    return dict(store.read(table).collect())


def clip(
    value: Column,
    lower: Column | float = _MIN_PROBABILITY,
    upper: Column | float = 1 - _MIN_PROBABILITY,
) -> Column:
    """Clip the value to the given bounds, by default strictly between 0 and 1."""
    return least(greatest(value, lit(lower)), lit(upper))


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return ln(clip(probability) / (1 - clip(probability)))


def logistic(score: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    return clip(1 / (1 + exp(-score)))
