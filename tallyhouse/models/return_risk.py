"""Predict order return probability with logistic regression on aggregated order line features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tallyhouse.reports.side_sheets import returned_orders
from tallyhouse.scratch import materialize

# Features are clipped or log-transformed so that a single outlier cannot dominate the fit.
_NUMERIC_FEATURES = (
    "ln(count(*))",
    "ln(1 + abs(sum(double(sales))))",
    "ln(1 + abs(sum(double(quantity))))",
    "int(any(sales < 0))",
    "int(any(profit < 0))",
    "least(greatest(max(double(discount)), 0), 1)",
    "least(greatest(avg(double(discount)), 0), 1)",
    "least(greatest(max(datediff(ship_date, order_date)), -1), 14)",
)
_CATEGORICAL_FEATURES = ("ship_mode", "segment", "region", "category")
# Feature hashing keeps the model size fixed without dropping any categorical value.
_NUM_HASH_FEATURES = 2**14
# L2 regularization strength as an equivalent number of orders, so it weakens with more data.
_PRIOR_ORDERS = 10
_PROBABILITY_EPSILON = 1e-6


def score_orders_from_cutoff(
    lines: DataFrame, returns: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders first dated before ``cutoff`` and predict ``risk`` for the remaining orders.

    A scored order's ``was_returned`` is included for evaluation only and is never a model input.
    """
    numeric_sql = ", ".join(f"double({expr})" for expr in _NUMERIC_FEATURES)
    hash_exprs = (
        f"hash('{name}', {name}) & {2**20 - 1}" for name in _CATEGORICAL_FEATURES
    )
    categorical_sql = ", ".join(f"collect_set({expr})" for expr in hash_exprs)
    features = lines.groupBy("order_id").agg(
        (F.min("order_date") < cutoff).alias("earlier"),
        F.expr(f"array({numeric_sql}) AS measures"),
        F.expr(f"concat({categorical_sql}) AS descriptions"),
    )
    labels = returned_orders(returns).selectExpr("order_id", "true AS was_returned")
    orders = materialize(
        features.join(labels, "order_id", "left").fillna(False, "was_returned")
    )
    scored = _with_risk(orders.filter("NOT earlier"), history=orders.filter("earlier"))
    return scored.select("order_id", "was_returned", "risk")


def _with_risk(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Train on ``history`` and add the predicted return probability, strictly between 0 and 1."""
    n_orders, n_returned = history.selectExpr(
        "count(*)", "count_if(was_returned)"
    ).first()
    if n_returned in (0, n_orders):
        return orders.withColumn("risk", lit((n_returned + 1) / (n_orders + 2)))
    training = _with_features(history).selectExpr(
        "features", "double(was_returned) AS label"
    )
    model = LogisticRegression(regParam=_PRIOR_ORDERS / n_orders, tol=1e-4).fit(
        training
    )
    risk = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(risk, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return model.transform(_with_features(orders)).withColumn("risk", clipped)


def _with_features(orders: DataFrame) -> DataFrame:
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="descriptions", outputCol="indicators"
    )
    encoded = hasher.transform(
        orders.withColumn("measures", array_to_vector(col("measures")))
    )
    assembler = VectorAssembler(
        inputCols=["measures", "indicators"], outputCol="features"
    )
    return assembler.transform(encoded)
