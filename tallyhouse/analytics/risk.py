"""Predict the cancellation probability of new orders using logistic regression on features known at order time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDER_HEADERS
from tallyhouse.models.current import drop_null_keys
from tallyhouse.models.facts import is_cancelled
from tallyhouse.session import materialize
from tallyhouse.sources.files import ScratchFolder

_CHANNEL_HASH_BUCKETS = 251
_NUMERIC_FEATURES = ("size", "pays_shipping", "is_discounted")

# L2 regularization strength, expressed as the precision of a zero-mean normal prior on each coefficient.
_PRIOR_PRECISION = 2.0


def predict_cancellation_risk(headers_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders placed before ``cutoff`` and score the rest, including their current cancellation status.

    Features come from each order's earliest version, since later versions may leak the label.
    """
    is_before_cutoff = F.col("ordered_at") < F.lit(cutoff).cast("timestamp_ntz")
    with ScratchFolder(headers_df.sparkSession) as scratch:
        orders_df = materialize(_build_order_dataset(headers_df), scratch.path)
        risk_score = _fit_risk_model(orders_df.filter(is_before_cutoff), scratch.path)
        return materialize(
            orders_df.filter(~is_before_cutoff).select(
                "order_id", risk_score.alias("risk"), "is_cancelled"
            )
        )


def _build_features() -> Column:
    """Build a struct of low-cardinality features, so that training data aggregates to a small set of weighted rows.

    Channels use feature hashing, which also handles unseen values. Size is ``ln(order value / 100 USD)``, rounded to
    the nearest 0.25.
    """
    order_value = F.coalesce("total_amount", "subtotal_amount").cast("double")
    return F.struct(
        F.pmod(F.xxhash64("source_system"), F.lit(_CHANNEL_HASH_BUCKETS))
        .cast("int")
        .alias("channel"),
        F.when(order_value > 0, F.rint(F.ln(order_value / 100) * 4) / 4)
        .otherwise(0.0)
        .alias("size"),
        F.when(F.col("shipping_amount") > 0, 1.0).otherwise(0.0).alias("pays_shipping"),
        F.when(F.col("discount_amount") > 0, 1.0).otherwise(0.0).alias("is_discounted"),
    )


def _build_order_dataset(headers_df: DataFrame) -> DataFrame:
    """Return one row per order: the timestamp and label from its latest version and the features from its earliest."""
    versions_df = drop_null_keys(headers_df, ORDER_HEADERS).select(
        "order_id",
        F.struct(
            *ORDER_HEADERS.recency, "ordered_at", is_cancelled().alias("is_cancelled")
        ).alias("last"),
        F.struct(
            F.isnull("updated_at"),
            *ORDER_HEADERS.recency,
            _build_features().alias("features"),
        ).alias("first"),
    )
    first_last_df = versions_df.groupBy("order_id").agg(
        F.max("last").alias("last"), F.min("first").alias("first")
    )
    return first_last_df.select(
        "order_id", "last.ordered_at", "last.is_cancelled", "first.features.*"
    )


def _fit_risk_model(train_df: DataFrame, scratch_dir: str) -> Column:
    """Fit the model and return its predicted probability as a column expression, so executors need no model object."""
    group_cols = ["channel", *_NUMERIC_FEATURES, "is_cancelled"]
    # Feature cardinality bounds the row count. A single sorted partition makes the fit's summation order deterministic.
    weighted_df = materialize(
        train_df.groupBy(*group_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*group_cols),
        scratch_dir,
    )
    label = F.col("is_cancelled").cast("int")
    order_count, cancelled_count = (
        total or 0
        for total in weighted_df.agg(
            F.sum("count"), F.sum(label * F.col("count"))
        ).first()
    )
    if cancelled_count in (0, order_count):
        return F.lit((cancelled_count + 1) / (order_count + 2))

    buckets = F.sequence(F.lit(0), F.lit(_CHANNEL_HASH_BUCKETS - 1))
    one_hot = F.transform(
        buckets, lambda bucket: (bucket == F.col("channel")).cast("double")
    )
    features = array_to_vector(F.concat(one_hot, F.array(*_NUMERIC_FEATURES)))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / order_count,
        standardization=False,
        tol=1e-5,
    )
    model = estimator.fit(
        weighted_df.select(features.alias("features"), label.alias("label"), "count")
    )

    weights = model.coefficients.toArray().tolist()
    channel_term = F.lit(weights[:_CHANNEL_HASH_BUCKETS])[F.col("channel")]
    numeric_term = sum(
        F.col(name) * weight
        for name, weight in zip(_NUMERIC_FEATURES, weights[_CHANNEL_HASH_BUCKETS:])
    )
    return 1 / (1 + F.exp(-(channel_term + numeric_term + model.intercept)))
