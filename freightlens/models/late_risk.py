"""Predict the probability of late delivery from the features available at purchase time.

The model is a logistic regression on the promised lead time, item attributes, and target encodings
of the order's sellers, shipping lanes, destination and season. To avoid leakage, it only uses the
outcomes of training orders, which were purchased and delivered before the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    month,
    when,
    zeroifnull,
)

from freightlens.functions.orders import (
    DELIVERY_COL,
    ESTIMATED_DELIVERY_COL,
    truncate_to_day,
    has_purchase_timestamp,
)
from freightlens.operators.frames import with_summary
from freightlens.operators.grain import to_order_grain
from freightlens.runtime import materialize

TRAINING_CUTOFF = date(2018, 4, 1)

#: Grouping columns for each target encoding of historical delivery delay.
TARGET_ENCODING_KEYS = {
    "seller": ["seller_id"],
    "lane": ["seller_state", "customer_state"],
    "destination": ["customer_state"],
    "season": ["month"],
}
#: Weight of the smoothing prior, in shipments. Shrinks small groups toward the global mean.
PRIOR_SHIPMENTS = 10
#: Delays are clipped to this many days early or late to limit the effect of outliers.
MAX_OVERRUN_DAYS = 30
REGULARIZATION = 1e-3


def late_delivery_risk(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return ``late_risk`` and, if known, ``was_late`` for orders placed on or after ``cutoff``."""
    shipments = _order_outcomes(orders, cutoff).join(customers, "customer_id", "left")
    shipments = shipments.join(
        _shipment_item_features(items, sellers, products), "order_id", "left"
    )
    examples = materialize(_order_features(shipments))
    training_set = examples.filter(col("label").isNotNull())
    scoring_set = examples.filter("is_scored")

    n_total, n_late = training_set.agg(count("*"), count_if(col("label") == 1)).first()
    if n_late in (0, n_total):
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        return scoring_set.select(
            "order_id", lit((n_late + 1) / (n_total + 2)).alias("late_risk"), "was_late"
        )
    glm = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-4, predictionCol="late_risk"
    )
    return (
        glm.fit(training_set)
        .transform(scoring_set)
        .select("order_id", "late_risk", "was_late")
    )


def _order_outcomes(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return training and scoring orders. Only training orders have ``label`` and ``overrun``."""
    is_scored = col("order_date") >= cutoff
    was_late = when(col("is_delivered"), col("days_late") > 0)
    is_training = (
        was_late.isNotNull() & ~is_scored & (truncate_to_day(DELIVERY_COL) < cutoff)
    )
    overrun = greatest(
        least("days_late", lit(MAX_OVERRUN_DAYS)), lit(-MAX_OVERRUN_DAYS)
    )
    columns = (
        "customer_id",
        "order_date",
        "is_delivered",
        "days_late",
        DELIVERY_COL,
        ESTIMATED_DELIVERY_COL,
    )
    return (
        to_order_grain(orders.filter(has_purchase_timestamp()), *columns)
        .filter(is_scored | is_training)
        .select(
            "order_id",
            "customer_id",
            month("order_date").alias("month"),
            datediff(ESTIMATED_DELIVERY_COL, "order_date").alias("promised_days"),
            is_scored.alias("is_scored"),
            was_late.alias("was_late"),
            when(is_training, was_late.cast("int")).alias("label"),
            when(is_training, overrun).alias("overrun"),
        )
    )


def _shipment_item_features(
    items: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the maximum item weight and freight per order and seller, unaffected by duplicates."""
    return (
        items.join(products, "product_id", "left")
        .groupBy("order_id", "seller_id")
        .agg(
            F.max("product_weight_g").alias("weight"),
            F.max("freight_value").alias("freight"),
        )
        .join(sellers, "seller_id", "left")
    )


def _with_target_encodings(shipments: DataFrame) -> DataFrame:
    """Add target encodings: each group's smoothed delay relative to the global mean, in weeks.

    Training shipments use leave-one-out encoding to avoid target leakage.
    """
    own_overrun = zeroifnull("overrun")
    own_count = col("overrun").isNotNull().cast("int")
    other_count = col("past_shipments") - own_count
    excess_days = col("past_overrun") - own_overrun - other_count * col("usual_overrun")
    encoding = zeroifnull(excess_days / (other_count + PRIOR_SHIPMENTS) / 7)

    # Aggregate all groups in one pass. Materializing also lets Spark split a skewed seller join.
    group_stats = materialize(
        shipments.filter(col("overrun").isNotNull())
        .unpivot("overrun", list(TARGET_ENCODING_KEYS), "record", "group")
        .groupBy("record", "group")
        .agg(F.sum("overrun").alias("past_overrun"), count("*").alias("past_shipments"))
    )
    for name in TARGET_ENCODING_KEYS:
        key_stats = group_stats.filter(col("record") == name).withColumnRenamed(
            "group", name
        )
        shipments = shipments.join(key_stats, name, "left").select(
            *shipments.columns, encoding.alias(f"{name}_record")
        )
    return shipments


def _order_features(shipments: DataFrame) -> DataFrame:
    """Build one ``features`` vector per order, taking the maximum of each shipment feature."""
    group_cols = ["order_id", "is_scored", "was_late", "label"]
    key_cols = [
        concat_ws(">", *keys).alias(name) for name, keys in TARGET_ENCODING_KEYS.items()
    ]
    crosses_states = ~col("seller_state").eqNullSafe(col("customer_state"))
    input_cols = [
        "promised_days",
        "weight",
        "freight",
        crosses_states.alias("crosses_states"),
    ]
    shipments = materialize(
        shipments.select(*group_cols, "overrun", *key_cols, *input_cols)
    )
    training_means = shipments.filter(~col("is_scored")).agg(
        avg("overrun").alias("usual_overrun"),
        avg("promised_days").alias("usual_promise"),
    )

    def log_transform(value: Column) -> Column:
        return log1p(greatest(value, lit(0)))

    features = [
        *(F.max(f"{name}_record") for name in TARGET_ENCODING_KEYS),
        log_transform(F.max(coalesce("promised_days", "usual_promise"))),
        log_transform(count("*")),
        log_transform(F.max("weight") / 1_000),
        log_transform(F.max("freight")),
        F.max("crosses_states"),
        F.max("freight").isNull(),
    ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    encoded_shipments = _with_target_encodings(with_summary(shipments, training_means))
    return encoded_shipments.groupBy(*group_cols).agg(vector.alias("features"))
