"""The churn risk of each customer.

The model is an MLlib logistic regression, trained on the whole history with
features that DataFrame aggregations build.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, is_status, utc_date

DEFAULT_AS_OF = dt.date(2025, 2, 11)

CHURN_FEATURES = [
    "recency_days",
    "frequency",
    "cancelled",
    "cancel_share",
    "monetary",
    "tenure_days",
    "avg_lead_days",
    "avg_nights",
]


def _start_of(day: dt.date) -> Column:
    """Midnight UTC as a literal, so that comparisons with stored timestamps reach the scan."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def customer_features(
    customers: DataFrame, bookings: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """Behaviour of each customer from bookings created before ``as_of``.

    Only what was known by then counts, so that a model trained on these
    features learns nothing of the future: payments dated before ``as_of``,
    and cancellations of stays that would have begun before it, since the
    extract tells a booking's final status but not when it was set.

    recency_days since the last booking was made, frequency (bookings),
    cancelled bookings and their share, monetary (payments on those
    bookings), tenure_days since the account was created, and the mean lead
    time and stay length. Customers without a booking before ``as_of`` are
    left out.
    """
    cutoff = F.lit(as_of)
    history = bookings.where((F.col("created_at") < _start_of(as_of)) & F.col("customer_id").isNotNull())
    paid = (
        payments.where((F.col("payment_date") < cutoff) & F.col("booking_id").isNotNull())
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("paid"))
    )
    per_customer = (
        history.join(paid, "booking_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max(utc_date("created_at")).alias("last_booked"),
            F.count(F.lit(1)).alias("frequency"),
            F.count_if(is_status("status", CANCELLED) & (F.col("check_in") < cutoff)).alias("cancelled"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast("double").alias("monetary"),
            F.avg(F.datediff("check_in", utc_date("created_at"))).alias("avg_lead_days"),
            F.avg(F.when(F.col("check_out") > F.col("check_in"), F.datediff("check_out", "check_in"))).alias(
                "avg_nights"
            ),
        )
    )
    accounts = customers.select("customer_id", utc_date("created_at").alias("joined"))
    return per_customer.join(accounts, "customer_id").select(
        "customer_id",
        F.datediff(cutoff, "last_booked").cast("double").alias("recency_days"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("cancelled").cast("double").alias("cancelled"),
        (F.col("cancelled") / F.col("frequency")).alias("cancel_share"),
        "monetary",
        F.greatest(F.datediff(cutoff, "joined"), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.col("avg_lead_days"), F.lit(0.0)).alias("avg_lead_days"),
        F.coalesce(F.col("avg_nights"), F.lit(0.0)).alias("avg_nights"),
    )


def churn_labels(bookings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """customer_id and ``booked`` = made a booking in [start, end)."""
    created = F.col("created_at")
    return (
        bookings.where((created >= _start_of(start)) & (created < _start_of(end)) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("booked", F.lit(1.0))
    )


def churn_model(
    customers: DataFrame,
    bookings: DataFrame,
    payments: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    horizon_days: int = 180,
    holdout_percent: int = 20,
) -> DataFrame:
    """Probability that each customer makes no booking in the next ``horizon_days``.

    Training: features as of ``as_of - horizon_days``, label 1 when the
    customer then made no booking before ``as_of``. Customers are split into
    training and held-out sets by a hash of their id (stable across runs);
    the held-out area under the ROC curve is reported on every row as
    ``holdout_auc`` so that users can judge the scores. Scoring: features as
    of ``as_of``, for every customer who booked before it.

    Columns: customer_id, the features, churn_probability, churn_risk
    (High above 0.6, Medium above 0.3, else Low), holdout_auc.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cutoff = as_of - dt.timedelta(days=horizon_days)
    train_features = customer_features(customers, bookings, payments, cutoff)
    labelled = (
        train_features.join(churn_labels(bookings, cutoff, as_of), "customer_id", "left")
        .withColumn("label", F.when(F.col("booked").isNull(), 1.0).otherwise(0.0))
        .drop("booked")
        .withColumn("_holdout", F.abs(F.xxhash64("customer_id")) % 100 < holdout_percent)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    # The iterations of the regression and the held-out evaluation all read the labelled features; build them once. A lost
    # block is recomputed from the same deterministic aggregation.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(labelled.where(~F.col("_holdout")))
        held_out = model.transform(labelled.where(F.col("_holdout")))
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(held_out)
    finally:
        labelled.unpersist()

    current = customer_features(customers, bookings, payments, as_of)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(current).select(
        "customer_id",
        *CHURN_FEATURES,
        probability.alias("churn_probability"),
        F.when(probability > 0.6, "High").when(probability > 0.3, "Medium").otherwise("Low").alias("churn_risk"),
        F.lit(float(auc)).alias("holdout_auc"),
    )
