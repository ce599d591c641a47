"""Which upcoming bookings will be cancelled.

The model learns from the past only: from bookings as they stood on earlier
days, whose stay has begun since, so that it is known how they ended. It then
judges the bookings that are still to come by the same facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import CANCELLED, CONFIRMED, PENDING, status_code, utc_date
from staylens.operators.status import valid_changes

DEFAULT_CUTOFF = dt.date(2024, 11, 11)
FEATURES = ["paid", "confirmed", "pending", "changes", "lead", "ahead"]


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def upcoming_bookings(bookings: DataFrame, booking_changes: DataFrame, payments: DataFrame, days: list[dt.date]) -> DataFrame:
    """What was known on each of ``days`` of the bookings then to come and not cancelled.

    One row per booking and day: ``booking_id``, ``check_in``, ``seen_on``, the
    features (paid by then; confirmed or pending by its latest change;
    changes so far; the logarithms of the days from booking to arrival and of
    those left), ``known_end``, its status by the changes made before the
    first of ``days``, and ``current``, by all changes. Changes and payments
    are reduced to a row per booking before they are joined.
    """
    latest = F.struct("changed_at", "change_id", "status")
    before = [F.col("changed_at") < _midnight(day) for day in days]
    changed = (
        valid_changes(booking_changes)
        .dropDuplicates(["change_id"])
        .groupBy("booking_id")
        .agg(
            F.max(latest)["status"].alias("_last"),
            F.array(*[F.struct(F.max(F.when(b, latest))["status"].alias("status"), F.count_if(b).alias("changes")) for b in before]).alias("_then"),
        )
    )
    paid = payments.where(F.col("booking_id").isNotNull()).groupBy("booking_id").agg(F.min("payment_date").alias("_paid_on"))
    own = status_code("status")
    seen = (
        bookings.where((F.col("created_at") < _midnight(max(days))) & (F.col("check_in") >= F.lit(min(days))))
        .select("booking_id", "check_in", "created_at", own.alias("_own"))
        .join(changed, "booking_id", "left")
        .join(paid, "booking_id", "left")
        .select("*", F.posexplode(F.array(*map(F.lit, days))).alias("_day", "seen_on"))
        .withColumn("_status", F.col("_then")[F.col("_day")]["status"])
        .where((utc_date("created_at") < F.col("seen_on")) & (F.col("check_in") >= F.col("seen_on")) & ~F.col("_status").eqNullSafe(CANCELLED))
    )

    def number(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    return seen.select(
        "booking_id",
        "check_in",
        "seen_on",
        number(F.col("_paid_on") < F.col("seen_on")).alias("paid"),
        number(F.col("_status") == CONFIRMED).alias("confirmed"),
        number(F.col("_status") == PENDING).alias("pending"),
        number(F.col("_then")[F.col("_day")]["changes"]).alias("changes"),
        F.log1p(F.greatest(F.datediff("check_in", utc_date("created_at")), F.lit(0))).alias("lead"),
        F.log1p(F.datediff("check_in", "seen_on")).alias("ahead"),
        F.coalesce(F.col("_then")[0]["status"], "_own").alias("known_end"),
        F.coalesce("_last", "_own").alias("current"),
    )


def cancellation_forecast(
    bookings: DataFrame,
    booking_changes: DataFrame,
    payments: DataFrame,
    cutoff: dt.date = DEFAULT_CUTOFF,
    every_days: int = 60,
    looks_back: int = 6,
) -> DataFrame:
    """``booking_id`` and ``cancel_probability`` of every booking made before ``cutoff`` for a stay from that day on.

    Bookings cancelled before ``cutoff`` are left out. A logistic regression
    learns from the bookings that were to come on ``looks_back`` earlier days,
    ``every_days`` apart, and whose stay began before ``cutoff``. One booking
    in five (``booking_id`` divisible by 5) is never learned from;
    ``holdout_auc``, the same on every row, is the chance that of two such
    upcoming bookings the one that was cancelled since has the higher
    probability, ties counting half. It is NULL if all or none were
    cancelled. Without any past booking to learn from every probability is 0.5.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    days = [cutoff - dt.timedelta(days=every_days * i) for i in range(looks_back + 1)]
    seen = upcoming_bookings(bookings, booking_changes, payments, days).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = F.col("booking_id") % 5 == 0
    cancelled = F.coalesce(F.col("current") == CANCELLED, F.lit(False)).cast("double")
    try:
        past = seen.where((F.col("check_in") < F.lit(cutoff)) & ~held_out).withColumn(
            "label", F.coalesce(F.col("known_end") == CANCELLED, F.lit(False)).cast("double")
        )
        coming = seen.where(F.col("seen_on") == F.lit(cutoff))
        if past.isEmpty():
            scored = coming.withColumn("cancel_probability", F.lit(0.5))
        else:
            stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)]
            scored = Pipeline(stages=stages).fit(past).transform(coming).withColumn("cancel_probability", vector_to_array("probability")[1])
        tested = scored.where(held_out).select("cancel_probability", cancelled.alias("label"))
        auc = None
        if tested.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", numBins=0).evaluate(tested)
    finally:
        seen.unpersist()
    return scored.select("booking_id", "cancel_probability", F.lit(auc).cast("double").alias("holdout_auc"))
