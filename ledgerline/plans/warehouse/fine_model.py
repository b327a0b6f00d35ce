"""Which fines are likely to be paid: a logistic model trained on past fines.

A fine is a distinct ``(customer_no, fixed_dttm)`` labelled by the payment state of its
latest delivery. Fines fixed before ``split_at`` train the model; later fines are scored.
Features come from the fine itself (cost, reason, time of day), the customer's payment
record over training fines only, and the customer's rentals. A training fine's own label is
left out of its customer's payment rate, and nothing of a scored fine beyond its own
columns is used, so the score never sees the answer. Training and scoring run on Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import ntz_hour, ntz_literal
from ledgerline.plans.warehouse.feeds import latest_fines, latest_rentals
from ledgerline.sources.tables import TableFolder

DEFAULT_SPLIT = dt.datetime(2026, 1, 1)
NUMERIC = ["log_cost", "pay_rate", "log_history", "log_rentals", "log_rental_spend", "fixed_hour"]


def labelled_fines(fine_feed: DataFrame) -> DataFrame:
    f = latest_fines(fine_feed)
    return f.select("customer_no", "fixed_dttm", "fine_reason", "cost", F.col("is_paid").cast("double").alias("label"))


def fine_features(fines: DataFrame, rent_feed: DataFrame, split_at: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Feature rows of all fines with a ``train`` flag; ``label`` is only read for training fines."""
    moment = ntz_literal(split_at)
    fines = fines.withColumn("train", F.col("fixed_dttm") < moment)
    record = (
        fines.where("train")
        .groupBy("customer_no")
        .agg(F.sum("label").alias("_paid"), F.count(F.lit(1)).alias("_n"))
    )
    rentals = latest_rentals(rent_feed).groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("_rentals"), F.sum(F.coalesce("rent_cost", F.lit(0))).cast("double").alias("_spend")
    )
    rows = fines.join(record, "customer_no", "left").join(rentals, "customer_no", "left")
    own = F.when(F.col("train"), F.col("label")).otherwise(F.lit(0.0))
    own_n = F.when(F.col("train"), F.lit(1)).otherwise(F.lit(0))
    paid = F.coalesce("_paid", F.lit(0.0)) - own
    seen = F.coalesce("_n", F.lit(0)) - own_n
    return rows.select(
        "customer_no",
        "fixed_dttm",
        "train",
        "label",
        F.coalesce("fine_reason", F.lit("")).alias("reason"),
        F.log1p(F.col("cost").cast("double")).alias("log_cost"),
        ((paid + 1.0) / (seen + 2.0)).alias("pay_rate"),
        F.log1p(seen.cast("double")).alias("log_history"),
        F.log1p(F.coalesce("_rentals", F.lit(0)).cast("double")).alias("log_rentals"),
        F.log1p(F.coalesce("_spend", F.lit(0.0))).alias("log_rental_spend"),
        ntz_hour(F.col("fixed_dttm")).cast("double").alias("fixed_hour"),
    )


def payment_pipeline() -> Pipeline:
    reason = StringIndexer(inputCol="reason", outputCol="reason_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["reason_idx"], outputCols=["reason_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC, "reason_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[reason, onehot, assemble, model])


def fine_payment_scores(fine_feed: DataFrame, rent_feed: DataFrame, split_at: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """``(customer_no, fixed_dttm, p_paid)`` for every fine fixed on or after ``split_at``."""
    feats = fine_features(labelled_fines(fine_feed), rent_feed, split_at)
    model = payment_pipeline().fit(feats.where("train"))
    scored = model.transform(feats.where(~F.col("train")))
    return scored.select("customer_no", "fixed_dttm", vector_to_array("probability")[1].alias("p_paid"))


def run_fine_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return fine_payment_scores(t.fine_feed, t.rent_feed)
