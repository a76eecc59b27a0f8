"""Account-sharing score learned from device, app and viewing-time patterns.

Per well-formed contract, features summarise the whole history: days active, sessions per day,
mean and total distinct devices, device turnover (total devices over mean daily devices), apps
used, mean duration and the share of sessions at the 86,400-second cap. A logistic regression
(Spark ML, trained distributed) learns to foresee the daily device rule: its features come from
the earlier days and its label says whether the rule flags the contract on a later day. Every
contract is then scored by all its days, so contracts that look like sharers without having
crossed the fixed threshold still rank high. Training uses a deterministic hash split of
contracts; the rest are held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.session import stored

#: The columns of the history that the score is learned from.
HISTORY_COLUMNS = ["contract_id", "batch_date", "device_mac", "app_name", "total_duration_seconds", "device_flag"]
FEATURES = [
    "days_active",
    "sessions_per_day",
    "avg_daily_devices",
    "period_devices",
    "device_turnover",
    "apps_used",
    "avg_duration_seconds",
    "capped_share",
]


def contract_features(history: DataFrame) -> DataFrame:
    """One row per well-formed contract with sharing features and the rule label (any suspect day)."""
    rows = history.filter(R.is_valid_contract(F.col("contract_id")))
    daily = rows.groupBy("contract_id", "batch_date").agg(
        F.count_distinct("device_mac").alias("day_devices"),
        F.count(F.lit(1)).alias("day_sessions"),
        F.max((F.col("device_flag") == R.FLAG_SUSPECT).cast("int")).alias("day_suspect"),
    )
    per_day = daily.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("days_active"),
        F.avg("day_sessions").alias("sessions_per_day"),
        F.avg("day_devices").alias("avg_daily_devices"),
        F.max("day_suspect").alias("rule_flag"),
    )
    overall = rows.groupBy("contract_id").agg(
        F.count_distinct("device_mac").alias("period_devices"),
        F.count_distinct("app_name").alias("apps_used"),
        F.avg("total_duration_seconds").alias("avg_duration_seconds"),
        F.avg((F.col("total_duration_seconds") == R.MAX_DURATION_SECONDS).cast("double")).alias("capped_share"),
    )
    joined = per_day.join(overall, "contract_id")
    turnover = F.col("period_devices") / F.greatest(F.col("avg_daily_devices"), F.lit(1.0))
    return joined.select(
        "contract_id",
        F.col("days_active").cast("double").alias("days_active"),
        "sessions_per_day",
        "avg_daily_devices",
        F.col("period_devices").cast("double").alias("period_devices"),
        turnover.alias("device_turnover"),
        F.col("apps_used").cast("double").alias("apps_used"),
        F.coalesce("avg_duration_seconds", F.lit(0.0)).alias("avg_duration_seconds"),
        F.coalesce("capped_share", F.lit(0.0)).alias("capped_share"),
        F.col("rule_flag").cast("double").alias("label"),
    )


def training_rows(history: DataFrame) -> DataFrame:
    """Features of the earlier days of ``history``, with whether the rule flags the contract in the last quarter of the days.

    ``flagged_before`` says whether it already did in the earlier days. A single day serves as both.
    """
    days = sorted(row["batch_date"] for row in history.select("batch_date").distinct().collect())
    start = days[min(len(days) - 1, 3 * len(days) // 4)] if days else ""
    earlier = history.filter(F.col("batch_date") < start) if len(days) > 1 else history
    suspect = (F.col("device_flag") == R.FLAG_SUSPECT).cast("int")
    later = history.filter(F.col("batch_date") >= start).groupBy("contract_id").agg(F.max(suspect).alias("_suspect"))
    rows = contract_features(earlier).withColumnRenamed("label", "_before").join(later, "contract_id")
    return rows.withColumns({"label": F.coalesce("_suspect", F.lit(0)).cast("double"), "flagged_before": F.col("_before") == 1}).drop("_suspect", "_before")


def is_holdout(contract: F.Column, folds: int = 5) -> F.Column:
    """Deterministic fold assignment: one contract in ``folds`` is held out from training."""
    return F.pmod(F.xxhash64(contract), F.lit(folds)) == 0


def fit_sharing_model(features: DataFrame):
    """Fit scaler plus logistic regression on the training fold."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = features.filter(~is_holdout(F.col("contract_id")))
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def sharing_anomaly_model(history: DataFrame) -> DataFrame:
    """Sharing score in [0, 1] for every well-formed contract, with its features and the rule label."""
    model = fit_sharing_model(stored(training_rows(history), "sharing-training"))
    features = contract_features(history)
    scored = model.transform(features)
    return scored.select(
        "contract_id",
        *FEATURES,
        F.col("label").cast("boolean").alias("rule_flag"),
        vector_to_array("probability")[1].alias("sharing_score"),
        is_holdout(F.col("contract_id")).alias("held_out"),
    )
