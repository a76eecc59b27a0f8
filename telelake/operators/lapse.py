"""Which subscribers are likely to stop viewing in the coming week.

A logistic regression learns from the week before the one in question: features up to that week, and whether the contract
viewed during it. It then scores every contract by all it did before the week in question, of which nothing is read but
whether the contract viewed at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.session import stored

WEEK = dt.timedelta(days=7)
FEATURES = ["recency", "sessions_a_day", "active_share", "recent_sessions", "recent_days"]


def viewing_features(days: DataFrame, start: dt.date, until: dt.date) -> DataFrame:
    """Per contract with viewing before ``until``, how lately, how often and on how many days it viewed since ``start``.

    ``days`` has one row per contract and day with its sessions. Shares are of the days from ``start`` on, so that periods of
    different lengths compare.
    """
    length = F.lit(max((until - start).days, 1))
    recent = F.col("day") >= F.lit(until - WEEK)
    return days.filter(F.col("day") < F.lit(until)).groupBy("contract_id").agg(
        F.log1p(F.datediff(F.lit(until), F.max("day"))).alias("recency"),
        F.log(F.sum("sessions") / length).alias("sessions_a_day"),
        (F.count("*") / length).alias("active_share"),
        F.log1p(F.coalesce(F.sum(F.when(recent, F.col("sessions"))), F.lit(0))).alias("recent_sessions"),
        F.count_if(recent).cast("double").alias("recent_days"),
    )


def with_outcome(features: DataFrame, days: DataFrame, start: dt.date) -> DataFrame:
    """``features`` with ``lapsed``: whether the contract has no viewing in the week from ``start`` on."""
    viewed = days.filter((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + WEEK))).select("contract_id").distinct()
    return features.join(viewed.withColumn("_viewed", F.lit(True)), "contract_id", "left").withColumn("lapsed", F.col("_viewed").isNull()).drop("_viewed")


def lapse_model(clean: DataFrame) -> DataFrame:
    """``lapse_score`` (0 to 1, higher for likelier) of each contract that viewed before the last seven days of ``clean``.

    ``lapsed`` says whether it has no row in those days. If the week before teaches nothing, as all or none of its contracts
    lapsed, the score is the share of days without viewing.
    """
    day = F.to_date("batch_date", "yyyyMMdd").alias("day")
    days = stored(clean.filter("contract_id is not null").groupBy("contract_id", day).agg(F.count("*").alias("sessions")), "viewing-days")
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return days.select("contract_id", F.lit(False).alias("lapsed"), F.lit(0.0).alias("lapse_score"))
    outcome = last - WEEK + dt.timedelta(days=1)
    known = stored(with_outcome(viewing_features(days, first, outcome - WEEK), days, outcome - WEEK), "lapse-training")
    scored = with_outcome(viewing_features(days, first, outcome), days, outcome)
    if known.select("lapsed").distinct().count() < 2:
        return scored.select("contract_id", "lapsed", F.greatest(1 - F.col("active_share"), F.lit(0.0)).alias("lapse_score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="plain"),
        StandardScaler(inputCol="plain", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(known.withColumn("label", F.col("lapsed").cast("double")))
    return model.transform(scored).select("contract_id", "lapsed", vector_to_array("probability")[1].alias("lapse_score"))
