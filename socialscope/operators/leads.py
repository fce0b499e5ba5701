"""What a sent campaign teaches: its effect against users who were sent nothing, and who is worth writing to."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialscope.session import checkpoint_dir


def campaign_outcomes(audience: DataFrame, sends: DataFrame, list_name: str, entries: DataFrame) -> DataFrame:
    """The audience with ``sent`` (on the list), ``on_lists`` (on any) and ``has_entered``.

    ``entries`` are the target group's changes after the campaign's start. Repeated sends and entries count once.
    """
    users = sends.groupBy("user_id").agg(F.bool_or(F.col("list_name") == list_name).alias("sent"))
    entered = entries.filter("action_type = 'enter'").select("user_id").distinct().withColumn("has_entered", F.lit(True))
    joined = audience.join(users, "user_id", "left").join(entered, "user_id", "left")
    return joined.withColumn("on_lists", F.col("sent").isNotNull()).fillna(False, ["sent", "has_entered"])


def campaign_uplift(outcomes: DataFrame) -> DataFrame:
    """Per source group, the share of sent users who entered, that of users without any message, and the difference."""
    count = lambda condition, name: F.count_if(condition).alias(name)
    sent, control, entered = F.col("sent"), ~F.col("on_lists"), F.col("has_entered")
    counts = outcomes.groupBy("best_group_id").agg(
        count(sent, "sent_users"),
        count(sent & entered, "sent_entered"),
        count(control, "control_users"),
        count(control & entered, "control_entered"),
    )
    rate = lambda part: F.try_divide(f"{part}_entered", f"{part}_users")
    rated = counts.filter("sent_users + control_users > 0").withColumns({"sent_rate": rate("sent"), "control_rate": rate("control")})
    return rated.withColumn("uplift", F.col("sent_rate") - F.col("control_rate"))


def score_leads(outcomes: DataFrame) -> DataFrame:
    """Each audience user's chance to enter after a message, by a logistic regression on ``best_k`` and ``sum_k``.

    It is learned from the sent users without a penalty, so the mean score over them is the share that entered.
    Without sent users there is nothing to learn from, and scores are null.
    """
    checkpoint_dir(outcomes.sparkSession)
    rows = outcomes.select("user_id", "sent", F.when(F.col("sent"), F.col("has_entered")).alias("entered"), "best_k", "sum_k")
    rows = rows.checkpoint()  # learning and scoring both read them
    known = rows.filter("sent").withColumn("label", F.col("entered").cast("double"))
    if known.isEmpty():
        return rows.select("user_id", "sent", "entered", F.lit(None).cast("double").alias("score"))
    features = VectorAssembler(inputCols=["best_k", "sum_k"], outputCol="features")
    # Equal users count as one with a weight, so the training data stays small.
    grouped = known.groupBy("best_k", "sum_k", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    model = LogisticRegression(maxIter=200, tol=1e-9, weightCol="weight").fit(features.transform(grouped))
    scored = model.transform(features.transform(rows))
    return scored.select("user_id", "sent", "entered", vector_to_array("probability")[1].alias("score"))
