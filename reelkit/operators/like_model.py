"""The chance that a view leads to a like, from how active its user and how busy its post have been so far.

A like after a view is rare and grows with both rates about as their product does, so a logistic regression on
their logarithms fits. Rates are events a day since the log began: plain counts would grow with time alone.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATES = ("user_events", "post_events", "category_views")
SMALLEST = 1e-9


def with_rates(views: DataFrame, log_start: Column) -> DataFrame:
    """Views with the logarithm of each count a day since ``log_start``; nothing later than a view goes into its own."""
    days = F.greatest((F.unix_micros("occurred_at") - F.unix_micros(log_start)) / 86_400_000_000, F.lit(0.0)) + 1
    return views.withColumns({f"{name}_rate": F.log((F.col(name) + 1) / days) for name in RATES})


def fit_like_model(views: DataFrame) -> PipelineModel:
    """Fit on views with rates and ``liked``, of which some are liked and some are not."""
    assembler = VectorAssembler(inputCols=[f"{name}_rate" for name in RATES], outputCol="features")
    learner = LogisticRegression(labelCol="label", maxIter=50)
    labelled = assembler.transform(views.withColumn("label", F.col("liked").cast("double")))
    return PipelineModel([assembler, learner.fit(labelled)])


def like_chances(model: PipelineModel, views: DataFrame) -> DataFrame:
    """Views with rates, and their ``chance`` of a like."""
    scored = model.transform(views).withColumn("chance", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def log_loss(chance: Column, liked: Column) -> Column:
    """Mean log loss, with chances kept off 0 and 1."""
    sure = F.least(F.greatest(chance, F.lit(SMALLEST)), F.lit(1 - SMALLEST))
    return F.avg(-F.log(F.when(liked, sure).otherwise(1 - sure)))
