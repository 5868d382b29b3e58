"""Predicting the maintenance level a service request needs.

A multinomial logistic regression over the words of the description and the
priority, trained with Spark ML on requests with a valid level.  Training
(L-BFGS over tree aggregates) and scoring are distributed; the model is a
small matrix of per-level word weights.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, functions as F

from flightops.schema import LEVEL_RANGE

FEATURE_BUCKETS = 1 << 12
REGULARISATION = 0.01
ITERATIONS = 40


def _features_text() -> Column:
    """Description without case and trailing spaces, plus a priority word."""
    return F.concat_ws(" ", F.lower(F.rtrim(F.col("description"))),
                       F.concat(F.lit("priority_"), F.col("priority").cast("string")))


def is_holdout(request_number: str = "request_number") -> Column:
    """Requests kept out of training to measure accuracy: every fifth number."""
    return F.col(request_number) % 5 == 0


def predict_request_level(service_requests: DataFrame) -> DataFrame:
    """Predicted maintenance level (1-5) of every request.

    Trains on requests with a level in range that are not held out.  The
    optimiser starts from zero weights with no random draw, so the same input
    and settings give the same predictions.
    """
    lo, hi = LEVEL_RANGE
    prepared = service_requests.select("request_number", "maintenance_level",
                                       _features_text().alias("text"))
    train = (prepared.where(F.col("maintenance_level").between(lo, hi) & ~is_holdout())
             .withColumn("label", F.col("maintenance_level").cast("double")))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}_]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURE_BUCKETS),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=REGULARISATION, maxIter=ITERATIONS),
    ])
    model = pipeline.fit(train)
    scored = model.transform(prepared)
    return scored.select("request_number",
                         F.least(F.greatest(F.col("prediction"), F.lit(float(lo))),
                                 F.lit(float(hi))).cast("smallint").alias("predicted_level"))
