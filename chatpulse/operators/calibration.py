"""Reading a score as a probability: isotonic regression of verdicts on scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_falling(labelled: DataFrame, score_col: str, label_col: str) -> IsotonicRegressionModel | None:
    """The function that never rises with the score and is closest to the labels (0 or 1) in least
    squares; None without any row.

    Rows of equal score go in as one, with their mean label and their number as weight."""
    points = labelled.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.avg(label_col).alias("label"), F.count("*").cast("double").alias("weight")).persist()
    try:
        if points.isEmpty():
            return None
        return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", isotonic=False).fit(points)
    finally:
        points.unpersist()


def with_probability(rows: DataFrame, model: IsotonicRegressionModel | None, score_col: str, out_col: str) -> DataFrame:
    """Add the function's value at each score, linear between the scores it was fitted on and constant
    beyond them; null without a function."""
    if model is None:
        return rows.withColumn(out_col, F.lit(None).cast("double"))
    return model.setFeaturesCol(score_col).setPredictionCol(out_col).transform(rows)
