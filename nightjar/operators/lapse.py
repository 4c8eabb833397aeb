"""The risk that a user stops playing, learned from an earlier snapshot."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.buckets import as_date

RIDGE = 0.01


def with_lapse(features: DataFrame, plays: DataFrame, days: int = 28) -> DataFrame:
    """``features`` plus ``lapsed``: 1.0 if a user has no play in the ``days`` days from the snapshot date on."""
    dates = F.broadcast(features.select("snapshot_date").distinct())  # few, whatever the number of users
    played = plays.join(dates, F.datediff("dt", "snapshot_date").between(0, days - 1)).select("user_id", "snapshot_date").distinct()
    # The narrow side is hashed, so that the wide features need no sort.
    marked = features.join(played.withColumn("_played", F.lit(1)).hint("shuffle_hash"), ["user_id", "snapshot_date"], "left")
    return marked.withColumn("lapsed", F.col("_played").isNull().cast("double")).drop("_played")


def lapse_risk_scores(learn_from: DataFrame, plays: DataFrame, score: DataFrame) -> DataFrame:
    """``lapse_risk``, from 0 to 1, of each row of the snapshot features ``score``.

    A logistic regression fitted by Spark on the rows of ``learn_from``, labelled
    by the plays of the 28 days after their date. Amounts enter by their
    logarithm; NULL, NaN and infinite values count as 0. Where all labels are equal, so
    are all scores.
    """
    names = [c for c in score.columns if c not in ("user_id", "snapshot_date")]

    def amounts(df: DataFrame, *others: str) -> DataFrame:
        def amount(name: str):
            value = F.col(name).cast("double")
            return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), F.signum(value) * F.log1p(F.abs(value))).otherwise(0.0).alias(name)

        return df.select("user_id", "snapshot_date", *others, *map(amount, names))

    labelled = amounts(with_lapse(learn_from, plays), "lapsed")
    if labelled.isEmpty():
        return score.select("user_id", "snapshot_date", F.lit(0.5).alias("lapse_risk"))
    regression = LogisticRegression(featuresCol="x", labelCol="lapsed", regParam=RIDGE, maxIter=200)
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="x"), regression]).fit(labelled)
    scored = model.transform(amounts(score))
    two = F.size(vector_to_array("probability")) > 1
    risk = F.when(two, F.get(vector_to_array("probability"), F.lit(1))).otherwise(0.0)  # one class only: nobody lapsed
    return scored.select("user_id", "snapshot_date", risk.alias("lapse_risk"))
