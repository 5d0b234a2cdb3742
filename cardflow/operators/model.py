"""Fraud classifier trained with Spark MLlib on labelled history.

Features come only from the transaction's own fields (never the label):
amount, chip use, merchant category, state, error flag, hour and weekday.
Training, scoring and evaluation are distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import calendar_date, minutes_of_day
from cardflow.functions.money import parse_amount

CATEGORICAL = ["use_chip", "mcc", "merchant_state", "errors"]


#: Text features are hashed to this many categories, whatever the number of their values.
CATEGORIES = 500
#: Most training rows in one task, about; they take some 300 bytes each.
TASK_ROWS = 250_000


def labelled(df: DataFrame) -> DataFrame:
    """Rows labelled exactly 'Yes' or 'No' with a valid date, with ``label``
    and ``date``."""
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    return (
        df.where(F.col("is_fraud").isin("Yes", "No"))
        .withColumn("date", date)
        .where(F.col("date").isNotNull())
        .withColumn("label", (F.col("is_fraud") == "Yes").cast(T.DoubleType()))
    )


def with_features(df: DataFrame) -> DataFrame:
    amount = parse_amount(F.col("amount")).cast(T.DoubleType())
    minutes = minutes_of_day(F.col("time"))
    return (
        df.withColumn("f_amount", F.coalesce(amount, F.lit(0.0)))
        .withColumn("f_amount_missing", amount.isNull().cast(T.DoubleType()))
        .withColumn("f_hour", F.coalesce((minutes / 60).cast(T.DoubleType()), F.lit(-1.0)))
        .withColumn("f_weekday", F.coalesce(F.dayofweek("date"), F.lit(0)).cast(T.DoubleType()))
        .withColumn("f_error", (F.coalesce(F.col("errors"), F.lit("")) != "").cast(T.DoubleType()))
        .withColumn("f_online", F.coalesce((F.col("merchant_city") == "ONLINE").cast(T.DoubleType()), F.lit(0.0)))
        .withColumns({f"c_{c}": F.pmod(F.xxhash64(F.coalesce(c, F.lit(""))), F.lit(CATEGORIES)).cast("string") for c in CATEGORICAL})
    )


def fraud_pipeline(max_iter: int = 20, max_depth: int = 5, seed: int = 7) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in CATEGORICAL
    ]
    numeric = ["f_amount", "f_amount_missing", "f_hour", "f_weekday", "f_error", "f_online"]
    assembler = VectorAssembler(inputCols=numeric + [f"i_{c}" for c in CATEGORICAL], outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        maxBins=CATEGORIES + 12, seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt])


def train(train_rows: DataFrame, **settings) -> PipelineModel:
    """Fit the pipeline. Each task keeps its rows in memory, so large histories are dealt out to more tasks."""
    features = with_features(train_rows)
    rows = features.select("label", *[c for c in features.columns if c.startswith(("f_", "c_"))])
    tasks = -(-train_rows.count() // TASK_ROWS)
    rows = (rows.repartition(tasks) if tasks > train_rows.sparkSession.sparkContext.defaultParallelism else rows).persist()
    try:
        return fraud_pipeline(**settings).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score``: the predicted probability of fraud."""
    out = model.transform(with_features(rows))
    return out.withColumn("score", vector_to_array(F.col("probability"))[1])


def area_under_roc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))
