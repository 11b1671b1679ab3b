"""Zero-sales risk: the learned chance that an active commitment ends with no sales.

Commitments of the report that have ended are the training set (label: no
sold or missed quantity over their life); active ones are scored. Features are
those known when a commitment starts: its size, forecast and life, its reason
and plant's province, how it is judged, and the material's sales in the twelve
months before its start. The model is a regularised logistic regression trained
with Spark MLlib, which aggregates gradients across partitions, so training
scales with the number of commitments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..checkpoints import cut_lineage
from ..functions import month_diff
from .commitments import as_date

CATEGORICAL = ["reason_code_text", "sale_level", "province_text"]
NUMERIC = [
    "log_qty", "monthly_forecast_d", "horizon_months_d", "life_months", "log_prior_qty", "prior_months",
]
PRIOR_MONTHS = 12


def _log1p(c: str):
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def prior_sales(starts: DataFrame, monthly: DataFrame) -> DataFrame:
    """``prior_qty`` and ``prior_months`` (months with sales) of the full months before each start.

    ``starts`` has ``material`` and ``start_date``; ``monthly`` has ``material``,
    ``month`` and ``sold_qty``. Each distinct start meets its months by equality.
    """
    first = F.trunc("start_date", "month")
    months = F.transform(F.sequence(F.lit(1), F.lit(PRIOR_MONTHS)), lambda n: F.add_months(first, -n))
    asked = starts.select("material", "start_date").distinct().withColumn("month", F.explode(months))
    return asked.join(monthly, ["material", "month"]).groupBy("material", "start_date").agg(
        F.sum("sold_qty").alias("prior_qty"), F.count(F.lit(1)).cast("double").alias("prior_months")
    )


def risk_features(report: DataFrame, monthly: DataFrame, as_of) -> DataFrame:
    """Report rows with model features, the finished flag and the zero-sales label, computed once."""
    finished = F.coalesce(F.col("end_date") < as_date(as_of), F.lit(False))
    rows = cut_lineage(report.select(
        "commitment_id", "material", "plant", "status", "sale_level", "start_date", "end_date",
        finished.alias("finished"),
        ((F.col("sold_qty") + F.col("missed_qty")) == 0).cast("double").alias("label"),
        F.coalesce(F.col("reason_code").cast("string"), F.lit("none")).alias("reason_code_text"),
        F.coalesce(F.col("province"), F.lit("none")).alias("province_text"),
        _log1p("qty").alias("log_qty"),
        F.coalesce(F.col("monthly_forecast").cast("double"), F.lit(0.0)).alias("monthly_forecast_d"),
        F.col("horizon_months").cast("double").alias("horizon_months_d"),
        F.coalesce(month_diff(F.col("end_date"), F.col("start_date")), F.lit(0.0)).alias("life_months"),
    ))
    known = rows.join(prior_sales(rows, monthly), ["material", "start_date"], "left")
    return cut_lineage(known.withColumn("log_prior_qty", _log1p("prior_qty")).fillna(0.0, ["prior_months"]))


def zero_sales_model() -> Pipeline:
    indexed, encoded = [c + "_idx" for c in CATEGORICAL], [c + "_vec" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + encoded, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50,
                            standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("zero_sales_probability", vector_to_array(F.col("probability"))[1])


def zero_sales_risk(report: DataFrame, monthly: DataFrame, as_of) -> DataFrame:
    """Every active commitment scored by its chance of ending with zero sales.

    Those with an unreadable end date count as lasting zero months, and those
    past their end are scored like the others. Without finished commitments to
    learn from, every chance is one half.
    """
    feats = risk_features(report, monthly, as_of)
    finished, active = feats.where("finished"), feats.where(F.col("status") == "Active")
    if finished.isEmpty():
        scored = active.withColumn("zero_sales_probability", F.lit(0.5))
    else:
        scored = _probability(zero_sales_model().fit(finished).transform(active))
    return scored.select(
        "commitment_id", "material", "plant", "sale_level", "start_date", "end_date",
        F.col("zero_sales_probability").cast("double").alias("zero_sales_probability"),
    )


def held_out_auc(report: DataFrame, monthly: DataFrame, as_of, test_share: float = 0.3) -> tuple[float, int, int]:
    """Area under the ROC curve on finished commitments held out of training (split by id hash)."""
    feats = risk_features(report, monthly, as_of).where("finished")
    bucket = F.abs(F.xxhash64("commitment_id")) % 1000
    test = feats.where(bucket < int(test_share * 1000))
    train = feats.where(bucket >= int(test_share * 1000))
    model = zero_sales_model().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    return auc, train.count(), test.count()
