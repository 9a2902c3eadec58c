"""Lead conversion scoring with Spark ML.

A logistic regression learns, from ingested leads, the probability that a
lead converts (its status is 'Converted'). Features: the lead source
(one-hot), the engagement score (median-imputed when missing), the contact
month and weekday (one-hot), and the company name hashed into a fixed number
of buckets. Leads are split deterministically by a hash of their UUID, so a
rerun trains on the same rows; every lead is scored, and the held-out fifth
measures the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import leads as lead_sheets
from starmart.sources.tables import read_table

HOLDOUT_SHARE = 5  # one lead in five is held out
COMPANY_BUCKETS = 32


def lead_features(leads: DataFrame) -> DataFrame:
    """Leads with the raw feature columns, the label and the train/holdout split."""
    return leads.select(
        "lead_id", "source_lead_id", "lead_source", "company_name", "contact_date",
        F.col("engagement_score").cast("double").alias("engagement"),
        F.coalesce(F.month("contact_date"), F.lit(0)).cast("double").alias("contact_month"),
        F.coalesce(F.dayofweek("contact_date"), F.lit(0)).cast("double").alias("contact_weekday"),
        (F.col("lead_status") == "Converted").cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("source_lead_id"), F.lit(HOLDOUT_SHARE)) == 0, F.lit("holdout"))
        .otherwise(F.lit("train")).alias("split"),
    )


def conversion_pipeline() -> Pipeline:
    stages = [
        StringIndexer(inputCol="lead_source", outputCol="source_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_ix", "contact_month", "contact_weekday"],
                      outputCols=["source_vec", "month_vec", "weekday_vec"], handleInvalid="keep"),
        Imputer(inputCols=["engagement"], outputCols=["engagement_filled"], strategy="median"),
        FeatureHasher(inputCols=["company_name"], outputCol="company_vec", numFeatures=COMPANY_BUCKETS),
        VectorAssembler(inputCols=["source_vec", "month_vec", "weekday_vec", "engagement_filled", "company_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50),
    ]
    return Pipeline(stages=stages)


def train(features: DataFrame) -> PipelineModel:
    return conversion_pipeline().fit(features.where(F.col("split") == "train"))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every lead with its label, split and conversion probability."""
    scored = model.transform(features)
    return scored.select(
        "lead_id", "source_lead_id", "lead_source", F.col("engagement").cast("int").alias("engagement_score"),
        "contact_date", F.col("label").cast("int").alias("converted"),
        vector_to_array("probability")[1].alias("conversion_probability"), "split")


def holdout_metrics(scored: DataFrame) -> dict:
    """Area under the ROC curve and mean log loss on the held-out leads."""
    held = scored.where(F.col("split") == "holdout").select(
        F.col("converted").cast("double").alias("label"), "conversion_probability")
    auc = BinaryClassificationEvaluator(rawPredictionCol="conversion_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held)
    p = F.least(F.greatest("conversion_probability", F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = held.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    return {"auc": auc, "log_loss": loss}


def conversion_scores(leads: DataFrame) -> DataFrame:
    features = lead_features(leads)
    return score(train(features), features)


def run_lead_conversion_model(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the lead sheets, train on four fifths of the leads and score all of them."""
    parsed = lead_sheets.parse_lead_lines(read_table(spark, location, "lead_lines"))
    return conversion_scores(lead_sheets.lead_dimension(parsed))
