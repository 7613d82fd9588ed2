"""Win-probability scoring of open deals with a logistic regression trained on closed deals.

Training and scoring run as Spark ML stages on the current deal state (distributed fit; no data
leaves the executors). Features describe activity and pipeline position that an open deal has
too; fields only set at closing (won/lost times, lost reason) are not used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.crm_reports import current_deals

COUNT_FEATURES = (
    "activities_count", "done_activities_count", "undone_activities_count", "notes_count", "followers_count",
    "participants_count", "email_messages_count", "products_count", "files_count", "stage_order_nr",
)


def deal_features(deals: DataFrame) -> DataFrame:
    """Numeric features (nulls as 0 with a missing-value flag for the deal value) and the pipeline."""
    value = F.col("value").cast("double")
    cols = {
        "log_value": F.log1p(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(0.0))),
        "value_missing": value.isNull().cast("double"),
        "age_days": F.coalesce(F.datediff(F.col("update_time"), F.col("add_time")).cast("double"), F.lit(0.0)),
        "pipeline": F.coalesce(F.col("pipeline_id").cast("string"), F.lit("none")),
    }
    cols.update({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in COUNT_FEATURES})
    return deals.withColumns(cols)


def win_model_pipeline() -> Pipeline:
    numeric = ["log_value", "value_missing", "age_days", *COUNT_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCol="pipeline", outputCol="pipeline_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="pipeline_ix", outputCol="pipeline_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["pipeline_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                           probabilityCol="win_vector", rawPredictionCol="win_raw", predictionCol="win_label"),
    ])


def training_rows(deals: DataFrame) -> DataFrame:
    closed = deals.filter(F.col("status").isin("won", "lost"))
    return deal_features(closed).withColumn("label", (F.col("status") == "won").cast("double"))


def train_win_model(deals: DataFrame) -> PipelineModel:
    """Fit the win model on closed (won or lost) current deals."""
    return win_model_pipeline().fit(training_rows(deals))


def win_scores(model: PipelineModel, deals: DataFrame) -> DataFrame:
    scored = model.transform(deal_features(deals))
    return scored.select("tenant", "id", vector_to_array("win_vector")[1].alias("win_probability"))


def deal_win_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned probability of being won for every open deal."""
    deals = current_deals(spark, base_dir).cache()
    model = train_win_model(deals)
    return win_scores(model, deals.filter(F.col("status") == "open"))
