"""Churn model: a Spark ML pipeline trained on current customer versions.

Categorical attributes are indexed and one-hot encoded, numeric ones used
as they are, and a gradient-boosted tree classifier learns ``churned``.
Training and scoring run on the executors; only the fitted model's
parameters reach the driver."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["age", "membership_years", "number_of_children"]
CATEGORICAL_FEATURES = [
    "gender", "income_bracket", "loyalty_program", "marital_status", "education_level", "occupation", "customer_state",
]
LABEL = "churned"
# Customers whose numeric id is divisible by this number are held out for testing.
HOLDOUT_MODULUS = 5


def churn_examples(customers: DataFrame) -> DataFrame:
    """Current, known customer versions with a churn label, split into train and test."""
    current = customers.filter(F.col("is_current") & (F.col("customer_sk") != 0) & F.col(LABEL).isNotNull())
    numeric_id = F.when(F.col("customer_id").rlike(r"^[0-9]+$"), F.col("customer_id").try_cast("decimal(38,0)"))
    return current.select(
        "customer_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, F.col(LABEL).cast("double").alias("label"),
        F.coalesce((numeric_id % HOLDOUT_MODULUS) == 0, F.lit(False)).alias("is_test"),
    )


def churn_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *encoded], outputCol="features", handleInvalid="keep"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.1, seed=7),
    ])


def fit_churn_model(examples: DataFrame) -> PipelineModel:
    return churn_pipeline().fit(examples.filter(~F.col("is_test")))


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Churn probability of every held-out customer."""
    scored = model.transform(examples.filter(F.col("is_test")))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_probability"), "label")


def test_auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored))


def churn_model_job(customers: DataFrame, model_dir: str) -> tuple[DataFrame, float]:
    """Fit, store the model under ``model_dir``, score held-out customers and
    report the test-set ROC AUC."""
    examples = churn_examples(customers)
    model = fit_churn_model(examples)
    model.write().overwrite().save(model_dir)
    scored = score(PipelineModel.load(model_dir), examples)
    auc = test_auc(scored)
    return scored.select("customer_id", "churn_probability"), auc
