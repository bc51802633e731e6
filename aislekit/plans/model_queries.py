"""Sketch and model queries as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.plans import churn, sketches, star
from aislekit.plans import warehouse_queries as wq
from aislekit.sources.files import fresh_run_dir


def approx_daily_store_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_daily_store_customers(wq._ledger_rows(spark, tables_dir))


def approx_sale_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_sale_value_quantiles(wq._ledger_rows(spark, tables_dir))


def churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = star.dim_customer(wq._history(spark, tables_dir))
    scored, auc = churn.churn_model_job(customers, fresh_run_dir(spark, "churn_model") + "/model")
    print(f"churn model test-set ROC AUC: {auc:.4f}")
    return scored
