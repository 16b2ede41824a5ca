"""Queries that predict beyond the end of the archive, each backtested on the archive's final days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import create_scratch_folder
from basketloom.jobs.outlook import run_churn, run_forecast
from basketloom.operators.churn import ChurnSettings
from basketloom.operators.forecast import ForecastSettings
from basketloom.sources.tables import Tables

ARCHIVE_END = date(2024, 7, 1)


def forecast_store_traffic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast daily transactions per store for the 28 days after the archive, and backtest on its last 28 days."""
    origins = [ARCHIVE_END - timedelta(ForecastSettings.horizon), ARCHIVE_END]
    receipts = Tables(spark, sf_dir)["receipts"]
    output_dir = create_scratch_folder(spark, "forecast")
    return run_forecast(
        receipts, origins=origins, output_path=output_dir
    ).predictions.drop("last_week")


def predict_customer_churn_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict customer churn risk (no visit in the 90 days after the archive), and backtest on its last 90 days."""
    origins = [ARCHIVE_END - timedelta(ChurnSettings.horizon), ARCHIVE_END]
    receipts = Tables(spark, sf_dir)["receipts"]
    output_dir = create_scratch_folder(spark, "churn")
    predictions = run_churn(
        receipts, origins=origins, output_path=output_dir
    ).predictions
    return predictions.select(
        "origin", "customer_id", "visit_days", "idle_days", "risk", "churned"
    )
