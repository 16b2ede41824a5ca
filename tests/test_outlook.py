"""Tests for forecasts and churn risk scores: output rows, holdout accuracy and absence of data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest

from basketloom import cli
from basketloom.jobs.outlook import run_churn, run_forecast
from basketloom.operators.forecast import ForecastSettings
from basketloom.plans.shared_sql import DAY_EXPR, VALID_TIME_PREDICATE
from basketloom.sources.tables import Tables
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.made_up import make_df

EPOCH = date(1970, 1, 1)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    cli.main(
        f"forecast --tables {sample_dir} --output {tmp_path} --origins 2024-06-03 2024-07-01".split()
    )
    predictions = spark.read.parquet(f"{tmp_path}/predictions")
    expected_sql = f"""
        WITH dated AS (SELECT store_id, {DAY_EXPR} AS sold FROM receipts WHERE store_id IS NOT NULL AND {VALID_TIME_PREDICATE})
        SELECT origin, store_id, origin + step::INT AS day,
               if(origin < '2024-07-01', count(*) FILTER (sold = origin + step::INT), NULL) AS actual,
               count(*) FILTER (sold = origin + step::INT % 7 - 7) AS last_week
        FROM dated, (VALUES (DATE '2024-06-03'), (DATE '2024-07-01')) origins(origin), range(28) steps(step)
        GROUP BY origin, store_id, step HAVING min(sold) < origin"""
    assert_same_rows(predictions.drop("forecast"), run_sql(sample_dir, expected_sql))
    assert predictions.filter("(forecast BETWEEN 0 AND 1e9) IS NOT TRUE").isEmpty()

    forecast, actual, naive = np.array(
        [row[3:] for row in rows_of(predictions.dropna())]
    ).T
    errors = ((forecast - actual) ** 2).sum(), ((naive - actual) ** 2).sum()
    assert (
        forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
        and errors[0] < 0.75 * errors[1]
    )
    [report] = rows_of(spark.read.parquet(f"{tmp_path}/backtest"))
    assert report[1:] == pytest.approx((actual.sum(), forecast.sum(), *errors))


def test_forecast_applies_weekly_seasonality_to_existing_and_new_stores(
    spark, tmp_path
):
    sales = [
        (1, day + 0.5) for day in range(70) for _ in range(50 if day % 7 == 5 else 10)
    ] + [(2, 69.5)] * 2
    receipts = make_df(spark, sales, "store_id bigint, date_time double")
    settings = ForecastSettings(horizon=6)
    origins = [EPOCH + timedelta(70)]
    predictions = run_forecast(
        receipts, origins=origins, output_path=str(tmp_path), settings=settings
    ).predictions
    assert [row[3] for row in rows_of(predictions)] == pytest.approx(
        [10] * 5 + [50] + [2] * 5 + [10], rel=0.03
    )


def test_risk_scores_rank_churned_customers_first(spark, sample_dir, tmp_path):
    cli.main(
        f"churn --tables {sample_dir} --output {tmp_path} --origins 2024-04-02 2024-07-01".split()
    )
    predictions = spark.read.parquet(f"{tmp_path}/predictions")
    expected_sql = f"""
        WITH visits AS (SELECT DISTINCT customer_id, {DAY_EXPR} AS day FROM receipts WHERE customer_id IS NOT NULL)
        SELECT origin, customer_id, count(*) FILTER (day < origin) AS visit_days,
               (origin - max(day) FILTER (day < origin))::INT AS idle_days,
               if(origin < '2024-07-01', count(*) FILTER (day BETWEEN origin AND origin + 89) = 0, NULL) AS churned
        FROM visits, (VALUES (DATE '2024-04-02'), (DATE '2024-07-01')) origins(origin)
        GROUP BY origin, customer_id HAVING visit_days > 0"""
    assert_same_rows(predictions.drop("risk"), run_sql(sample_dir, expected_sql))

    risk, churned = np.array(rows_of(predictions.dropna().select("risk", "churned"))).T
    auc = (
        1 + np.sign(np.subtract.outer(risk[churned == 1], risk[churned == 0])).mean()
    ) / 2
    brier_score = ((risk - churned) ** 2).mean()
    assert auc > 0.83 and brier_score < 0.7 * churned.var()
    [report] = rows_of(spark.read.parquet(f"{tmp_path}/backtest"))
    assert report[1:] == pytest.approx((len(risk), brier_score, churned.var(), auc))


@pytest.mark.parametrize(
    "run, columns",
    [(run_forecast, "store_id day forecast"), (run_churn, "customer_id risk")],
)
def test_predictions_ignore_rows_on_or_after_origin(
    spark, sample_dir, tmp_path, run, columns
):
    receipts = Tables(spark, sample_dir)["receipts"]
    origin = date(2024, 2, 1)
    with_future, without_future = (
        rows_of(
            run(df, origins=[origin], output_path=str(tmp_path)).predictions.select(
                columns.split()
            )
        )
        for df in (
            receipts,
            receipts.filter(receipts.date_time < (origin - EPOCH).days),
        )
    )
    assert with_future == [
        (*keys, pytest.approx(value, abs=1e-6)) for *keys, value in without_future
    ]
