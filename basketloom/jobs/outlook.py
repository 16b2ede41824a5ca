"""Forecasting and churn prediction jobs on archived receipts, with out-of-sample backtesting.

Each job takes several origin dates. `known_before` is the first day that the archive does not fully cover and defaults
to the latest origin. Predictions for periods ending before it are backtested. A rerun overwrites `predictions` and
`backtest` under the output path.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize, save_table, temporary_tables
from basketloom.jobs.parameters import validate_output_paths, require_non_empty
from basketloom.operators import churn, forecast


class PredictionResult(NamedTuple):
    """The saved predictions and one row of error metrics per backtested origin."""

    predictions: DataFrame
    backtest: DataFrame


def _resolve_output_paths(
    receipts: DataFrame, origins: Sequence[date], output_path: str
) -> list[str]:
    require_non_empty(origins=list(origins) or None, output_path=output_path)
    paths = [f"{output_path}/{name}" for name in PredictionResult._fields]
    validate_output_paths(receipts.sparkSession, [receipts], paths)
    return paths


def run_forecast(
    receipts: DataFrame,
    *,
    origins: Sequence[date],
    output_path: str,
    settings: forecast.ForecastSettings = forecast.ForecastSettings(),
    known_before: date | None = None,
) -> PredictionResult:
    """Forecast daily transactions per store and compare the error against a weekly seasonal naive baseline."""
    predictions_path, backtest_path = _resolve_output_paths(
        receipts, origins, output_path
    )
    with temporary_tables(receipts.sparkSession):
        actuals = materialize(forecast.daily_counts(receipts))
        forecasts = forecast.forecast(actuals, origins, settings)
        predictions = save_table(
            forecast.join_actuals(forecasts, actuals, known_before or max(origins)),
            predictions_path,
        )
    return PredictionResult(
        predictions, save_table(forecast.backtest_report(predictions), backtest_path)
    )


def run_churn(
    receipts: DataFrame,
    *,
    origins: Sequence[date],
    output_path: str,
    settings: churn.ChurnSettings = churn.ChurnSettings(),
    known_before: date | None = None,
) -> PredictionResult:
    """Predict each buyer's churn risk with a separate model per origin, and backtest the predictions."""
    predictions_path, backtest_path = _resolve_output_paths(
        receipts, origins, output_path
    )
    with temporary_tables(receipts.sparkSession):
        visits = materialize(churn.visit_days(receipts))
        risks = reduce(
            DataFrame.unionByName,
            (
                churn.predict_churn_risk(visits, origin, settings)
                for origin in set(origins)
            ),
        )
        is_label_known = F.date_add("origin", settings.horizon) <= (
            known_before or max(origins)
        )
        predictions = save_table(
            risks.withColumn("churned", F.when(is_label_known, risks.churned)),
            predictions_path,
        )
    return PredictionResult(
        predictions, save_table(churn.backtest_report(predictions), backtest_path)
    )
