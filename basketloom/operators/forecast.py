"""Forecasts each store's daily transactions as a recent level times a day-of-week seasonal profile.

Both are exponentially weighted averages. Small stores have too few sales to estimate a profile reliably, so each
profile is shrunk towards the chain-wide one. Receipts are pre-aggregated to one count per store and day, so
high-volume stores cause no skew, and all forecast origins are fitted in the same few shuffles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import dates


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon and exponential decay half-lives, all in days.

    `chain_weight` is the prior weight of the chain-wide profile, in equivalent store transactions per weekday.
    """

    horizon: int = 28
    level_half_life: float = 28.0
    profile_half_life: float = 182.0
    chain_weight: float = 200.0

    def __post_init__(self):
        if (
            not min(
                self.horizon,
                self.level_half_life,
                self.profile_half_life,
                self.chain_weight,
            )
            > 0
        ):
            raise ValueError("all forecast settings must be positive")


def daily_counts(receipts: DataFrame) -> DataFrame:
    """Return (store_id, day, count) for receipts with a store and a valid timestamp."""
    dated = receipts.select(
        "store_id", dates.days_to_utc_date("date_time").alias("day")
    ).dropna()
    return dated.groupBy("store_id", "day").count()


def _weekday_totals(
    daily: DataFrame, origins: Sequence[date], settings: ForecastSettings
) -> DataFrame:
    """Sum sales and days since opening per origin, store and `weekday` offset, decayed by each half-life."""
    decays = {
        "level": 0.5 ** (1 / settings.level_half_life),
        "profile": 0.5 ** (1 / settings.profile_half_life),
    }
    history = daily.withColumn("origin", F.explode(F.lit(sorted(set(origins))))).filter(
        "day < origin"
    )
    sales = history.groupBy(
        "origin", "store_id", F.expr("pmod(datediff(day, origin), 7) AS weekday")
    ).agg(
        F.expr("max(datediff(origin, day)) AS age"),
        *(
            F.expr(f"sum(count * pow({rate}D, datediff(origin, day))) AS {name}_sales")
            for name, rate in decays.items()
        ),
    )
    stores = sales.groupBy("origin", "store_id").agg(F.expr("max(age) AS age"))
    # A given weekday occurs at lags of 7 - weekday, 14 - weekday, ... days, so its weights form a geometric series.
    series_sql = "pow({0}D, 7 - weekday) * (1 - pow({0}D, (age + weekday) DIV 7 * 7)) / (1 - pow({0}D, 7))"
    weighted_days = stores.selectExpr(
        "*", "explode(sequence(0, 6)) AS weekday"
    ).selectExpr(
        "* EXCEPT (age)",
        *(f"{series_sql.format(rate)} AS {name}_days" for name, rate in decays.items()),
    )
    return weighted_days.join(
        sales.drop("age"), ["origin", "store_id", "weekday"], "left"
    ).fillna(0.0)


def forecast(
    daily: DataFrame,
    origins: Sequence[date],
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Return (origin, store_id, day, forecast) from each origin onwards, using only earlier `daily_counts`."""
    totals = _weekday_totals(daily, origins, settings)
    window = "OVER (PARTITION BY origin, store_id)"
    prior_weight = f"{settings.chain_weight}D"
    baseline_sql = f"profile_days * coalesce(try_divide(sum(profile_sales) {window}, sum(profile_days) {window}), 0)"
    totals = totals.selectExpr("*", f"{baseline_sql} AS even_sales")
    prior = totals.groupBy("origin", "weekday").agg(
        F.expr("(sum(profile_sales) + 1) / (sum(even_sales) + 1) AS usual")
    )
    profiles = totals.join(prior, ["origin", "weekday"]).selectExpr(
        "*",
        f"(profile_sales + {prior_weight} * usual) / (even_sales + {prior_weight}) AS profile",
    )
    level_sql = f"coalesce(try_divide(sum(level_sales) {window}, sum(level_days * profile) {window}), 0)"
    weekly = profiles.selectExpr(
        "origin", "store_id", "weekday", f"{level_sql} * profile AS forecast"
    )
    steps = F.explode(F.sequence("weekday", F.lit(settings.horizon - 1), F.lit(7)))
    forecasts = weekly.filter(F.col("weekday") < settings.horizon).withColumn(
        "step", steps
    )
    return forecasts.selectExpr(
        "origin", "store_id", "date_add(origin, step) AS day", "forecast"
    )


def join_actuals(
    forecasts: DataFrame, daily: DataFrame, cutoff_date: date
) -> DataFrame:
    """Add `actual` for days before `cutoff_date`, and `last_week`, the same weekday's last count before the origin."""
    actuals = daily.selectExpr("store_id", "day", "count AS actual")
    baseline = daily.selectExpr("store_id", "day AS repeated_day", "count AS last_week")
    joined = (
        forecasts.withColumn(
            "repeated_day", F.expr("date_add(origin, datediff(day, origin) % 7 - 7)")
        )
        .join(actuals, ["store_id", "day"], "left")
        .join(baseline, ["store_id", "repeated_day"], "left")
        .fillna(0, ["actual", "last_week"])
    )
    observed = F.when(F.col("day") < cutoff_date, F.col("actual")).alias("actual")
    return joined.select(*forecasts.columns, observed, "last_week")


def backtest_report(outcomes: DataFrame) -> DataFrame:
    """Return totals and squared errors per origin over observed days, including the seasonal naive baseline's error."""
    return (
        outcomes.filter("actual IS NOT NULL")
        .groupBy("origin")
        .agg(
            F.expr("sum(actual) AS actual"),
            F.expr("sum(forecast) AS forecast"),
            F.expr("sum(pow(forecast - actual, 2)) AS squared_error"),
            F.expr("sum(pow(last_week - actual, 2)) AS last_week_squared_error"),
        )
    )
