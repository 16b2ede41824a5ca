"""Churn prediction: the probability that a customer makes no visit within the horizon after a forecast origin.

Training labels come from historical data. A logistic regression is fitted to point-in-time features at earlier
cutoff dates whose outcomes were known by the origin. Receipts are first deduplicated by customer and day,
so even the walk-in account has only one row per day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import dates

_LOOKBACK_DAYS = (30, 90, 180, 365)
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class ChurnSettings:
    """Churn is `horizon` days without a visit. Training uses `snapshots` cutoff dates, `spacing` days apart."""

    horizon: int = 90
    snapshots: int = 6
    spacing: int = 30

    def __post_init__(self):
        if min(self.horizon, self.snapshots, self.spacing) < 1:
            raise ValueError("all churn settings must be positive")


def visit_days(receipts: DataFrame) -> DataFrame:
    """Return distinct (customer_id, day) rows for receipts with a customer and a valid timestamp."""
    return (
        receipts.select("customer_id", dates.days_to_utc_date("date_time").alias("day"))
        .dropna()
        .distinct()
    )


def build_churn_features(
    visits: DataFrame, origins: Sequence[date], horizon: int
) -> DataFrame:
    """Compute visit_days, idle_days, `features` and the `churned` label per origin and customer with a prior visit."""
    exploded = visits.withColumn("origin", F.explode(F.lit(list(origins))))
    visit_ages = exploded.selectExpr(
        "origin", "customer_id", "datediff(origin, day) AS age"
    ).filter(F.col("age") > -horizon)
    customer_stats = visit_ages.groupBy("origin", "customer_id").agg(
        F.expr("count_if(age > 0) AS visit_days"),
        F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
        F.expr("max(age) AS tenure"),
        F.expr("every(age > 0) AS churned"),
        *(
            F.expr(f"count_if(age BETWEEN 1 AND {days}) AS last_{days}")
            for days in _LOOKBACK_DAYS
        ),
    )
    # Expected number of visits since the last one, given the customer's historical visit rate.
    missed_visits = "idle_days * (visit_days - 1) / (tenure - idle_days + 30)"
    feature_exprs = [
        "visit_days",
        "idle_days",
        "tenure",
        missed_visits,
        *(f"last_{days}" for days in _LOOKBACK_DAYS),
    ]
    features = F.array(
        *(F.log1p(F.expr(expr)) for expr in feature_exprs),
        F.expr(f"least({missed_visits}, 10)"),
    )
    return customer_stats.filter("visit_days > 0").select(
        "origin",
        "customer_id",
        "visit_days",
        "idle_days",
        features.alias("features"),
        "churned",
    )


def predict_churn_risk(
    visits: DataFrame, origin: date, settings: ChurnSettings = ChurnSettings()
) -> DataFrame:
    """Return the `build_churn_features` rows at `origin`, with a predicted `risk` in place of `features`.

    Visits on or after `origin` do not affect the prediction.
    """
    cutoffs = [
        origin - timedelta(settings.horizon + settings.spacing * n)
        for n in range(settings.snapshots)
    ]
    history_df = materialize(
        build_churn_features(
            visits.filter(F.col("day") < origin), cutoffs, settings.horizon
        )
    )
    inference_df = build_churn_features(visits, [origin], settings.horizon).withColumn(
        "features", array_to_vector("features")
    )
    n_examples, n_churned = history_df.selectExpr(
        "count(*)", "count_if(churned)"
    ).first()
    if n_churned in (0, n_examples):
        # Training needs both classes, so fall back to the Laplace-smoothed churn rate.
        return inference_df.withColumn(
            "risk", F.lit((n_churned + 1) / (n_examples + 2))
        ).drop("features")
    train_df = history_df.select(
        array_to_vector("features").alias("features"),
        F.expr("double(churned) AS label"),
    )
    predictions = (
        LogisticRegression(regParam=_REG_PARAM, maxIter=40, tol=1e-5)
        .fit(train_df)
        .transform(inference_df)
    )
    return predictions.select(
        *inference_df.drop("features").columns,
        vector_to_array("probability")[1].alias("risk"),
    )


def backtest_report(outcomes: DataFrame) -> DataFrame:
    """Report the Brier score (`squared_error`), its best constant baseline and `auc` per origin with known outcomes.

    AUC is the fraction of churned/retained pairs in which the churned customer has the higher risk, with ties counting
    half. It is approximated using 1,000 bins, and is null unless both classes are present.
    """
    labelled = outcomes.filter("churned IS NOT NULL").selectExpr(
        "origin", "risk", "double(churned) AS label"
    )
    metrics = labelled.groupBy("origin").agg(
        F.count("*"), F.expr("avg(pow(risk - label, 2))"), F.var_pop("label")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    rows = [
        (
            *row,
            (
                evaluator.evaluate(labelled.filter(labelled.origin == row.origin))
                if row[-1]
                else None
            ),
        )
        for row in metrics.collect()
    ]
    schema = "origin date, customers bigint, squared_error double, constant_squared_error double, auc double"
    return outcomes.sparkSession.createDataFrame(rows, schema)
