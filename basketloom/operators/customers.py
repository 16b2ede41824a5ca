"""Customer history, purchase behaviour and location analytics.

Receipts are skewed: one account may hold a third of them. They are therefore aggregated by minute,
day or month before any per-customer sort, which bounds each window by the number of time buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.functions import dates, descriptors
from basketloom.operators import scoring
from basketloom.operators.ranking import with_descending_rank
from basketloom.operators.skew import join_dimension
from basketloom.operators.transactions import purchases


def _filter_valid_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.filter("customer_id IS NOT NULL").filter(
        dates.is_valid_time("date_time")
    )


def build_customer_profiles(customers: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return recency, frequency, spend, most visited store and spend rank for all customers, including non-buyers."""
    valid_receipts = _filter_valid_receipts(receipts)
    store_stats = valid_receipts.groupBy("customer_id", "store_id").agg(
        F.expr("count(*) AS visits"),
        F.expr("min(date_time) AS earliest"),
        F.expr("max(date_time) AS latest"),
        F.sum(descriptors.basket_cents("products")).alias("cents"),
    )
    customer_stats = store_stats.groupBy("customer_id").agg(
        F.expr("sum(visits) AS transactions"),
        dates.days_to_utc_date("min(earliest)").alias("first_day"),
        dates.days_to_utc_date("max(latest)").alias("last_day"),
        F.expr("sum(cents) AS spend_cents"),
        F.expr(
            "min_by(store_id, struct(-visits, store_id)) FILTER (WHERE store_id IS NOT NULL) AS usual_store_id"
        ),
    )
    line_items = purchases(valid_receipts, "customer_id")
    product_counts = line_items.groupBy("customer_id").agg(
        F.expr("count(DISTINCT product) AS distinct_products")
    )
    metric_columns = [
        "transactions",
        "first_day",
        "last_day",
        "distinct_products",
        "spend_cents",
        "usual_store_id",
    ]
    profiles = (
        customers.join(customer_stats, "customer_id", "left")
        .join(product_counts, "customer_id", "left")
        .select("customer_id", *metric_columns)
        .fillna(0, ["transactions", "distinct_products", "spend_cents"])
    )
    return with_descending_rank(profiles, "spend_cents", "spend_rank")


def address_history(receipts: DataFrame) -> DataFrame:
    """Return each customer's numbered address periods: consecutive runs of one zipcode, ordered by time, then zipcode.

    Most customers have a single zipcode, so only the receipts of those with several need sorting.
    """
    observations = (
        _filter_valid_receipts(receipts)
        .select("customer_id", "date_time", "customer_location.zipcode")
        .dropna()
    )
    address_stats = materialize(
        observations.groupBy("customer_id", "zipcode")
        .agg(F.expr("min(date_time) AS valid_from"), F.expr("count(*) AS transactions"))
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS homes"),
            F.expr("min(struct(zipcode, valid_from, transactions)) AS home"),
        )
    )
    single_address_periods = address_stats.filter("homes = 1").selectExpr(
        "customer_id", "1 AS stay", "home.*"
    )
    multi_address_rows = join_dimension(
        observations,
        address_stats.filter("homes > 1").select("customer_id"),
        "customer_id",
        "left_semi",
    )
    return _compute_address_periods(multi_address_rows).unionByName(
        single_address_periods, allowMissingColumns=True
    )


def _compute_address_periods(observations: DataFrame) -> DataFrame:
    """Find zipcode runs (gaps and islands) within each minute, then merge them using one summary row per minute."""
    minute_window = "PARTITION BY customer_id, minute ORDER BY date_time, zipcode"
    customer_window = "PARTITION BY customer_id ORDER BY minute"
    with_run_ids = (
        observations.groupBy(
            "customer_id",
            F.expr("floor(date_time * 24 * 60) AS minute"),
            "date_time",
            "zipcode",
        )
        .count()
        .selectExpr("*", f"zipcode != lag(zipcode) OVER ({minute_window}) AS moved")
        .selectExpr("*", f"count_if(moved) OVER ({minute_window}) AS run")
    )
    runs = materialize(
        with_run_ids.groupBy("customer_id", "minute", "run", "zipcode").agg(
            F.expr("min(date_time) AS valid_from"), F.expr("sum(count) AS transactions")
        )
    )
    minute_offsets = (
        runs.groupBy("customer_id", "minute")
        .agg(
            F.expr("min_by(zipcode, run) AS opening"),
            F.expr("max_by(zipcode, run) AS closing"),
            F.expr("max(run) AS moves"),
        )
        .selectExpr(
            "*",
            f"IF(opening = lag(closing) OVER ({customer_window}), 0, 1) AS arrivals",
        )
        .selectExpr(
            "customer_id",
            "minute",
            f"sum(arrivals + moves) OVER ({customer_window}) - moves AS opening_stay",
        )
    )
    periods = (
        runs.join(minute_offsets, ["customer_id", "minute"])
        .groupBy(
            "customer_id", F.expr("CAST(opening_stay + run AS int) AS stay"), "zipcode"
        )
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("sum(transactions) AS transactions"),
        )
    )
    # Also emit each period's valid_from as the previous period's valid_to.
    period_bounds = periods.selectExpr(
        "customer_id",
        """stack(2, stay, zipcode, valid_from, NULL, transactions, stay - 1, NULL, NULL, valid_from, NULL)
           AS (stay, zipcode, valid_from, valid_to, transactions)""",
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in ("zipcode", "valid_from", "valid_to", "transactions")
    ]
    return (
        period_bounds.filter("stay > 0").groupBy("customer_id", "stay").agg(*agg_exprs)
    )


def repurchase_intervals(receipts: DataFrame) -> DataFrame:
    """Summarise the gaps between purchase days per customer and category, and estimate the next purchase date."""
    category = descriptors.attribute(F.col("product"), "category")
    purchase_days = (
        purchases(
            _filter_valid_receipts(receipts),
            "customer_id",
            dates.days_to_utc_date("date_time").alias("day"),
        )
        .groupBy("customer_id", category.alias("category"))
        .agg(F.expr("sort_array(collect_set(day)) AS days"))
        # A single predicate prevents pushdown below the aggregation, which would parse every line item twice.
        .filter("IF(category IS NULL, 0, size(days)) > 1")
    )
    gaps_expr = (
        "transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))"
    )
    gap_stats = purchase_days.selectExpr(
        "*", f"sort_array({gaps_expr}) AS gaps"
    ).selectExpr(
        "customer_id",
        "category",
        "bigint(size(days)) AS purchase_days",
        "array_max(days) AS last_day",
        "(gaps[(size(gaps) - 1) DIV 2] + gaps[size(gaps) DIV 2]) / 2 AS median_gap",
        "array_max(gaps) AS max_gap",
    )
    return gap_stats.selectExpr(
        "*", "date_add(last_day, int(ceil(median_gap))) AS due_day"
    )


def cohort_retention(receipts: DataFrame) -> DataFrame:
    """Return active customers and retention for each monthly cohort, by months since first purchase."""
    customer_months = (
        _filter_valid_receipts(receipts)
        .select("customer_id", dates.month_start("date_time").alias("month"))
        .distinct()
    )
    months_since_expr = (
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort)"
    )
    active_counts = (
        customer_months.selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_id) AS cohort"
        )
        .groupBy("cohort", F.expr(f"{months_since_expr} AS months_since"))
        .agg(F.expr("count(*) AS active"))
    )
    with_cohort_size = active_counts.selectExpr(
        "*",
        "first(active) OVER (PARTITION BY cohort ORDER BY months_since) AS cohort_size",
    )
    return with_cohort_size.selectExpr("*", "active / cohort_size AS retention")


def _valid_coordinates(
    df: DataFrame, id_column: str, location_column: str
) -> DataFrame:
    coordinates = df.selectExpr(
        f"{id_column} AS id", f"{location_column}.coordinates AS features"
    )
    return coordinates.filter(
        "size(features) = 2 AND abs(get(features, 0)) <= 90 AND abs(get(features, 1)) <= 180"
    )


def find_nearest_stores(
    customers: DataFrame, stores: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return the nearest store for each customer with valid coordinates, and their transaction count there.

    The result is empty if no store has valid coordinates.
    """
    scorer = scoring.Scorer(
        _valid_coordinates(stores, "store_id", "store_location"), scoring.NEARNESS
    )
    nearest_stores = scoring.explode_ranked_lists(
        scorer.top(_valid_coordinates(customers, "customer_id", "customer_location"), 1)
    ).selectExpr(
        "id AS customer_id", "match_id AS store_id", "abs(score) AS distance_km"
    )
    visit_counts = receipts.groupBy(
        "customer_id", F.expr("store_id AS visited")
    ).count()
    return (
        nearest_stores.join(visit_counts, "customer_id", "left")
        .groupBy("customer_id", "store_id")
        .agg(
            F.expr("min(distance_km) AS distance_km"),
            F.expr("coalesce(sum(count), 0) AS transactions"),
            F.expr(
                "coalesce(sum(count) FILTER (WHERE visited = store_id), 0) AS transactions_there"
            ),
        )
    )


def zipcode_penetration(receipts: DataFrame) -> DataFrame:
    """Return buyers, spend and penetration per customer zipcode, with its maximum recorded population and income."""
    income_column = "customer_location.median_household_income"
    sales = receipts.filter("customer_location.zipcode IS NOT NULL").select(
        "customer_id",
        "customer_location.zipcode",
        "customer_location.population",
        F.expr(
            f"IF(abs({income_column}) < double('inf'), {income_column}, NULL) AS income"
        ),
        descriptors.basket_cents("products").alias("cents"),
    )
    zipcode_stats = sales.groupBy("zipcode").agg(
        F.expr("max(population) AS population"),
        F.expr("max(income) AS income"),
        F.expr("count(DISTINCT customer_id) AS buyers"),
        F.expr("count(*) AS transactions"),
        F.expr("sum(cents) AS spend_cents"),
    )
    return zipcode_stats.selectExpr(
        "*", "IF(population > 0, 1000 * buyers / population, NULL) AS buyers_per_1000"
    )
