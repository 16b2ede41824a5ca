"""Queries that read and write the JSON transaction feed."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import save_table, create_scratch_folder
from basketloom.jobs import etl, produce
from basketloom.operators.sizing import spread
from basketloom.plans.shared_sql import DESCRIPTOR_EXPR, FEED_CTES, timestamp_sql
from basketloom.sources import feed, lines
from basketloom.sources.tables import Tables

# Maps flattened column suffixes to fields of the location struct.
_LOCATION_FIELDS = {
    "zipcode": "zipcode",
    "latitude": "coordinates[0]",
    "longitude": "coordinates[1]",
    "city": "city",
    "state": "state",
    "income": "median_household_income",
    "population": "population",
}


def _location_columns(entity: str) -> list[str]:
    return [
        f"{entity}_location.{field} AS {entity}_{suffix}"
        for suffix, field in _LOCATION_FIELDS.items()
    ]


def _location_sql(entity: str) -> str:
    json_path = f"$.{entity}.location"
    return f"""field['{json_path}.zipcode'] AS {entity}_zipcode,
        field['{json_path}.coordinates[0]']::DOUBLE AS {entity}_latitude,
        field['{json_path}.coordinates[1]']::DOUBLE AS {entity}_longitude,
        field['{json_path}.city'] AS {entity}_city, field['{json_path}.state'] AS {entity}_state,
        field['{json_path}.medianHouseholdIncome']::DOUBLE AS {entity}_income,
        field['{json_path}.population']::BIGINT AS {entity}_population"""


def parse_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each well-formed feed line into a flat, typed transaction with its customer, store and basket."""
    return feed.parse_transactions(Tables(spark, sf_dir).feed_lines()).selectExpr(
        "line_id",
        "date_time",
        "transaction_id",
        "customer_id",
        "customer_name[0] AS first_name",
        "customer_name[1] AS last_name",
        *_location_columns("customer"),
        "store_id",
        "store_name",
        *_location_columns("store"),
        "products",
    )


PARSE_TRANSACTIONS_SQL = f"""
WITH {FEED_CTES}
SELECT line_id, date_time, transaction_id, customer_id,
       field['$.customer.name[0]'] AS first_name, field['$.customer.name[1]'] AS last_name,
       {_location_sql("customer")}, store_id, store_name, {_location_sql("store")}, products
FROM feed
"""


def quarantine_transaction_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine feed lines that would fail strict parsing, and return them with their rejection reasons."""
    parsed = feed.parse_feed(Tables(spark, sf_dir).feed_lines(), brief=True)
    return save_table(
        lines.rejected(parsed), create_scratch_folder(spark, "quarantine")
    )


QUARANTINE_TRANSACTION_LINES_SQL = f"""
WITH {FEED_CTES} SELECT line_id, reason, line FROM checked_lines WHERE reason IS NOT NULL
"""


def etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ETL job on the feed and return its report: sparsity, busiest stores and monthly counts."""
    tables = Tables(spark, sf_dir)
    return etl.run_etl(
        spark,
        input_path=tables.as_text_folder("txn_lines"),
        output_path=create_scratch_folder(spark, "etl"),
        num_customers=tables["shoppers"].count(),
        num_stores=tables["stores"].count(),
        sim_length=produce.RunWindow.horizon,
    )


ETL_JOB_SQL = f"""
WITH {FEED_CTES},
sizes AS (
    SELECT (SELECT count(*) FROM shoppers)::DOUBLE AS customers, (SELECT count(*) FROM stores)::DOUBLE AS stores,
           100::DOUBLE AS sim_length, count(DISTINCT product)::DOUBLE AS products,
           count(DISTINCT (customer_id, product))::DOUBLE AS pairs,
           (SELECT count(reason) FROM checked_lines)::DOUBLE AS rejected
    FROM feed_entries)
SELECT metric, 0::BIGINT AS subject, NULL::VARCHAR AS store_name, figure
FROM (SELECT *, 1 - pairs / nullif(products * customers, 0) AS sparsity FROM sizes)
     UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
UNION ALL
(SELECT 'best_store', store_id, min(store_name), count(*) FROM feed GROUP BY store_id
 QUALIFY count(*) = max(count(*)) OVER ())
UNION ALL
SELECT 'month', month({timestamp_sql()}) - 1, NULL, count(*) FROM feed GROUP BY 2
"""


def etl_pairs_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the feed's customer-product pairs as CSV, then read them back and decode them."""
    feed_folder = Tables(spark, sf_dir).as_text_folder("txn_lines")
    return etl.run_pair_export(
        spark, input_path=feed_folder, output_path=create_scratch_folder(spark, "etl")
    ).decoded_pairs()


def generate_transactions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate ten load-test transactions per customer, write them as feed files, and read them back."""
    tables = Tables(spark, sf_dir)
    output_folder = create_scratch_folder(spark, "generated")
    produce.run_generate(
        tables["shoppers"],
        tables["stores"],
        tables["catalogue"],
        output_path=output_folder,
    )
    return feed.read_unchecked_transactions(spark, output_folder).selectExpr(
        "customer_id",
        "transaction_id",
        "date_time",
        "customer_location.zipcode AS customer_zipcode",
        "store_id",
        "store_name",
        "products",
    )


def assemble_transactions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble a simulation run's headers and basket entries into feed files, and read them back."""
    tables = Tables(spark, sf_dir)
    output_folder = create_scratch_folder(spark, "assembled")
    produce.run_assemble(
        tables["txn_headers"],
        spread(tables["basket_entries"]),
        tables["shoppers"],
        tables["stores"],
        output_path=f"{output_folder}/feed",
        set_aside_path=f"{output_folder}/set_aside",
    )
    return feed.read_unchecked_transactions(spark, f"{output_folder}/feed").selectExpr(
        "customer_id",
        "transaction_id",
        "date_time",
        "get(customer_name, 0) AS first_name",
        "get(customer_name, 1) AS last_name",
        "customer_location.zipcode AS customer_zipcode",
        "store_id",
        "store_name",
        "store_location.city AS store_city",
        "products",
    )


ASSEMBLE_TRANSACTIONS_JOB_SQL = f"""
WITH described AS (
    SELECT DISTINCT customer_id, transaction_id, pos, {DESCRIPTOR_EXPR} AS product
    FROM basket_entries WHERE attributes IS NOT NULL),
baskets AS (SELECT customer_id, transaction_id, list(product ORDER BY pos) AS products FROM described GROUP BY ALL)
SELECT customer_id, transaction_id, date_time + 20000 AS date_time,
       customer_name[1] AS first_name, customer_name[2] AS last_name, customer_location.zipcode AS customer_zipcode,
       store_id, store_name, store_location.city AS store_city, coalesce(products, []) AS products
FROM (SELECT DISTINCT * FROM txn_headers WHERE date_time > 1 AND date_time < 100)
JOIN shoppers USING (customer_id) JOIN stores USING (store_id) LEFT JOIN baskets USING (customer_id, transaction_id)
"""


def export_receipts_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the archive's complete receipts as feed files, and return each line with its parsed values."""
    receipts = Tables(spark, sf_dir)["receipts"]
    output_folder = create_scratch_folder(spark, "export")
    produce.run_export(
        receipts,
        output_path=f"{output_folder}/feed",
        set_aside_path=f"{output_folder}/set_aside",
    )
    exported_lines = lines.read_lines(spark, f"{output_folder}/feed").selectExpr(
        "line", "line AS text"
    )
    return feed.parse_transactions(exported_lines, brief=True, strict=True).selectExpr(
        "customer_id",
        "transaction_id",
        "store_id",
        "date_time",
        "products",
        "text AS line",
    )
