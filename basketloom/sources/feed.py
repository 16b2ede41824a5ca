"""Read and write the transaction feed: one nested JSON object per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.folders import materialize
from basketloom.functions import dates, feed_validation
from basketloom.sources.lines import (
    filter_valid_rows,
    block_filter_pushdown,
    quarantine,
    read_lines,
)

# Maps each receipt column to its source expression in a parsed feed record.
_RECEIPT_COLUMNS = {
    "customer_id": "record.customer.id",
    "transaction_id": "record.id",
    "store_id": "record.store.id",
    "date_time": "record.dateTime",
    "customer_name": "record.customer.name",
    "customer_location": f"CAST(record.customer.location AS {schemas.LOCATION_SCHEMA})",
    "store_name": "record.store.name",
    "store_location": f"CAST(record.store.location AS {schemas.LOCATION_SCHEMA})",
    "products": "record.products",
}
_DETAIL_COLUMNS = ("customer_name", "customer_location", "store_location")


def _receipt_columns(brief: bool) -> list[str]:
    return [
        f"{expr} AS {name}"
        for name, expr in _RECEIPT_COLUMNS.items()
        if not (brief and name in _DETAIL_COLUMNS)
    ]


def parse_feed(lines: DataFrame, brief: bool = False) -> DataFrame:
    """Parse the `line` column of a batch or streaming DataFrame, adding `reason` and the receipt columns.

    `reason` is null for a valid line. Otherwise it is 'blank', 'not_json' or the name of
    the first invalid top-level field. With `brief`, the customer name and both locations are
    still validated but not decoded. For duplicate JSON keys, the last value is used.
    """
    schema_ddl = (
        schemas.BRIEF_FEED_RECORD_SCHEMA if brief else schemas.FEED_RECORD_SCHEMA
    ).simpleString()

    has_valid_time = F.coalesce(dates.is_valid_time("record.dateTime"), F.lit(False))
    reason_expr = (
        F.when(F.col("usual"), F.when(~has_valid_time, "dateTime"))
        .when(F.expr("coalesce(trim(line), '') = ''"), "blank")
        .when(~feed_validation.is_single_json_object("document", "line"), "not_json")
        .when(~has_valid_time, "dateTime")
    )
    for field in schemas.FEED_RECORD_SCHEMA.names:
        reason_expr = reason_expr.when(
            feed_validation.is_field_invalid("document", field), field
        )

    record_expr = f"IF(usual, from_json(line, '{schema_ddl}'), try_variant_get(document, '$[0]', '{schema_ddl}'))"
    validated = (
        lines.withColumn("usual", feed_validation.has_canonical_layout("line"))
        .withColumn(
            "document",
            F.when(~F.col("usual"), feed_validation.parse_with_sentinel("line")),
        )
        .withColumn("record", F.expr(record_expr))
        .select(*lines.columns, "record", reason_expr.alias("reason"))
    )
    return block_filter_pushdown(validated, "record", "reason").selectExpr(
        "* EXCEPT (record)", *_receipt_columns(brief)
    )


def parse_transactions(
    lines: DataFrame, brief: bool = False, strict: bool = False
) -> DataFrame:
    """Parse valid lines into receipts. In strict mode, a malformed line fails the query."""
    return filter_valid_rows(parse_feed(lines, brief), strict)


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set `line` to null for valid rows to avoid storing raw text alongside the parsed values."""
    return parsed.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def load_feed(
    lines: DataFrame, quarantine_path: str, brief: bool = False, strict: bool = False
) -> DataFrame:
    """Parse the lines once, quarantine the malformed ones and return the rest as materialized receipts."""
    return quarantine(
        materialize(clear_valid_line_text(parse_feed(lines, brief))),
        quarantine_path,
        strict,
    )


def read_transactions(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read a folder of feed files as receipts."""
    return parse_transactions(read_lines(spark, path), strict=strict).drop("line_id")


def read_unchecked_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files without checking required fields. Null and missing fields are read as null."""
    records = spark.read.schema(schemas.FEED_RECORD_SCHEMA).json(path, mode="FAILFAST")
    return records.selectExpr("struct(*) AS record").selectExpr(
        *_receipt_columns(brief=False)
    )


def format_transactions(receipts: DataFrame) -> DataFrame:
    """Serialize each receipt to a JSON feed record in the `line` column."""
    location_ddl = schemas.FEED_LOCATION_SCHEMA.simpleString()
    record_expr = F.expr(f"""named_struct(
        'dateTime', date_time,
        'customer', named_struct(
            'id', customer_id, 'name', customer_name, 'location', CAST(customer_location AS {location_ddl})),
        'id', transaction_id,
        'store', named_struct(
            'id', store_id, 'name', store_name, 'location', CAST(store_location AS {location_ddl})),
        'products', products)""")
    return receipts.select(
        F.to_json(record_expr, {"ignoreNullFields": "false"}).alias("line")
    )


def write_transactions(receipts: DataFrame, path: str) -> None:
    """Write receipts as feed files, overwriting existing output."""
    format_transactions(receipts).write.mode("overwrite").text(path)
