"""Record schemas shared between jobs.

On disk, a transaction is one nested JSON object (`FEED_RECORD_SCHEMA`). In tables it is flattened
into a *receipt* (`RECEIPT_SCHEMA`). A product's only key is its descriptor string.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


FEED_LOCATION_SCHEMA = _build_struct(
    zipcode=StringType(),
    coordinates=ArrayType(DoubleType()),
    city=StringType(),
    state=StringType(),
    medianHouseholdIncome=DoubleType(),
    population=LongType(),
)

FEED_RECORD_SCHEMA = _build_struct(
    dateTime=DoubleType(),
    customer=_build_struct(
        id=LongType(), name=ArrayType(StringType()), location=FEED_LOCATION_SCHEMA
    ),
    id=LongType(),
    store=_build_struct(
        id=LongType(), name=StringType(), location=FEED_LOCATION_SCHEMA
    ),
    products=ArrayType(StringType()),
)

# Pruned feed schema that covers most jobs: omits the customer name and both locations.
BRIEF_FEED_RECORD_SCHEMA = _build_struct(
    dateTime=DoubleType(),
    customer=_build_struct(id=LongType()),
    id=LongType(),
    store=_build_struct(id=LongType(), name=StringType()),
    products=ArrayType(StringType()),
)

LOCATION_SCHEMA = (
    "struct<zipcode string, coordinates array<double>, city string, state string, "
    "median_household_income double, population bigint>"
)

RECEIPT_SCHEMA = (
    "customer_id bigint, transaction_id bigint, store_id bigint, date_time double, "
    f"customer_name array<string>, customer_location {LOCATION_SCHEMA}, "
    f"store_name string, store_location {LOCATION_SCHEMA}, products array<string>"
)

# Transaction ids restart for every customer, so a composite key is required.
TRANSACTION_KEY = ["customer_id", "transaction_id"]

PAIR_SCHEMA = "customer_id bigint, item_id bigint"
DICTIONARY_SCHEMA = "product string, product_id bigint"
FACTORS_SCHEMA = "id bigint, features array<double>"
REQUEST_LINE_SCHEMA = "request_id bigint, sent_at timestamp_ntz, line string"
