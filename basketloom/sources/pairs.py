"""Read and write purchase pairs as headerless `customer_id,item_id` CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import schemas
from basketloom.sources.lines import (
    INTEGER_PATTERN,
    block_filter_pushdown,
    quarantine,
    read_lines,
)


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse each line as two integers, adding `customer_id`, `item_id` and `reason` columns."""
    parsed = lines.withColumns(
        {
            "shaped": F.col("line").rlike(
                rf"\A *{INTEGER_PATTERN} *, *{INTEGER_PATTERN} *\z"
            ),
            "customer_id": F.expr("try_cast(substring_index(line, ',', 1) AS bigint)"),
            "item_id": F.expr("try_cast(substring_index(line, ',', -1) AS bigint)"),
        }
    )
    reason_expr = """CASE WHEN shaped IS NOT TRUE THEN 'not_two_integers'
                     WHEN customer_id IS NULL OR item_id IS NULL THEN 'out_of_range' END AS reason"""
    return block_filter_pushdown(parsed, "shaped", "customer_id", "item_id").selectExpr(
        "* EXCEPT (shaped)", reason_expr
    )


def load_pairs(
    spark: SparkSession, path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Read untrusted CSV files, quarantining lines that do not match the pair schema.

    Spark's CSV reader would skip blank lines and accept quoted fields, so each line is validated as text.
    """
    parsed = parse_pairs(read_lines(spark, path))
    return quarantine(parsed, quarantine_path, strict).select("customer_id", "item_id")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by `write_pairs`, failing on any malformed record."""
    return spark.read.schema(schemas.PAIR_SCHEMA).csv(path, mode="FAILFAST")


def write_pairs(pairs: DataFrame, path: str) -> None:
    """Write pairs as CSV files, overwriting existing output."""
    pairs.select("customer_id", "item_id").write.mode("overwrite").csv(
        path, header=False, lineSep="\n"
    )
