"""ETL job that transforms feed files into training pairs, a product dictionary and a report."""

from pyspark.sql import DataFrame, SparkSession

from basketloom import schemas
from basketloom.folders import save_table
from basketloom.jobs.parameters import require_non_empty
from basketloom.operators import matrix, stores
from basketloom.operators.skew import join_dimension
from basketloom.sources.feed import load_feed
from basketloom.sources.lines import read_lines
from basketloom.sources.pairs import read_pairs, write_pairs


class EtlOutput:
    """Paths and readers for the ETL job's outputs, which are overwritten on each run."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.pairs_path = f"{path}/pairs"
        self.dictionary_path = f"{path}/dictionary"
        self.quarantine_path = f"{path}/quarantine"
        self.report_path = f"{path}/report"

    def pairs(self) -> DataFrame:
        """Read the CSV of distinct (customer_id, item_id) pairs. `item_id` references the dictionary's `product_id`."""
        return read_pairs(self._spark, self.pairs_path)

    def dictionary(self) -> DataFrame:
        """Read the (product, product_id) table, with each product's `count` of basket entries."""
        return self._spark.read.schema(
            f"{schemas.DICTIONARY_SCHEMA}, count bigint"
        ).parquet(self.dictionary_path)

    def decoded_pairs(self) -> DataFrame:
        """Join the pairs to the dictionary and return (customer_id, product, product_id)."""
        encoded_pairs = self.pairs().withColumnRenamed("item_id", "product_id")
        dictionary = self.dictionary()
        decoded = join_dimension(
            encoded_pairs, dictionary.drop("count"), "product_id", counts=dictionary
        )
        return decoded.select("customer_id", "product", "product_id")

    def quarantine(self) -> DataFrame:
        """The malformed lines with their reasons."""
        return self._spark.read.parquet(self.quarantine_path)


def _export_pairs(
    spark: SparkSession, input_path: str, output: EtlOutput, strict: bool
) -> DataFrame:
    receipts = load_feed(
        read_lines(spark, input_path), output.quarantine_path, brief=True, strict=strict
    )
    dictionary = save_table(
        matrix.build_dictionary_with_counts(receipts), output.dictionary_path
    )
    write_pairs(
        matrix.build_interactions_from_dictionary(receipts, dictionary),
        output.pairs_path,
    )
    return receipts


def run_pair_export(
    spark: SparkSession, *, input_path: str, output_path: str, strict: bool = False
) -> EtlOutput:
    """Export the pairs CSV and product dictionary from feed files, without the report."""
    require_non_empty(input_path=input_path, output_path=output_path)
    output = EtlOutput(spark, output_path)
    _export_pairs(spark, input_path, output, strict)
    return output


def _totals(output: EtlOutput, declared_metrics: dict[str, float]) -> DataFrame:
    tagged_rows = (
        output.dictionary()
        .selectExpr("'product' AS kind")
        .union(output.pairs().selectExpr("'pair'"))
        .union(output.quarantine().selectExpr("'reject'"))
    )
    counts = tagged_rows.selectExpr(
        *(f"{float(value)!r}D AS {name}" for name, value in declared_metrics.items()),
        "count_if(kind = 'product') AS products",
        "count_if(kind = 'pair') AS pairs",
        "count_if(kind = 'reject') AS rejected",
    )
    metrics = counts.withColumn(
        "sparsity", matrix.sparsity(counts.pairs, counts.products, counts.customers)
    )
    return metrics.unpivot([], None, "metric", "figure")


def run_etl(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    num_customers: int,
    num_stores: int,
    sim_length: float,
    strict: bool = False,
) -> DataFrame:
    """Export the pairs, then save and return a report of (metric, subject, store_name, figure).

    Summary rows use subject 0 and hold the declared 'customers', 'stores' and 'sim_length', plus the computed
    'products', 'pairs', 'sparsity' and 'rejected' metrics. 'best_store' rows list the ids of the stores with the
    most transactions, and 'month' rows hold transaction counts per month of the year (0 for January).
    Malformed lines are quarantined; in strict mode they fail the job before any output is overwritten.
    """
    declared_metrics = {
        "customers": num_customers,
        "stores": num_stores,
        "sim_length": sim_length,
    }
    require_non_empty(
        input_path=input_path, output_path=output_path, **declared_metrics
    )
    output = EtlOutput(spark, output_path)
    receipts = _export_pairs(spark, input_path, output, strict)

    totals = _totals(output, declared_metrics).selectExpr(
        "metric", "0L AS subject", "string(NULL) AS store_name", "figure"
    )
    top_stores = stores.best_stores(receipts).selectExpr(
        "'best_store'", "store_id", "store_name", "transaction_count"
    )
    monthly_counts = stores.monthly_counts(receipts).selectExpr(
        "'month'", "month", "NULL", "transaction_count"
    )
    return save_table(
        totals.union(top_stores).union(monthly_counts), output.report_path
    )
