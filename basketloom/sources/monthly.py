"""The receipt archive, partitioned by month so that each month can be read or reloaded independently."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import folders, schemas
from basketloom.functions import dates

UNKNOWN_MONTH = "unknown"


def _with_month(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn(
        "month",
        F.coalesce(
            dates.month_label(dates.days_to_utc_date("date_time")), F.lit(UNKNOWN_MONTH)
        ),
    )


class MonthlyArchive:
    """Receipts partitioned by UTC month as `month=YYYY-MM`. Missing or invalid times go to `month=unknown`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, receipts: DataFrame) -> None:
        """Overwrite the entire archive."""
        self._store(_with_month(receipts), "static")

    def reload(self, receipts: DataFrame, month: str) -> None:
        """Overwrite one month's partition with its rows from `receipts`, leaving other partitions untouched."""
        if month != UNKNOWN_MONTH:
            # A simple range filter, padded by a day on each side, can be pushed down to skip most of the source.
            start_epoch_day = (
                date.fromisoformat(f"{month}-01") - date(1970, 1, 1)
            ) // timedelta(days=1)
            receipts = receipts.filter(
                f"date_time BETWEEN {start_epoch_day - 1} AND {start_epoch_day + 32}"
            )
        self._store(_with_month(receipts).filter(F.col("month") == month), "dynamic")

    def dated_months(self) -> list[str]:
        """List the months in ascending order, excluding `unknown`, using only the partition folder names."""
        return sorted(
            path.rpartition("=")[2]
            for path in folders.glob_paths(self._spark, f"{self._path}/month=[0-9]*")
        )

    def read(self) -> DataFrame:
        """Read all receipts with their `month` column. Filtering on it enables partition pruning."""
        return self._spark.read.schema(
            f"{schemas.RECEIPT_SCHEMA}, month string"
        ).parquet(self._path)

    def _store(self, receipts: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to avoid small files: unsorted receipts would produce one file per task and month.
        writer = receipts.hint("rebalance", "month").write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.mode("overwrite").partitionBy("month").parquet(self._path)
