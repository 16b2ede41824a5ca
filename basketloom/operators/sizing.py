"""Size checks that decide whether to broadcast, collect or repartition a DataFrame."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# On-disk bytes of JSON Lines that a task parses in about 0.1 seconds.
_SHORT_TASK_BYTES = 256 << 10
# Spark's file splits are at least 4 MB, so less input than this per core leaves some cores idle.
_BUSY_CORE_BYTES = 4 << 20
# Per-row overhead of a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 24


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a materialized table is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                F.lit(0),
            )
        case MapType():
            payload_bytes = _value_bytes(
                F.map_keys(value), ArrayType(data_type.keyType)
            )
            payload_bytes += _value_bytes(
                F.map_values(value), ArrayType(data_type.valueType)
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _value_bytes(x, data_type.elementType),
            )
        case _:
            return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))


def measure_bytes(df: DataFrame) -> int:
    """Measure the DataFrame's in-memory size with a full scan."""
    column_sizes = (
        _value_bytes(F.col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    return (
        df.select(F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()[0] or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's in-memory size is within `broadcast_limit`.

    Keys can be compressed 100x on disk, so the planner's estimate is only used to rule out a broadcast.
    """
    limit = broadcast_limit(df.sparkSession)
    return estimated_bytes(df) <= limit and measure_bytes(df.coalesce(1)) <= limit


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it has more than `max_rows` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def spread(df: DataFrame, effort: int = 1) -> DataFrame:
    """Repartition a DataFrame with too few input splits to parallelise expensive per-row work.

    `effort` is the cost of that work per on-disk byte, relative to parsing JSON. Input that is already
    large enough to use every core is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes * effort // _SHORT_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _BUSY_CORE_BYTES
        else df
    )


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into all shuffle partitions, for rows that are expensive to process relative to their size.

    Without an explicit partition count, adaptive query execution would coalesce them into a few long-running tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
