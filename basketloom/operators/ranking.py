"""Top-k, deduplication and id assignment operators that never sort a whole table or group in one task."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.folders import materialize
from basketloom.operators.skew import join_dimension

_ID_BUCKETS = 4096
_VALUES_PER_BUCKET = 65_536


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank.

    Spark limits each group to `k` rows in every task before the shuffle, so skewed groups are not a
    bottleneck. This applies for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {k}")


def top_k(scores: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """Return the `k` highest-scoring (item_id, score) rows of each group, breaking ties by lowest item id."""
    return top_per_group(scores, keys, [F.desc("score"), "item_id"], k).select(
        *keys, "rank", "item_id", "score"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts highest on `version_columns`."""
    return top_per_group(
        df, keys, [F.desc(column) for column in version_columns], 1, "_age"
    ).drop("_age")


def _offsets(df: DataFrame) -> DataFrame:
    """For each `_bucket`, count the rows in all lower buckets. Only one count per bucket is collected."""
    sizes = df.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    offsets = pc.subtract(pc.cumulative_sum(sizes["count"]), sizes["count"])
    return df.sparkSession.createDataFrame(
        pa.table({"_bucket": sizes["_bucket"], "_offset": offsets})
    )


def assign_dense_ids(
    df: DataFrame, key: str, id_column: str, first_id: int = 0
) -> DataFrame:
    """Assign consecutive ids from `first_id` to a table with a unique `key`. The table is read twice.

    The ids depend only on the set of keys, which are numbered within 4,096 hash buckets.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"pmod(xxhash64({key}), {_ID_BUCKETS})"))
    numbered = bucketed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY _bucket ORDER BY {key}) - 1 AS _place"
    )
    return numbered.join(F.broadcast(_offsets(bucketed)), "_bucket").selectExpr(
        "* EXCEPT (_bucket, _offset, _place)",
        f"{first_id} + _offset + _place AS {id_column}",
    )


def assign_ids_in_scan_order(
    df: DataFrame, id_column: str, first_id: int = 0
) -> DataFrame:
    """Assign consecutive ids in scan order. The input must be partitioned deterministically."""
    # The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
    numbered = df.selectExpr(
        "*",
        "spark_partition_id() AS _bucket",
        f"monotonically_increasing_id() % {1 << 33} AS _place",
    )
    return numbered.join(_offsets(numbered), "_bucket").selectExpr(
        "* EXCEPT (_bucket, _offset, _place)",
        f"{first_id} + _offset + _place AS {id_column}",
    )


def with_descending_rank(
    df: DataFrame, value_column: str, rank_column: str
) -> DataFrame:
    """Add a global SQL-style RANK by descending `value_column`, which must hold non-negative integers.

    Distinct values are ranked within buckets of width 65,536. The number of non-empty buckets
    grows at most with the square root of the column's sum.
    """
    df = materialize(df)
    bucketed = df.withColumn(
        "_bucket", F.expr(f"-({value_column} DIV {_VALUES_PER_BUCKET})")
    )
    value_counts = (
        bucketed.groupBy("_bucket", value_column)
        .count()
        .join(_offsets(bucketed), "_bucket")
    )
    local_offset_sql = (
        f"sum(count) OVER (PARTITION BY _bucket ORDER BY {value_column} DESC) - count"
    )
    ranks = materialize(
        value_counts.selectExpr(
            value_column, f"1 + _offset + {local_offset_sql} AS {rank_column}"
        )
    )
    return join_dimension(df, ranks, value_column).select(*df.columns, rank_column)
