"""Joins and partitioning for skewed data, where one hot key, such as the walk-in account, has most of the rows."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    repartition_without_coalescing,
    measure_bytes,
)

# A key with more rows than this is treated as hot and split across multiple tasks.
ROWS_PER_TASK = 250_000
# Caps the broadcast list of hot keys. Any key beyond the cap has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Maximum average input per task from each side of a join, when key counts are known.
FACTS_PER_JOIN_TASK = 1_000_000
DIMENSION_BYTES_PER_JOIN_TASK = 32 << 20


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    hot_keys = (
        counts.filter(f"count > {ROWS_PER_TASK}")
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.selectExpr(
        *keys, f"CAST(ceil(count / {ROWS_PER_TASK}) AS int) AS _tasks"
    )


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    # Salt by input partition id, which is stable across task retries and also separates duplicate rows.
    # Null keys never match, so they can take any salt.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = f"IF({has_null_key}, spark_partition_id(), spark_partition_id() % coalesce(_tasks, 1)) AS _salt"
    return rows.join(hot_keys, list(keys), "left").selectExpr("* EXCEPT (_tasks)", salt)


def _estimate_join_tasks(dimension: DataFrame, counts: DataFrame) -> int:
    num_facts = counts.agg(F.sum("count")).first()[0] or 0
    return math.ceil(
        max(
            num_facts / FACTS_PER_JOIN_TASK,
            measure_bytes(dimension) / DIMENSION_BYTES_PER_JOIN_TASK,
        )
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension table with one row per key; `how` is inner, left, left_semi or left_anti.

    The dimension is broadcast if its measured size is small enough. Otherwise the facts' hot keys are salted
    and only their dimension rows are replicated. Adaptive query execution (AQE) is not enough here, as it does
    not split a skewed join whose other side comes directly from an aggregation. Finding hot keys requires a
    scan of the facts, unless `counts` provides an approximate fact `count` per key.

    With `counts`, the number of tasks also scales with the size of both sides. Each task then hashes a bounded
    partition of the dimension and streams its facts through the join without sorting them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)
    hot_keys = F.broadcast(
        _find_hot_keys(facts.groupBy(*keys).count() if counts is None else counts, keys)
    )
    replicated_dim = dimension.join(hot_keys, keys, "left").selectExpr(
        "* EXCEPT (_tasks)", "explode(sequence(0, coalesce(_tasks, 1) - 1)) AS _salt"
    )
    salted_facts, salted_keys = _salt_hot_keys(facts, keys, hot_keys), [*keys, "_salt"]
    if counts is not None:
        if (num_tasks := _estimate_join_tasks(dimension, counts)) > 1:
            # AQE sizes partitions by compressed bytes, which underestimates the data when long keys repeat.
            num_tasks = max(
                num_tasks,
                int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            )
            salted_facts, replicated_dim = (
                df.repartition(num_tasks, *salted_keys)
                for df in (salted_facts, replicated_dim)
            )
        replicated_dim = replicated_dim.hint("shuffle_hash")
    elif estimated_bytes(dimension) <= broadcast_limit(facts.sparkSession):
        # Force a sort-merge join, or the planner would broadcast based on an estimate known to be too low.
        replicated_dim = replicated_dim.hint("merge")
    return salted_facts.join(replicated_dim, salted_keys, how).drop("_salt")


def summarise_per_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by a non-null `key`, for aggregations whose partial results are larger than their input rows.

    Rows with non-hot keys are repartitioned first to avoid shuffling partial results. Rows with hot keys
    are partially aggregated map-side across many tasks. If given, `census` is used to detect hot keys;
    it should be a cheaper table to scan with the same row count per key.
    """
    counts = (rows if census is None else census).groupBy(key).count()
    hot_keys = [row[key] for row in _find_hot_keys(counts, [key]).collect()]
    if not hot_keys:
        return aggregate(repartition_without_coalescing(rows, key))
    is_hot = F.col(key).isin(hot_keys)
    return aggregate(
        repartition_without_coalescing(rows.filter(~is_hot), key)
    ).unionByName(aggregate(rows.filter(is_hot)))
