"""A merge-on-read table for small keyed upserts: a Parquet base snapshot plus a change log.

Changes are append-only, reads merge them with an anti-join and a union, and `compact` is a separate job that writes
a new base. The base is sorted by key hash, which spreads a high-volume customer's rows evenly and lets Parquet
min/max statistics skip the files, row groups and pages that cannot contain a lookup key.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom import folders
from basketloom.operators.ranking import latest_per_key
from basketloom.sources.versions import BatchLog, VersionedOutput

ROWS_PER_PAGE = 1024
# Maximum number of hash ranges in a scan filter. Beyond this, keys share ranges, split at the widest gaps.
MAX_RANGES = 1024

_CELL_BITS = 16


def _hash_range_predicate(lower_bounds: np.ndarray, upper_bounds: np.ndarray) -> str:
    """Build a SQL predicate that binary-searches sorted ranges for `_hash` and can be pushed down to Parquet."""
    if len(lower_bounds) == 1:
        return f"(_hash >= {lower_bounds[0]}L AND _hash <= {upper_bounds[0]}L)"
    mid = len(lower_bounds) // 2
    left = _hash_range_predicate(lower_bounds[:mid], upper_bounds[:mid])
    right = _hash_range_predicate(lower_bounds[mid:], upper_bounds[mid:])
    return f"(_hash < {lower_bounds[mid]}L AND {left} OR _hash >= {lower_bounds[mid]}L AND {right})"


def _build_hash_filter(lookup_keys: DataFrame, base_row_count: int) -> str:
    """Build a filter that matches every `_hash` in `lookup_keys` and skips gaps that span several pages."""
    buckets = lookup_keys.groupBy(F.shiftright("_hash", 64 - _CELL_BITS))
    ranges = (
        buckets.agg(F.min("_hash").alias("low"), F.max("_hash").alias("high"))
        .toArrow()
        .sort_by("low")
    )
    if not ranges.num_rows:
        return "false"
    lower_bounds = ranges["low"].to_numpy()
    upper_bounds = ranges["high"].to_numpy()
    estimated_gap_rows = (
        (lower_bounds[1:].astype(float) - upper_bounds[:-1]) / 2.0**64 * base_row_count
    )
    widest_gaps = np.argsort(-estimated_gap_rows)[: MAX_RANGES - 1]
    skipped_gaps = np.sort(
        widest_gaps[estimated_gap_rows[widest_gaps] > 2 * ROWS_PER_PAGE]
    )
    return _hash_range_predicate(
        lower_bounds[np.append(0, skipped_gaps + 1)],
        upper_bounds[np.append(skipped_gaps, -1)],
    )


class KeyedTable:
    """A table in which an upsert replaces all rows with matching `keys`. Key comparison is null-safe.

    The latest change takes precedence or, if a `version` column is given, the row with the highest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str | None = None,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._version = version
        self._schema = f"{schema}, _hash bigint"
        self._bases = VersionedOutput(spark, f"{path}/base")
        self._changes = BatchLog(
            spark, f"{path}/changes", f"{self._schema}, _batch bigint"
        )

    def next_batch(self) -> int:
        """Return the next batch id, which equals the number of change batches so far."""
        return self._changes.count()

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Duplicate keys are allowed."""
        self._publish(rows, self.next_batch())

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch of changes. Batch ids are consecutive from 0, and retries are idempotent."""
        if batch_id > self.next_batch():
            raise ValueError(
                f"batch {batch_id} does not follow the last one under {self._changes.path}"
            )
        self._changes.append(
            self._hashed(rows).withColumn("_batch", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    def compact(self) -> None:
        """Write the current rows as a new base so readers can skip earlier changes. Concurrent upserts are safe."""
        batches = self.next_batch()
        base, changes, _ = self._stored(batches)
        self._publish(self._current(base, changes), batches)

    def read(self) -> DataFrame:
        """Return the current rows by merging the change log into the base."""
        base, changes, _ = self._stored()
        return self._current(base, changes)

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows for materialized `lookup_keys`. Small lookups read about one base page per key."""
        lookup_keys, (base, changes, base_row_count) = (
            self._hashed(lookup_keys.select(self._keys)),
            self._stored(),
        )
        hash_filter = _build_hash_filter(lookup_keys, base_row_count)
        return self._current(
            *(
                self._join(rows.filter(hash_filter), lookup_keys, "left_semi")
                for rows in (base, changes)
            )
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(*self._keys))

    def _publish(self, rows: DataFrame, batches: int) -> None:
        # Salt with the input partition id to split heavily skewed keys across partitions.
        repartitioned = (
            self._hashed(rows)
            .withColumn("_lane", F.spark_partition_id())
            .repartitionByRange("_hash", "_lane")
        )
        writer = repartitioned.drop("_lane").sortWithinPartitions("_hash").write
        with self._bases.publishing() as folder:
            writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
                folder, "overwrite"
            )
            metadata = {
                "batches": batches,
                "rows": self._spark.read.schema(self._schema).parquet(folder).count(),
            }
            folders.write_text(self._spark, f"{folder}/_CONTENTS", json.dumps(metadata))

    def _stored(self, batches: int | None = None) -> tuple[DataFrame, DataFrame, int]:
        """Return the base, later changes up to batch id `batches` (exclusive), and the base row count."""
        base = self._changes.read([]).drop("_batch")
        metadata = {"batches": 0, "rows": 0}
        for folder in map(self._bases.folder, self._bases.committed()[-1:]):
            base = self._spark.read.schema(self._schema).parquet(folder)
            metadata = json.loads(folders.read_text(self._spark, f"{folder}/_CONTENTS"))
        uncompacted_batch_ids = range(
            metadata["batches"], self.next_batch() if batches is None else batches
        )
        return base, self._changes.read(uncompacted_batch_ids), metadata["rows"]

    def _join(
        self, rows: DataFrame, other_rows: DataFrame, how: str, condition: str = "true"
    ) -> DataFrame:
        key_condition = " AND ".join(
            f"this.{key} <=> other.{key}" for key in self._keys
        )
        return rows.alias("this").join(
            other_rows.alias("other"), F.expr(f"{key_condition} AND {condition}"), how
        )

    def _current(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        if self._version:
            changes = self._join(
                changes,
                base,
                "left_anti",
                f"this.{self._version} < other.{self._version}",
            )
        latest_changes = latest_per_key(
            changes,
            self._keys,
            [self._version, "_batch"] if self._version else ["_batch"],
        )
        return (
            self._join(base, changes, "left_anti")
            .unionByName(latest_changes.drop("_batch"))
            .drop("_hash")
        )
