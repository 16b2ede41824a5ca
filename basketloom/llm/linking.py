"""Shared helpers for the two similarity joins: process bounded-size tiles and merge local components globally."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from basketloom.llm.texts import run_offsets
from basketloom.operators.arrays import coalesce_batches
from basketloom.operators.graph import reduce_to_stars
from basketloom.operators.sizing import repartition_without_coalescing

_EDGES_PER_TASK = 400_000
_OUTPUT_BYTES = 1 << 18


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in itertools.pairwise(run_offsets(batch["tile"].to_numpy()))
    )
    for _, tile_chunks in itertools.groupby(
        chunks, lambda chunk: chunk["tile"][0].as_py()
    ):
        yield pa.concat_batches(list(tile_chunks))


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to the rows of each `tile`. Most tiles are tiny, so input and output Arrow batches hold many."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in coalesce_batches(
            filter(len, map(func, _iter_tiles(batches))), _OUTPUT_BYTES
        ):
            yield from results.combine_chunks().to_batches()

    return (
        repartition_without_coalescing(df, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def resolve_components(labels: DataFrame) -> DataFrame:
    """Compute connected components as (id, component_id) from materialized (id, label) rows, where label <= id.

    The smallest id of each component is omitted from the output.
    """
    edges = labels.toDF("high", "low").filter("high != low")
    stars = reduce_to_stars(edges.repartition(1 + edges.count() // _EDGES_PER_TASK))
    return stars.toDF(labels.columns[0], "component_id")
