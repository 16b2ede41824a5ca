"""Tests that temporary shuffle files are cleaned up as soon as a step finishes."""

import time
from pathlib import Path

from basketloom.folders import materialize, short_lived_shuffles


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_shuffle_cleanup_applies_only_inside_context(spark):
    existing_files = list_shuffle_files(spark)
    with short_lived_shuffles(spark):
        materialized_df = materialize(
            spark.range(1000, numPartitions=2).repartition(2, "id")
        )
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - existing_files
    repartitioned_df = materialized_df.repartition(2, "id")
    assert (
        len(repartitioned_df.collect()) == 1000
        and list_shuffle_files(spark) - existing_files
    )
