"""Helpers for manually feeding input to streaming queries in tests."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq

from basketloom.sources.tables import TABLE_SCHEMAS
from tests import made_up


class StreamInputFolder:
    """A Parquet streaming source directory for one table, to which tests can append rows."""

    def __init__(self, spark, parent_dir: Path, table_name: str):
        self._folder = parent_dir / table_name
        self._schema = TABLE_SCHEMAS[table_name]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def deliver(self, rows) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            made_up.table(list(rows), self._schema), self._folder / "_unfinished"
        )
        (self._folder / "_unfinished").rename(self._folder / f"{file_index}.parquet")


def corrupt_files(*file_groups: Iterable[Path]) -> None:
    """Overwrite files with garbage bytes so that reading any of them fails."""
    for files in map(list, file_groups):
        assert files
        for file in files:
            file.write_bytes(b"x" * file.stat().st_size)
