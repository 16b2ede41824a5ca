"""Line-delimited text I/O and handling of malformed lines.

Every parser in this package keeps all its input rows and adds a `reason` column, which is null for
a valid line.
"""

from pyspark.sql import DataFrame, SparkSession

# Integer syntax shared by all text formats; the value must also fit in a bigint.
INTEGER_PATTERN = r"[+-]?[0-9]++"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (line_id, line). `line_id` sorts by file path, then by position in the file."""
    return spark.read.text(path).selectExpr(
        "named_struct('file', _metadata.file_path, 'offset', _metadata.file_block_start, "
        "'row', monotonically_increasing_id()) AS line_id",
        "value AS line",
    )


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the `line` column as text files, overwriting existing output.

    An embedded line break would split the row in two, so it is replaced with a tab. Every
    format here accepts and rejects tabs in the same positions as line breaks.
    """
    sanitized = lines.selectExpr(r"replace(replace(line, '\n', '\t'), '\r', '\t')")
    (sanitized.repartition(1) if single_file else sanitized).write.mode(
        "overwrite"
    ).text(path)


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on `columns` from being pushed down past this point.

    Spark pushes a filter below a projection by inlining the expressions it references, which
    would run a parser several times per line. Filters on a generator's output are never pushed down.
    """
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def filter_valid_rows(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows. In strict mode, the query fails when it evaluates a malformed row."""
    if not strict:
        return parsed.filter("reason IS NULL").drop("reason", "line")
    error_expr = (
        "raise_error(concat('malformed line (', reason, '): ', coalesce(line, '')))"
    )
    validated = parsed.filter(f"IF(reason IS NULL, true, {error_expr})").drop(
        "reason", "line"
    )
    # Prevent a downstream filter or join from dropping a malformed row before it is validated.
    return block_filter_pushdown(validated, *validated.columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows as (line_id, reason, line)."""
    return parsed.filter("reason IS NOT NULL").select("line_id", "reason", "line")


def raise_if_malformed(parsed: DataFrame) -> None:
    """Eagerly raise `MalformedLineError` if any row is malformed, so a job fails before writing output."""
    if (
        malformed_row := parsed.filter("reason IS NOT NULL")
        .select("reason", "line")
        .first()
    ):
        raise MalformedLineError(
            f"malformed line ({malformed_row.reason}): {malformed_row.line!r}"
        )


def quarantine(parsed: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write malformed rows to `path` and return the valid ones. In strict mode, malformed rows raise instead."""
    if strict:
        raise_if_malformed(parsed)
    rejected(parsed).write.mode("overwrite").parquet(path)
    return filter_valid_rows(parsed)
