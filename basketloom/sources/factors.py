"""Read and write factor vectors as `(id,f1,...,fn)` text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.model import DEFAULT_RANK, FactorModel
from basketloom.sources.lines import (
    INTEGER_PATTERN,
    filter_valid_rows,
    block_filter_pushdown,
    quarantine,
    read_lines,
    write_lines,
)

_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# Weights must stay below this magnitude so that dot products cannot overflow.
_WEIGHT_LIMIT = "1e100"


def parse_factors(lines: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Parse each line as an id and `rank` numbers, adding `id`, `features` and `reason` columns."""
    matches_format = F.col("line").rlike(
        rf"\A\( *{INTEGER_PATTERN} *(?:, *{_NUMBER_PATTERN} *){{{rank}}}+\)\z"
    )
    with_fields = lines.withColumn(
        "fields", F.when(matches_format, F.expr("split(btrim(line, '()'), ',')"))
    )
    parsed = with_fields.selectExpr(
        "* EXCEPT (fields)",
        "try_cast(fields[0] AS bigint) AS id",
        f"CAST(slice(fields, 2, {rank}) AS array<double>) AS features",
    )
    reason_expr = f"""CASE WHEN features IS NULL THEN 'not_a_vector'
                      WHEN id IS NULL OR greatest(array_max(features), -array_min(features)) >= {_WEIGHT_LIMIT}
                      THEN 'out_of_range' END AS reason"""
    return block_filter_pushdown(parsed, "id", "features").selectExpr("*", reason_expr)


def _get_latest_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.expr("max_by(features, line_id) AS features"))


def parse_latest_factors(lines: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Return one (id, features) row per id, taken from its last valid line."""
    return _get_latest_vectors(filter_valid_rows(parse_factors(lines, rank)))


def load_factors(
    lines: DataFrame,
    quarantine_path: str,
    rank: int = DEFAULT_RANK,
    strict: bool = False,
) -> DataFrame:
    """Like `vectors_of`, but malformed lines are quarantined, or refused in strict mode."""
    return _get_latest_vectors(
        quarantine(parse_factors(lines, rank), quarantine_path, strict)
    )


def read_factors(spark: SparkSession, path: str, rank: int = DEFAULT_RANK) -> DataFrame:
    """Read files written by `write_factors`, failing on any malformed line."""
    return filter_valid_rows(
        parse_factors(read_lines(spark, path), rank), strict=True
    ).select("id", "features")


def write_factors(factors: DataFrame, path: str, single_file: bool = False) -> None:
    """Write one line per vector, overwriting existing output. Values round-trip losslessly."""
    line_expr = "concat('(', id, ',', array_join(CAST(features AS array<string>), ','), ')') AS line"
    write_lines(factors.selectExpr(line_expr), path, single_file)


def read_model(
    spark: SparkSession, folder: str, rank: int = DEFAULT_RANK
) -> FactorModel:
    """Read a model folder written by `write_model`."""
    return FactorModel(
        read_factors(spark, f"{folder}/users", rank),
        read_factors(spark, f"{folder}/items", rank),
    )


def write_model(model: FactorModel, folder: str) -> None:
    """Write the user and item factors as text under `users` and `items`."""
    write_factors(model.users, f"{folder}/users")
    write_factors(model.items, f"{folder}/items")


def save_model(
    model: FactorModel, folder: str, rank: int = DEFAULT_RANK
) -> FactorModel:
    """Write the model to `folder` and return the reloaded model."""
    write_model(model, folder)
    return read_model(model.users.sparkSession, folder, rank)


def explode_weights(factors: DataFrame) -> DataFrame:
    """Explode `features` into one row per dimension, with a 1-based `dim` and its `weight`."""
    exploded = factors.selectExpr(
        "* EXCEPT (features)", "posexplode(features) AS (dim, weight)"
    )
    return exploded.withColumn("dim", F.expr("dim + 1"))
