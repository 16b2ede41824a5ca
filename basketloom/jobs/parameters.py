"""Parameter validation that fails a job before it writes any output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basketloom.folders import qualify_path


def require_non_empty(**parameters: object) -> None:
    """Raise ValueError if any parameter is None or an empty string."""
    missing = [
        name for name, value in parameters.items() if value is None or value == ""
    ]
    if missing:
        raise ValueError(f"missing parameter: {', '.join(missing)}")


def validate_output_paths(
    spark: SparkSession, inputs: Sequence[str | DataFrame], outputs: Sequence[str]
) -> None:
    """Refuse an output folder that holds an input or another output, as replacing it would destroy them."""
    sources = [
        path
        for source in inputs
        for path in ([source] if isinstance(source, str) else source.inputFiles()[:1])
    ]
    paths = [
        qualify_path(spark, path).rstrip("/") + "/" for path in (*outputs, *sources)
    ]
    for index, output in enumerate(outputs):
        if sum(path.startswith(paths[index]) for path in paths) > 1:
            raise ValueError(
                f"the output folder {output} holds an input or another output"
            )
