"""Check every executed query plan for unscalable operators, including plans inside jobs and streaming queries."""

from collections.abc import Callable
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def only_scalable_plans(spark, forbidden: tuple[str, ...] = UNSCALABLE_OPERATORS):
    """Fail on exit if any DataFrame written, collected or streamed in the block used a forbidden operator."""
    violations = []

    def with_plan_check(action: Callable, get_plan: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            result = action(instance, *args, **kwargs)
            violations.extend(
                line
                for line in get_plan(instance).splitlines()
                if any(operator in line for operator in forbidden)
            )
            return result

        return wrapper

    def get_batch_plan(df: DataFrame) -> str:
        return df._jdf.queryExecution().sparkPlan().toString()

    def get_streaming_plan(query: StreamingQuery) -> str:
        return query._jsq.explainInternal(False)

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(with_plan_check(df_class.write.fget, get_batch_plan)),
        )
        for method_name in (
            "collect",
            "toArrow",
            "toLocalIterator",
            "count",
            "isEmpty",
        ):
            patch.setattr(
                df_class,
                method_name,
                with_plan_check(getattr(df_class, method_name), get_batch_plan),
            )
        for method_name in ("stop", "awaitTermination"):
            patch.setattr(
                StreamingQuery,
                method_name,
                with_plan_check(
                    getattr(StreamingQuery, method_name), get_streaming_plan
                ),
            )
        yield
    assert not violations, violations
