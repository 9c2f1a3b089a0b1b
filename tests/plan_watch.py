"""Inspect the physical plan of every DataFrame written or collected, including inside jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def refuse_steps_that_do_not_scale(plan: str) -> None:
    for operator in NON_SCALABLE_OPERATORS:
        assert operator not in plan, f"{operator} does not scale:\n{plan}"


@contextmanager
def watching_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            inspect(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(wrap_action(DataFrame.write.fget)))
        for name in ("collect", "toArrow"):
            patch.setattr(DataFrame, name, wrap_action(getattr(DataFrame, name)))
        yield
