"""Collect DataFrame metrics during a write, without running a separate job."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation

_Result = TypeVar("_Result")


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], _Result], **metrics: Column
) -> tuple[_Result, dict[str, Any]]:
    """Run an action that consumes all rows, such as a write, and return its result and metrics.

    Metrics must be aggregates of bounded size. They are observed in the action's final stage,
    where Spark counts a retried task only once.
    """
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get
