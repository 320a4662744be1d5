"""Workflows: saved sequences of SQL views and DataFrame transformations.

Each step produces a named DataFrame that later steps can read: a ``view`` step
runs SQL over every earlier output (registered as temporary views), a
``transform`` step calls a function with the earlier outputs and its
parameters.  Parameters given at run time override a step's saved ones.  A
failing step stops the run and names the step.  The whole workflow stays one
lazy plan, so Spark optimizes across steps; only the final save executes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.datasets import save_dataset


@dataclass
class Step:
    """One workflow step: ``sql`` for a view, or ``fn(outputs, **params)`` for a transformation."""

    name: str
    sql: str | None = None
    fn: Callable[..., DataFrame] | None = None
    params: dict = field(default_factory=dict)


class WorkflowError(RuntimeError):
    """A step failed; the remaining steps were not run."""


def run_workflow(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    steps: list[Step],
    overrides: dict[int, dict] | None = None,
) -> DataFrame:
    """Run the steps in order and return the last step's output."""
    outputs = dict(inputs)
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    last = None
    for i, step in enumerate(steps):
        params = {**step.params, **(overrides or {}).get(i, {})}
        try:
            if step.sql is not None:
                last = spark.sql(step.sql.format(**params) if params else step.sql)
            elif step.fn is not None:
                last = step.fn(outputs, **params)
            else:
                raise ValueError("a step needs sql or fn")
        except Exception as exc:
            raise WorkflowError(f"step {i} ({step.name}) failed: {exc}") from exc
        outputs[step.name] = last
        last.createOrReplaceTempView(step.name)
    if last is None:
        raise WorkflowError("a workflow needs at least one step")
    return last


def run_and_save(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    steps: list[Step],
    path: str,
    dataset: str,
    overrides: dict[int, dict] | None = None,
) -> DataFrame:
    """Run a workflow and save its result as a new dataset of that name; returns the dataset read back."""
    return save_dataset(run_workflow(spark, inputs, steps, overrides), path, dataset, mode="create")
