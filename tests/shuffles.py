"""How much a query sends between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _exchanges(plan) -> dict[int, object]:
    """The shuffles that ran below a physical plan, each once, by their ids."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _exchanges(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _exchanges(plan.plan())
    if kind == "ReusedExchangeExec":
        return _exchanges(plan.child())
    children = plan.children()
    found = {plan.id(): plan} if kind == "ShuffleExchangeExec" else {}
    for i in range(children.size()):
        found |= _exchanges(children.apply(i))
    return found


def shuffled(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Runs `df` and returns the rows, or with `dataSize` the bytes, that its shuffles wrote."""
    df.collect()
    return sum(e.metrics().apply(metric).value() for e in _exchanges(df._jdf.queryExecution().executedPlan()).values())
