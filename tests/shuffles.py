"""What a query moves between tasks, read from the metrics of its finished plan."""

from pyspark.sql import DataFrame


def moved(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Total of ``metric`` over all exchanges of ``df``: rows by default, ``dataSize`` for bytes before compression."""
    df.collect()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().get(metric) if kind == "ShuffleExchangeExec" else None
        below = node.children()
        return (own.get().value() if own is not None and own.isDefined() else 0) + sum(total(below.apply(i)) for i in range(below.size()))

    return total(df._jdf.queryExecution().executedPlan())
