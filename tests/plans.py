"""Helpers for inspecting Spark query plans."""

from collections import Counter


def get_plan_text(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def _executed_nodes(df):
    """Run the query and yield its executed operators, including subqueries but not descending into reused results."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName().strip()
        yield name, node
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            for subplans in (node.children(), node.subqueries()):
                stack += [subplans.apply(index) for index in range(subplans.size())]


def count_executed_operators(df) -> Counter:
    return Counter(name for name, _ in _executed_nodes(df))


def count_output_rows(df, operator: str) -> int:
    """Return the total output row count of plan nodes whose name contains ``operator``."""
    metric = "shuffleRecordsWritten" if operator == "Exchange" else "numOutputRows"
    return sum(
        node.longMetric(metric).value()
        for name, node in _executed_nodes(df)
        if operator in name
    )
