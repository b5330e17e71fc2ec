"""Multi-step expressions written in Spark SQL.

Every reference to a column duplicates its expression, and inside a lambda Spark evaluates each copy.
Array operations therefore need named intermediate values, which ``let_expr`` provides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOOP_MERGE_SQL = "(kept, nothing) -> kept"


def let_expr(*, result: str, **names: Column | str) -> Column:
    """Build a column from the SQL expression ``result``, evaluating each binding in ``names`` once per row.

    Column bindings are the inputs. SQL string bindings are steps, evaluated in order; each may
    reference the inputs and earlier steps.

    >>> let_expr(text=F.col("body"), words="split(text, ' ')", result="size(words) > 1")
    """
    inputs = {name: value for name, value in names.items() if isinstance(value, Column)}
    steps = {name: value for name, value in names.items() if name not in inputs}
    if len(inputs) == 1:
        [(parameter, argument)] = inputs.items()
    else:
        parameter = "_inputs"
        argument = F.struct(*[value.alias(name) for name, value in inputs.items()])
        steps = {**{name: f"_inputs.{name}" for name in inputs}, **steps}
    body = F.expr(f"{parameter} -> {let_sql(result=result, **steps)}")
    return F.call_function(
        "aggregate", F.array(), argument, F.expr(_NOOP_MERGE_SQL), body
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    A separate column does not guarantee this. If it is referenced only once, Spark inlines its
    expression, even into a lambda that runs for every array element.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def let_sql(*, result: str, **steps: str) -> str:
    """Return SQL that binds the named ``steps`` and evaluates ``result``, for use inside a branch or lambda."""
    # Aggregating an empty array passes the initial value to the finish lambda and, unlike transform, makes no copy.
    for name, value in reversed(steps.items()):
        result = f"aggregate(array(), {value}, {_NOOP_MERGE_SQL}, {name} -> {result})"
    return result


def literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(*path: str) -> str:
    """Return the quoted SQL identifier for a column or nested field. Parts may contain any character."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in path)
