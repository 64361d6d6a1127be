"""Helpers that keep Spark's generated code fast for large expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, greatest, transform


def isolate_codegen(expression: Column) -> Column:
    """Return an equivalent expression that Spark evaluates once in a separate generated method.

    Whole-stage codegen puts a stage's projections into one Java method. The JVM does not
    JIT-compile methods over 8,000 bytes, so they run at about a third of the speed, and a handful
    of rules is enough to exceed that limit. Repeating the expression makes it a common
    subexpression, which Spark compiles separately.
    """
    return greatest(expression, expression)


def evaluate_once(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expression)`` without re-evaluating an expensive expression in each branch."""
    return get(transform(array(expression), func), 0)
