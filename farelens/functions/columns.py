"""Helpers for building column lists and nested expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def aliased_columns(**exprs: Column | str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `aliased_columns(low="min(price)")`."""
    return [
        F.expr(f"({expr}) AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
