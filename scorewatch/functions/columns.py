"""SQL expression helpers for literals, aliases and non-finite values."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, using each keyword as the alias."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def number(value: float) -> str:
    """Return a double literal. Spark SQL would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Return an escaped string literal. Dollar signs are escaped too, to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of doubles."""
    return f"array({', '.join(map(number, values))})"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an array literal of strings."""
    return f"array({', '.join(map(text, values))})"


def inline_rows(*rows: dict[str, str]) -> str:
    """Build a generator expression that explodes each input row into one row per name-to-expression mapping."""
    structs = (
        ", ".join(f"{value} AS {name}" for name, value in row.items()) for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def is_finite(value: str) -> str:
    """Build a predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace a NaN or infinite value with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def finite_columns(column_types: dict[str, str]) -> list[str]:
    """Build select expressions for the given columns in order, replacing non-finite doubles with null."""
    return [
        f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in column_types.items()
    ]


def is_true(condition: str) -> str:
    """Make a condition null-safe by treating null as false."""
    return f"coalesce({condition}, false)"


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    clauses = [
        f"PARTITION BY {', '.join(partition_by)}" if partition_by else "",
        f"ORDER BY {order_by}" if order_by else "",
        frame,
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def status_colour(value: str, yellow_threshold: float, red_threshold: float) -> str:
    """Map a value to a dashboard status colour. Both thresholds are inclusive, and null maps to null."""
    return (
        f"CASE WHEN {value} >= {number(red_threshold)} THEN 'red' "
        f"WHEN {value} >= {number(yellow_threshold)} THEN 'yellow' WHEN {value} IS NOT NULL THEN 'green' END"
    )
