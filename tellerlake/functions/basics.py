"""Shared expressions for text normalization, monetary totals and other common operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    trim,
    when,
)

from tellerlake.schemas import MONEY_TOTAL

# A Spark SQL expression string.
Sql = str


def let(*, result: Sql, **bindings: Sql) -> Sql:
    """Bind names to expressions, each evaluated once, for use in later bindings and ``result``."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def label(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase. Tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name``, separated by a space."""
    return concat("first_name", lit(" "), "last_name")


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of amounts matching an optional condition, or 0 if none match."""
    amount = as_column(amount)
    amount_sum = F.sum(amount if condition is None else when(condition, amount))
    return money_or_zero(amount_sum)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def to_cents(amount: Column | str) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    return (as_column(cents).cast("decimal(35,0)") * expr("0.01")).cast(MONEY_TOTAL)


def count_or_zero(count: Column | str) -> Column:
    return coalesce(count, lit(0)).cast("bigint")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all conditions that are true for the row."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
