"""Shared column expression helpers."""

import math
from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    create_map,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

# Sums of decimal values within this tolerance are treated as zero (floating-point rounding error).
ZERO_TOLERANCE = 1e-9


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return transform(F.array(value), lambda x: func(x))[0]


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column) -> Column:
    """Round near-zero sums and means to exactly 0 to avoid dividing by floating-point error."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def clip(value: Column, bound: float) -> Column:
    """Clamp a value to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def lookup(mapping: Mapping[Any, Any], key: Column) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    return create_map(*map(lit, chain.from_iterable(mapping.items())))[key]


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a ``CASE WHEN`` from (condition, value) pairs, returning null if none matches."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def select_by_code(code: Column, exprs_by_code: Mapping[Any, Column]) -> Column:
    """Return the expression mapped to each row's code, or null for an unknown code."""
    return first_match((code == key, expr) for key, expr in exprs_by_code.items())


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type when empty."""
    return lit(list(values)).cast("array<string>")


def first_element(array: Column) -> Column:
    """Return the first element of an array, or null if the array is null or empty."""
    return get(array, 0)


def step_function_at(breakpoints: Column, values: Column, x: Column) -> Column:
    """Return the value at the last breakpoint that is at most ``x``, or 0 if there is none.

    ``breakpoints`` must be sorted. The lookup is a binary search, so it scales to long arrays.
    """

    def search_step(position: Column, exponent: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), exponent)
        return when(get(breakpoints, candidate - 1) <= x, candidate).otherwise(position)

    exponents = sequence(log2(size(breakpoints) + 1).cast("int"), lit(0), lit(-1))
    return coalesce(get(values, aggregate(exponents, lit(0), search_step) - 1), lit(0))


def default_if_empty(text: Column, fallback: Column) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return when(text != "", text).otherwise(fallback)
