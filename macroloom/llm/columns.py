"""Shared column expressions for strings and arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from macroloom.functions.core import bind_once, named

# ASCII whitespace that separates words, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches from left to right, treating null text as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return size(find_all(text, WORD)).cast("bigint")


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Appending one element at a time would copy the array at every step. Instead, each pass doubles
    the range that an element covers (Hillis-Steele scan), so n elements take log n passes.
    """

    def scan_step(acc: Column, pass_index: Column) -> Column:
        stride = call_function("shiftleft", lit(1), pass_index)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(elements: Column) -> Column:
        last_pass = log2(size(elements) + 1).cast("int")
        return aggregate(sequence(lit(0), last_pass), elements, scan_step)

    return bind_once(values, scan)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    Using ``inline`` evaluates the struct once per row. With a plain projection, predicate pushdown
    would copy the whole expression into every downstream filter on one of its fields.
    """
    expanded = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(named(name) for name in df.columns if name.lower() not in field_names),
        expanded,
    )
