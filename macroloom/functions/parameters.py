"""JSON parsing and validation rules for request parameters."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    forall,
    is_variant_null,
    left,
    length,
    lit,
    lower,
    map_filter,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    transform_values,
    when,
)

from macroloom.functions import json_text
from macroloom.functions.core import select_by_code
from macroloom.functions.json_text import BOOLEAN, INTEGER, STRING
from macroloom.functions.parsing import full_match, to_clock, to_day
from macroloom.functions.text import DATE_SEPARATOR, TERM_SEPARATOR, WORD, split_terms

# Integers beyond 64 bits are valid but exceed any table size, so they are clamped to this value.
_MAX_BIGINT = 2**63 - 1


def parse_parameters(params: Column) -> Column:
    """Parse the non-null parameters into a map from name to a struct of JSON ``type`` and ``text``.

    Null input yields an empty map. Input that is not a single JSON object yields null.
    """
    fields = json_text.variant_to_map(
        json_text.to_json_object(coalesce(params, lit("{}")))
    )
    return transform_values(
        map_filter(fields, lambda _, value: ~is_variant_null(value)),
        lambda _, value: struct(
            json_text.json_type(value).alias("type"), value.cast("string").alias("text")
        ),
    )


@dataclass(frozen=True, eq=False)
class ParameterRule:
    """Validation rule for a request parameter.

    ``readers`` maps each allowed JSON type to a parser that converts the parameter's text to a
    typed value, or to null if the value is invalid.
    """

    expected: str
    readers: Mapping[str, Callable[[Column], Column]]

    def value(self, parameter: Column) -> Column:
        """Return the typed value, or null if the parameter is missing or invalid."""
        text = parameter["text"]
        return select_by_code(
            parameter["type"],
            {type_name: parse(text) for type_name, parse in self.readers.items()},
        )

    def violation(self, parameter: Column) -> Column:
        """Return the check a supplied parameter fails, ``type`` or ``value``, or null if valid."""
        is_wrong_type = ~parameter["type"].isin(*self.readers)
        return when(is_wrong_type, "type").when(self.value(parameter).isNull(), "value")


def _text_rule(expected: str, predicate: Callable[[Column], Column]) -> ParameterRule:
    return ParameterRule(expected, {STRING: lambda text: when(predicate(text), text)})


def one_of(codes: Iterable[str]) -> ParameterRule:
    """Build a rule that accepts a string exactly matching one of the codes."""
    codes = list(codes)
    return _text_rule(f"one of {', '.join(codes)}", lambda text: text.isin(codes))


def one_of_ignore_case(codes: Iterable[str]) -> ParameterRule:
    """Build a rule that accepts a string whose lowercase form is one of the codes."""
    exact_rule = one_of(codes)
    return ParameterRule(
        exact_rule.expected,
        {STRING: lambda text: exact_rule.readers[STRING](lower(text))},
    )


def integer_between(min_value: int, max_value: int) -> ParameterRule:
    """Build a rule that accepts a 32-bit integer within an inclusive range."""

    def parse(text: Column) -> Column:
        number = text.try_cast("int")
        return when(number.between(min_value, max_value), number)

    return ParameterRule(
        f"an integer from {min_value} to {max_value}", {INTEGER: parse}
    )


def _identity(text: Column) -> Column:
    return text


def _non_negative_or_null(text: Column) -> Column:
    return when(~text.startswith("-"), text)


def _parse_non_negative_int(text: Column) -> Column:
    return when(
        ~text.startswith("-"), coalesce(text.try_cast("bigint"), lit(_MAX_BIGINT))
    )


def _parse_date_list(text: Column) -> Column:
    dates = sort_array(array_distinct(transform(split(text, DATE_SEPARATOR), to_day)))
    # Nulls sort first, so the first element is null if any date failed to parse.
    return when(dates[0].isNotNull(), dates)


def _parse_cursor(text: Column) -> Column:
    date_text = substring_index(text, ",", -1)
    series_id = left(text, length(text) - length(date_text) - 1)
    key = struct(series_id.alias("series_id"), to_day(date_text).alias("obs_date"))
    return when(text.contains(",") & to_day(date_text).isNotNull(), key)


def _is_alphanumeric_list(text: Column) -> Column:
    return forall(split(text, TERM_SEPARATOR), lambda term: full_match(term, WORD))


TEXT = ParameterRule("a string", {STRING: _identity})
NON_EMPTY_TEXT = _text_rule("a string that is not empty", lambda text: text != "")
ALPHANUMERIC = _text_rule("letters and digits", lambda text: full_match(text, WORD))
ALPHANUMERIC_LIST = _text_rule(
    "terms of letters and digits joined by ';'", _is_alphanumeric_list
)
TAG_LIST = ParameterRule("tag names joined by ';'", {STRING: split_terms})
NON_NEGATIVE_INTEGER = ParameterRule(
    "an integer from 0", {INTEGER: _parse_non_negative_int}
)
TEXT_OR_NUMBER = ParameterRule(
    "a string or an integer from 0", {STRING: _identity, INTEGER: _non_negative_or_null}
)
FLAG = ParameterRule("true or false", {BOOLEAN: lambda text: text == "true"})
DATE = ParameterRule("a real date as YYYY-MM-DD", {STRING: to_day})
DATE_LIST = ParameterRule(
    "real dates as YYYY-MM-DD joined by ','", {STRING: _parse_date_list}
)
TIME_OF_DAY = ParameterRule("a time of day as HH:MM", {STRING: to_clock})
CURSOR = ParameterRule("a series id, a comma and a real date", {STRING: _parse_cursor})
