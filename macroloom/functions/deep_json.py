"""Parse deeply nested JSON. Spark's parser is limited to 1,000 levels, Python's to a few thousand."""

import json
import re
import sys
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, regexp_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Well above the nesting depth of any declared field or parameter.
MAX_READ_DEPTH = 64

_SPARK_MAX_DEPTH = 1000
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[\[\]{}])', re.DOTALL)


def loads(text: str) -> Any:
    """Parse strict JSON of any nesting depth, raising ``ValueError`` on invalid input."""
    try:
        return _strict_loads(text)
    except RecursionError:
        return _loads_bottom_up(text)


def truncate_depth(value: Any, max_depth: int) -> Any:
    """Return a copy of the value with lists and dicts nested deeper than ``max_depth`` emptied."""
    if isinstance(value, dict):
        return {
            key: truncate_depth(child, max_depth - 1)
            for key, child in value.items()
            if max_depth
        }
    if isinstance(value, list):
        return [truncate_depth(child, max_depth - 1) for child in value if max_depth]
    return value


def may_exceed_max_depth(text: Column) -> Column:
    """Check whether the text has enough opening brackets to exceed Spark's JSON nesting limit."""
    bracket_count = regexp_count(text, lit(r"[\[{]"))
    return (octet_length(text) >= _SPARK_MAX_DEPTH) & (
        bracket_count >= _SPARK_MAX_DEPTH
    )


def truncate_json_depth(text: Column, max_depth: int = MAX_READ_DEPTH) -> Column:
    """Empty the arrays and objects nested deeper than ``max_depth`` in JSON text of any depth.

    Shallower content is preserved verbatim. Returns null unless the entire text is valid JSON.
    """

    def truncate_or_none(json_text: str | None) -> str | None:
        try:
            return json_text and _truncate_json_text(json_text, max_depth)
        except ValueError:
            return None

    @arrow_udf("string")
    def cut_deep_levels(texts: pa.Array) -> pa.Array:
        return pa.array(map(truncate_or_none, texts.to_pylist()), pa.string())

    return cut_deep_levels(text)


def _truncate_json_text(text: str, max_depth: int) -> str:
    loads(text)
    output_tokens, depth = [], 0
    for token in _STRING_OR_BRACKET.split(text):
        depth -= token in ("]", "}")
        if depth <= max_depth:
            output_tokens.append(token)
        depth += token in ("[", "{")
    return "".join(output_tokens)


def _strict_loads(text: str) -> Any:
    # `int` rejects NaN and Infinity, which are not valid JSON.
    return json.loads(text, parse_constant=int)


def _loads_bottom_up(text: str) -> Any:
    """Parse each array or object as it closes, replacing it with an ``[index]`` placeholder."""
    parsed_containers: list[list | dict] = []
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = _strict_loads("".join(stack.pop()))
            for key, child in (
                container.items() if token == "}" else enumerate(container)
            ):
                if isinstance(child, list):
                    container[key] = parsed_containers[child[0]]
            stack[-1].append(f"[{len(parsed_containers)}]")
            parsed_containers.append(container)
    if len(stack) > 1:
        raise ValueError("a list or object is not closed")
    return parsed_containers[_strict_loads("".join(stack[0]))[0]]
