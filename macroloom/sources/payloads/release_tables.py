"""Parse release tables, whose elements can be nested to any depth.

A Spark schema cannot describe a recursive document, and Spark's JSON functions fail at a few
hundred levels of nesting, so this is the only reader that uses a Python UDF. The UDF only flattens
each payload into a list of nodes; type conversion and validation stay in Spark.
"""

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, from_json
from pyspark.sql.types import StringType

from macroloom.functions.deep_json import loads, truncate_depth
from macroloom.sources.payloads.envelope import (
    explode_accepted_entries,
    response_failure_reason,
    require_entry_fields,
)

NODES_SCHEMA = """array<struct<
    element_id bigint, release_id bigint, series_id string, parent_id bigint, nested_under bigint,
    depth int, child_count int, line string, type string, name string, level string>>"""


@arrow_udf(StringType())
def _flatten_nodes(payloads: pa.Array) -> pa.Array:
    """Flatten each payload into a JSON array of nodes in document order, parents first.

    Returns the string ``null`` for a payload without an ``elements`` object, and SQL null if the
    payload is not a JSON object.
    """

    def flatten(payload: str | None) -> str | None:
        try:
            elements = loads(payload).get("elements")
        except (TypeError, ValueError, AttributeError):
            return None
        if not isinstance(elements, dict):
            return "null"
        nodes = []
        stack = [(node, None, 1) for node in reversed(elements.values())]
        while stack:
            node, parent_id, depth = stack.pop()
            node = node if isinstance(node, dict) else {}
            children = node.pop("children", None)
            children = children if isinstance(children, list) else []
            tree_fields = {
                "nested_under": parent_id,
                "depth": depth,
                "child_count": len(children),
            }
            nodes.append(truncate_depth(node, 2) | tree_fields)
            stack.extend(
                (child, node.get("element_id"), depth + 1) for child in children[::-1]
            )
        return json.dumps(nodes)

    return pa.array(map(flatten, payloads.to_pylist()), pa.string())


def parse_release_tables(responses: DataFrame) -> DataFrame:
    """Parse release-table responses, requiring ids, type and name on every node at any depth."""
    parsed = (
        responses.where(col("kind") == "elements")
        .withColumn("nodes", _flatten_nodes("payload"))
        .withColumn("entries", from_json("nodes", NODES_SCHEMA))
        .withColumn(
            "reason",
            response_failure_reason(col("nodes").isNotNull(), array_size("entries")),
        )
        .drop("nodes")
    )
    return require_entry_fields(parsed, "element_id", "release_id", "type", "name")


def element_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per node; ``nested_under`` is the id of its enclosing node in the payload."""
    nodes = explode_accepted_entries(parsed).select(
        "response_id", "position", "entry.*"
    )
    return nodes.withColumnsRenamed({"type": "element_type", "level": "indent_level"})
