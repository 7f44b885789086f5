"""Published release tables, whose line items form trees."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from macroloom.functions.parsing import to_number
from macroloom.operators.forest import descendants, label_forest
from macroloom.operators.hierarchy import resolve_ancestry

ELEMENT_TREE_KEYS = ("element_id", "parent_id", ["release_id"])


def resolve_element_ancestry(elements: DataFrame) -> DataFrame:
    """Deduplicate elements and add their ``path``, resolving parents only within the same release."""
    distinct_elements = elements.select(
        "element_id", "release_id", "parent_id", "name", "series_id"
    ).distinct()
    return resolve_ancestry(
        distinct_elements, "element_id", col("parent_id"), scope=["release_id"]
    )


def label_elements(elements: DataFrame) -> DataFrame:
    """Deduplicate elements and add the ``label_forest`` labels, ordering siblings by line number."""
    line_number = to_number(col("line")).alias("line")
    nodes = elements.select(
        "element_id", "release_id", "parent_id", "name", "series_id", line_number
    )
    return label_forest(
        nodes.distinct(), *ELEMENT_TREE_KEYS, order=[asc_nulls_last("line")]
    )


def find_descendant_elements(
    ancestors: DataFrame, labelled_elements: DataFrame
) -> DataFrame:
    """Return the descendants of each requested ``release_id`` and ``above_id``, with relative ``depth``.

    A requested parent does not need to have a row of its own.
    """
    descendant_elements = descendants(ancestors, labelled_elements, *ELEMENT_TREE_KEYS)
    return descendant_elements.select(
        "release_id", "above_id", "element_id", "name", "series_id", "depth"
    )
