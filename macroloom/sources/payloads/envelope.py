"""Parsing and validation of the response envelope: status, JSON body and entry container."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    lit,
    map_keys,
    posexplode,
    when,
)

from macroloom.functions.core import select_by_code, first_match
from macroloom.functions.deep_json import may_exceed_max_depth, truncate_json_depth
from macroloom.functions.json_text import (
    variant_to_map,
    variant_to_array,
    field,
    is_json_object,
    parse_json,
    to_json_object,
)

OK = "ok"

# Columns that sort entries in fetch order. Later entries take precedence.
FETCH_ORDER = ["response_id", "position"]

# Maximum nesting depth of a container's entries within a payload.
_MAX_CONTAINER_DEPTH = 3


def response_failure_reason(is_parseable: Column, entry_count: Column) -> Column:
    """Return the reason for the first failed response-level check, or null if all pass."""
    return first_match(
        [
            (~col("http_status").eqNullSafe(200), "http_error"),
            (~is_parseable, "malformed"),
            (entry_count.isNull(), "missing"),
            (entry_count == 0, "empty"),
        ]
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` to responses of any kind, plus ``entry_count`` for those that are ``OK``.

    Payloads that may have failed only on Spark's nesting limit are reparsed without that limit.
    """
    body = col("_body")
    kind = col("kind")
    container = col("_container")
    # All other kinds store their entries in a field named after the kind.
    container_overrides = {
        "bulk": field(body, "series"),
        "series": coalesce(field(body, "seriess"), field(body, "series")),
        "shapes": field(body, "features"),
        "regional": field(body, "meta.data"),
    }
    override = when(
        kind.isin(*container_overrides), select_by_code(kind, container_overrides)
    )
    key_count = array_size(map_keys(variant_to_map(container)))
    # A series group may be a single object, which counts as one entry regardless of field count.
    entry_count = coalesce(
        array_size(variant_to_array(container)),
        when((kind == "series_group") & (key_count > 0), 1).otherwise(key_count),
    )
    region = coalesce(field(body, "meta.region").try_cast("string"), lit(""))
    outcome = coalesce(
        response_failure_reason(body.isNotNull(), col("entry_count")),
        when((kind == "regional") & (region == ""), "no_region").otherwise(OK),
    )
    payload = col("payload")
    deep_payload = when(body.isNull() & may_exceed_max_depth(payload), payload)
    return (
        responses.withColumn("_body", to_json_object(payload))
        .withColumn("_top", truncate_json_depth(deep_payload, _MAX_CONTAINER_DEPTH))
        .withColumn("_body", coalesce(body, to_json_object(col("_top"))))
        .withColumn("_container", override.otherwise(variant_to_map(body)[kind]))
        .withColumn("entry_count", entry_count)
        .withColumn("outcome", outcome)
        .withColumn("entry_count", when(col("outcome") == OK, col("entry_count")))
        .drop("_body", "_top", "_container")
    )


def parse_responses(
    responses: DataFrame,
    kind: str,
    schema: str,
    entries: Column,
    **header_columns: Column,
) -> DataFrame:
    """Parse responses of one kind with an explicit schema, adding ``entries`` and ``reason``.

    ``entries`` and ``header_columns`` are expressions over ``body``, the parsed payload. As in
    ``classify_responses``, only payloads that may have hit Spark's nesting limit go to Python.
    """
    payload = col("payload")
    is_object = col("_is_plain")
    truncated = col("_top")
    is_parseable = is_object | truncated.rlike(r"\A\s*\{").eqNullSafe(True)
    return (
        responses.where(col("kind") == kind)
        .withColumn("_is_plain", is_json_object(payload))
        .withColumn(
            "_top",
            truncate_json_depth(
                when(~is_object & may_exceed_max_depth(payload), payload)
            ),
        )
        .withColumn("body", parse_json(coalesce(truncated, payload), schema))
        .withColumns({"entries": entries, **header_columns})
        .withColumn(
            "reason", response_failure_reason(is_parseable, array_size("entries"))
        )
        .drop("body", "_is_plain", "_top")
    )


def reject_responses(parsed: DataFrame, **conditions: Column) -> DataFrame:
    """Reject responses that match a condition, using its keyword as ``reason`` if none is set."""
    new_reason = first_match(
        (condition, reason) for reason, condition in conditions.items()
    )
    return parsed.withColumn("reason", coalesce("reason", new_reason))


def any_entry(condition: Callable[[Column], Column]) -> Column:
    """Return whether any entry in the response satisfies the condition."""
    return exists("entries", condition)


def require_entry_fields(parsed: DataFrame, *fields: str) -> DataFrame:
    """Reject responses in which any entry is null or is missing a required field."""

    def any_entry_missing(name: str) -> Column:
        return any_entry(lambda entry: entry[name].isNull())

    return reject_responses(
        parsed, **{f"entry_without_{name}": any_entry_missing(name) for name in fields}
    )


def explode_accepted_entries(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode accepted responses into ``response_id``, 1-based ``position`` and ``entry``."""
    # A filter on `reason` would be pushed below the projection and parse every payload again.
    entries = when(col("reason").isNull(), col("entries"))
    exploded = parsed.select(
        "response_id", *extra_columns, posexplode(entries).alias("position", "entry")
    )
    return exploded.withColumn("position", col("position") + 1)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return rejected responses with the columns needed to inspect or refetch them."""
    columns = (
        "response_id",
        "fetched_at",
        "kind",
        "endpoint",
        "http_status",
        "reason",
        "payload",
    )
    return parsed.where(col("reason").isNotNull()).select(*columns)


def drop_accepted_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the payloads of accepted responses to avoid caching unneeded raw text."""
    return parsed.withColumn("payload", when(col("reason").isNotNull(), col("payload")))
