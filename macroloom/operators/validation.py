"""Validate a request log against each service's parameter rules."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from macroloom.functions.core import first_match
from macroloom.functions.deep_json import may_exceed_max_depth, truncate_json_depth
from macroloom.functions.parameters import ParameterRule, parse_parameters

# Rules keyed by service and parameter name. Parameters without a rule pass validation.
ServiceRules = Mapping[str, Mapping[str, ParameterRule]]


def parse_logged_requests(request_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate requests and parse their ``parameters`` map, retaining ``extra_columns``."""
    deduplicated = request_log.select("request_id", *extra_columns, "params").distinct()
    params = col("params")
    truncated_params = truncate_json_depth(when(may_exceed_max_depth(params), params))
    depth_limited = deduplicated.withColumn(
        "_readable", coalesce(truncated_params, params)
    )
    return depth_limited.withColumn(
        "parameters", parse_parameters(col("_readable"))
    ).drop("_readable")


def violation_entry(parameter: Column, violation_type: Column, reason: str) -> Column:
    """Build one struct for a request's ``violations`` array."""
    return struct(
        parameter.alias("parameter"),
        violation_type.alias("violation"),
        lit(reason).alias("reason"),
    )


def violation_if(condition: Column, parameter: str, reason: str) -> Column:
    """Return a single-violation array where ``condition`` is true, otherwise null."""
    return when(condition, array(violation_entry(lit(parameter), lit("value"), reason)))


def unreadable_params_violation() -> Column:
    """Return a violation for requests whose params could not be parsed."""
    return violation_if(col("parameters").isNull(), "params", "must be one JSON object")


def find_violations(rules: ServiceRules) -> Column:
    """Return every violation in a request's ``parameters``, sorted by parameter name."""
    names_by_rule: dict[tuple[str, ParameterRule], list[str]] = defaultdict(list)
    for service, service_rules in rules.items():
        for name, rule in service_rules.items():
            names_by_rule[service, rule].append(name)
    is_service = {service: col("service") == service for service in rules}

    def validate_entry(entry: Column) -> Column:
        name, parameter = entry["key"], entry["value"]
        return first_match(
            (
                is_service[service] & name.isin(names),
                violation_entry(
                    name, rule.violation(parameter), f"must be {rule.expected}"
                ),
            )
            for (service, rule), names in names_by_rule.items()
        )

    results = transform(map_entries("parameters"), validate_entry)
    return sort_array(F.filter(results, lambda result: result["violation"].isNotNull()))


def explode_violations(request_log: DataFrame, rules: ServiceRules) -> DataFrame:
    """Return one row per request and invalid parameter, for the services that have rules."""
    requests = parse_logged_requests(
        request_log.where(col("service").isin(*rules)), "service"
    )
    return requests.select("request_id", "service", inline(find_violations(rules)))
