"""Data quality jobs for the request log. Parameters are validated as logged, without conversion.

A violation is classified as ``type`` if the JSON type is wrong (``2.0`` and ``"2"`` are not
integers) and as ``value`` otherwise. Null and unknown parameters pass validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
)

from macroloom.operators.validation import (
    parse_logged_requests,
    violation_if,
    unreadable_params_violation,
    explode_violations,
    find_violations,
)
from macroloom.plans.requests import rules
from macroloom.sources.output import Output
from macroloom.sources.scratch import cached
from macroloom.sources.tables import LandedTables


def validate_request_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed numbers, dates, times, ids and lists in requests to the main service."""
    violations = explode_violations(
        LandedTables(spark, data_dir)["request_log"], {"main": rules.MAIN_FORMAT_RULES}
    )
    return violations.select("request_id", "parameter", "violation")


def validate_request_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown option codes in main service requests (case- and whitespace-sensitive)."""
    violations = explode_violations(
        LandedTables(spark, data_dir)["request_log"], {"main": rules.MAIN_CODE_RULES}
    )
    return violations.select("request_id", "parameter", "violation")


def validate_maps_archive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid parameters in requests to the maps and archive services."""
    service_rules = {"maps": rules.MAPS_RULES, "archive": rules.ARCHIVE_RULES}
    violations = explode_violations(
        LandedTables(spark, data_dir)["request_log"], service_rules
    )
    return violations.select("request_id", "parameter", "service", "violation")


def gate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into accepted and rejected requests using each service's validation rules.

    Writes ``accepted_requests``, ``quarantine/requests`` with one row and a reason per violation,
    and ``violation_counts`` by service, parameter and kind. Returns the validation result for
    each request.
    """
    output = Output(spark, output_dir)
    log = LandedTables(spark, data_dir)["request_log"]
    requests = parse_logged_requests(
        log, "requested_at", "client_id", "service", "endpoint"
    )
    accepted = output.table("accepted_requests")
    quarantine = output.quarantine("requests")
    with cached(
        requests.withColumn("violations", _all_violations()).drop("parameters")
    ) as validated:
        accepted.replace(validated.where(size("violations") == 0).drop("violations"))
        quarantine.replace(
            validated.select("*", inline("violations")).drop("violations")
        )
    violations = quarantine.read()
    output.table("violation_counts").replace(_count_violations_by_rule(violations))

    request_cols = ["request_id", "service", "endpoint"]
    rejected = violations.groupBy(request_cols).agg(
        lit(False).alias("accepted"),
        sort_array(collect_list("parameter")).alias("bad_parameters"),
    )
    return rejected.union(accepted.read().select(*request_cols, lit(True), array()))


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid requests by service, parameter and violation kind, without writing output."""
    requests = parse_logged_requests(
        LandedTables(spark, data_dir)["request_log"], "service"
    )
    return _count_violations_by_rule(
        requests.select("service", inline(_all_violations()))
    )


def _count_violations_by_rule(violations: DataFrame) -> DataFrame:
    by_rule = violations.groupBy("service", "parameter", "violation")
    return by_rule.agg(count("*").alias("request_count"))


def _all_violations() -> Column:
    """Return a request's violations, short-circuiting on unknown service or unparseable params."""
    is_unknown_service = ~col("service").isin(*rules.SERVICE_RULES)
    return coalesce(
        violation_if(is_unknown_service, "service", "is not a known service"),
        unreadable_params_violation(),
        find_violations(rules.SERVICE_RULES),
    )
