"""Filter the request log by endpoint, then validate and cast request parameters."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    size,
    when,
)

from macroloom.functions.parameters import (
    DATE,
    NON_NEGATIVE_INTEGER,
    ParameterRule,
    one_of,
)
from macroloom.operators.ranking import SORT_ORDERS
from macroloom.operators.validation import (
    parse_logged_requests,
    unreadable_params_violation,
    violation_entry,
)
from macroloom.operators.vintages import PERIOD_COLUMNS
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize

PAGING_PARAMS = {"limit": NON_NEGATIVE_INTEGER, "offset": NON_NEGATIVE_INTEGER}
SORTED_PAGING_PARAMS = {**PAGING_PARAMS, "sort_order": one_of(SORT_ORDERS)}
REALTIME_PARAMS = dict.fromkeys(PERIOD_COLUMNS, DATE)


class ValidatedRequests(NamedTuple):
    """Requests split by the result of parameter validation.

    ``accepted`` has ``request_id`` and one typed column per parameter. ``refused`` has one row
    per request and invalid ``parameter``, with ``violation`` and ``reason``.
    """

    accepted: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's path (None matches any) and parameter rules. Other parameters are ignored.

    To match several paths, pass a mapping from each path to the one optional parameter that it
    requires, or None. In that case, ``kept`` must include ``endpoint``.

    ``only`` filters the matching requests on their ``parameters`` map. ``conflicts`` returns
    cross-parameter violations between individually valid parameters. ``kept`` lists additional
    log columns to pass through for building the response.
    """

    path: str | Mapping[str, str | None] | None
    required: Mapping[str, ParameterRule] = field(default_factory=dict)
    optional: Mapping[str, ParameterRule] = field(default_factory=dict)
    defaults: Mapping[str, Any] = field(default_factory=dict)
    only: Callable[[], Column] = lambda: lit(True)
    conflicts: Callable[[], Sequence[Column]] = tuple
    kept: Sequence[str] = ()

    def read(self, request_log: DataFrame) -> ValidatedRequests:
        """Split this endpoint's deduplicated requests into valid and invalid ones."""
        if self.path is not None:
            request_log = request_log.where(col("endpoint").isin(*self._paths()))
        rules = {**self.required, **self.optional}
        raw_params = {name: col("parameters")[name] for name in rules}
        param_violations = (
            self._problem(name, rules[name], raw_params[name]) for name in rules
        )
        violations = array(*param_violations, *self.conflicts())
        validated = (
            parse_logged_requests(request_log, *self.kept)
            .withColumns(
                {name: rule.value(raw_params[name]) for name, rule in rules.items()}
            )
            .withColumn(
                "problems",
                coalesce(unreadable_params_violation(), array_compact(violations)),
            )
            .withColumn("picked", col("parameters").isNull() | self.only())
        )
        # Materialize so the JSON is parsed once, however often the batch is reused or filtered.
        validated = materialize(validated.drop("parameters")).where("picked")
        valid_df = validated.where(size("problems") == 0).select(
            "request_id", *self.kept, *rules
        )
        defaults = {
            name: coalesce(name, lit(value)) for name, value in self.defaults.items()
        }
        invalid_df = validated.select(
            "request_id", *self.kept, "params", inline("problems")
        )
        return ValidatedRequests(valid_df.withColumns(defaults), invalid_df)

    def admit(self, request_log: DataFrame, output: Output, name: str) -> DataFrame:
        """Return the valid requests and write the invalid ones to the quarantine for ``name``."""
        valid_df, invalid_df = self.read(request_log)
        output.quarantine(name).replace(invalid_df)
        return valid_df

    def _paths(self) -> Mapping[str, str | None]:
        return self.path if isinstance(self.path, Mapping) else {self.path: None}

    def _problem(self, name: str, rule: ParameterRule, raw_param: Column) -> Column:
        requiring_paths = [
            path for path, param in self._paths().items() if param == name
        ]
        is_required = (
            col("endpoint").isin(requiring_paths)
            if requiring_paths
            else lit(name in self.required)
        )
        violation_type = (
            when(raw_param.isNull(), when(is_required, "missing"))
            .when(raw_param["type"].isin(*rule.readers), "value")
            .otherwise("type")
        )
        violation = violation_entry(
            lit(name), violation_type, f"must be {rule.expected}"
        )
        return when(col(name).isNull() & violation_type.isNotNull(), violation)


def fill_default_period(requests: DataFrame) -> DataFrame:
    """Default null real-time period bounds to the date of ``requested_at``."""
    request_date = col("requested_at").cast("date")
    return requests.withColumns(
        {name: coalesce(name, request_date) for name in PERIOD_COLUMNS}
    )
