"""Jobs for the vintage archive: maintenance, point-in-time queries and revision metrics."""

from macroloom.plans.vintages.realtime import (
    as_of_dates,
    first_release,
    latest_release,
    realtime_growth,
    realtime_period_rows,
    vintage_matrix,
)
from macroloom.plans.vintages.revisions import (
    revision_quantiles_approx,
    revision_stats,
    series_vintage_dates,
    vintage_changes,
)
from macroloom.plans.vintages.store import (
    build_observation_store,
    history_from_snapshots,
    merge_snapshots_into_history,
)
from macroloom.plans.vintages.warehouse import publish_warehouse, warehouse_latest_units

__all__ = [
    "build_observation_store",
    "merge_snapshots_into_history",
    "history_from_snapshots",
    "publish_warehouse",
    "warehouse_latest_units",
    "latest_release",
    "first_release",
    "as_of_dates",
    "realtime_period_rows",
    "vintage_matrix",
    "realtime_growth",
    "vintage_changes",
    "series_vintage_dates",
    "revision_stats",
    "revision_quantiles_approx",
]
