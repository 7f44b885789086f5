"""Indices and forecasts. Real-time results use only point-in-time data to avoid look-ahead bias."""

from macroloom.plans.research.backtest import realtime_forecast_backtest
from macroloom.plans.research.indices import (
    common_factor_index,
    correlated_series_approx,
    surprise_index,
)
from macroloom.plans.research.pooled import pooled_growth_forecast, revision_forecast
from macroloom.plans.research.strategy import surprise_strategy_backtest

__all__ = [
    "surprise_index",
    "surprise_strategy_backtest",
    "common_factor_index",
    "correlated_series_approx",
    "realtime_forecast_backtest",
    "pooled_growth_forecast",
    "revision_forecast",
]
