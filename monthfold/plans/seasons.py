"""Seasonal forecasting for time series with one value per calendar month."""

from collections.abc import Mapping
from datetime import date
from statistics import median


def forecast_seasonal(series: Mapping[date, float], month: date) -> float:
    """Forecast `month` as its prior-year value plus the median year-over-year change.

    If the prior-year value is missing, fall back to the latest value, or 0 for an empty series.
    """
    values_by_month = {
        month_start.year * 12 + month_start.month: value
        for month_start, value in series.items()
    }
    prior_year_value = values_by_month.get(month.year * 12 + month.month - 12)
    if prior_year_value is None:
        return values_by_month[max(values_by_month)] if values_by_month else 0.0
    yoy_changes = [
        value - values_by_month[index - 12]
        for index, value in values_by_month.items()
        if index - 12 in values_by_month
    ]
    return prior_year_value + median(yoy_changes or [0.0])
