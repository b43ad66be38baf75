"""Presentation orders, applied to final outputs only (a sort is a global exchange)."""

from __future__ import annotations

from pyspark.sql import DataFrame


SUMMARY_ORDER = ("day", "locality", "band")
FORECAST_ORDER = ("locality", "day", "lead_day", "band")


def summaries_ordered(summaries: DataFrame) -> DataFrame:
    """Band summaries by day, locality, band."""
    return summaries.orderBy(*SUMMARY_ORDER)


def forecasts_ordered(forecasts: DataFrame) -> DataFrame:
    """Forecasts by locality, day, lead day, band."""
    return forecasts.orderBy(*FORECAST_ORDER)


def daily_ordered(daily: DataFrame) -> DataFrame:
    """Daily grades by day, then horizon and measure."""
    return daily.orderBy("day", "horizon", "measure")


def sheets_ordered(sheets: DataFrame) -> DataFrame:
    """Locality-day sheets by day, then locality."""
    return sheets.orderBy("day", "locality")
