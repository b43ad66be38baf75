"""Display sheets: what was observed on a day beside all that was forecast for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBSERVED_FIELDS = ("band", "rain_class", "wind_class", "wind_sector")
FORECAST_FIELDS = (
    "lead_day", "band", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "fc_wind_sector"
)


def _in_order(fields: tuple[str, ...]):
    """One record per row, by its fields in turn, missing values first."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def locality_day_sheets(summaries: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per locality and day that has band summaries or graded forecasts.

    The observed bands and the forecasts are lists in reading order; a side
    without rows gives an empty list.  A list holds what was issued for one
    locality and day.
    """
    key = ["locality", "day"]
    observed = summaries.groupBy(*key).agg(
        F.min("day_temp_min").alias("day_temp_min"),
        F.max("day_temp_max").alias("day_temp_max"),
        _in_order(OBSERVED_FIELDS).alias("observed"),
    )
    expected = forecasts.groupBy(*key).agg(_in_order(FORECAST_FIELDS).alias("forecasts"))
    sheets = observed.join(expected, key, "full")
    lists = [F.coalesce(c, F.array().cast(sheets.schema[c].dataType)).alias(c) for c in ("observed", "forecasts")]
    return sheets.select(*key, "day_temp_min", "day_temp_max", *lists)
