"""Column expressions: bands, observed classes, grades and name normalisation."""

from skillcast.functions.scales import (
    band_6h,
    band_12h,
    forecast_locality,
    narrow32,
    nan_to_null,
    ordinal_grade,
    rain_class,
    rain_estimate,
    station_locality,
    temperature_grade,
    wind_class,
    wind_sector,
)
