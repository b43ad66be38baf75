"""Stored forecast rows: exact-repeat removal, horizons and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.sources.tables import FORECAST_COLUMNS

SHORT_LEADS = (1, 2)
EXTENDED_LEADS = (3, 4, 5)
GRADED_FORECAST_COLUMNS = (
    "fc_temp_min",
    "fc_temp_max",
    "fc_rain_prob",
    "fc_rain_class",
    "fc_wind_class",
    "fc_wind_sector",
)
SLOT_KEY = ("locality", "day", "lead_day", "band")
_UNGRADED = tuple(c for c in FORECAST_COLUMNS if c not in (*SLOT_KEY, *GRADED_FORECAST_COLUMNS))


def forecast_dedup(forecasts: DataFrame) -> DataFrame:
    """Distinct rows over the 18 forecast columns; ``loaded_at`` is ignored."""
    return forecasts.select(*FORECAST_COLUMNS).distinct()


def horizon_of(lead_day, short=SHORT_LEADS, extended=EXTENDED_LEADS):
    lead = F.col(lead_day) if isinstance(lead_day, str) else lead_day
    return F.when(lead.isin(*short), F.lit("short")).when(lead.isin(*extended), F.lit("extended"))


def forecasts_by_horizon(forecasts: DataFrame, short=SHORT_LEADS, extended=EXTENDED_LEADS) -> DataFrame:
    """Graded forecasts without exact repeats: leads 1-2 'short', 3-5 'extended'.

    The lead filter is applied before the distinct, so it reaches the scan.
    Rows that become equal only after dropping the descriptions stay separate.
    A 64-bit hash stands for the dropped columns, so that their long texts are
    not exchanged.  Rows travel by locality and day, as band summaries do, so
    matching the two needs no further exchange.
    """
    leads = (*short, *extended)
    graded = forecasts.where(F.col("lead_day").isin(*leads))
    # A hash skips nulls, so it also takes in which columns are null.
    dropped = F.xxhash64(*(part for c in _UNGRADED for part in (F.col(c), F.col(c).isNull())))
    rows = graded.select(*SLOT_KEY, *GRADED_FORECAST_COLUMNS, dropped.alias("dropped")).repartition("locality", "day")
    return rows.distinct().select(
        horizon_of("lead_day", short, extended).alias("horizon"),
        "locality",
        "day",
        "lead_day",
        "band",
        *GRADED_FORECAST_COLUMNS,
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Forecast slots issued in more than one version, with their load window."""
    version = F.struct(*[F.col(c) for c in FORECAST_COLUMNS if c not in SLOT_KEY])
    per_version = forecasts.groupBy(*SLOT_KEY, version.alias("v")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_at").alias("first"),
        F.max("loaded_at").alias("last"),
    )
    return (
        per_version.groupBy(*SLOT_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("stored_rows"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .where(F.col("versions") >= 2)
    )
