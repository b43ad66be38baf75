"""Scalar rules of forecast verification, as native Column expressions.

Every rule here is a `when` chain or string function evaluated inside the JVM,
so plans that use them stay in whole-stage code generation; no Python UDF is
involved.  Bounds are module constants so callers can see (and tests can pin)
the exact values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 6-hour band labels, by the hour of day they start at.
BANDS_6H = ("00-06", "06-12", "12-18", "18-24")
# 12-hour band labels; the first covers the two morning 6-hour bands.
BANDS_12H = ("00-12", "12-24")
MORNING_6H = ("00-06", "06-12")

# Observed rain classes: (class, lower bound, upper bound, upper bound inclusive).
RAIN_CLASSES = (
    (1, 0.0, 5.0, False),
    (2, 5.0, 15.0, False),
    (3, 15.0, 40.0, True),
)
RAIN_TOP_CLASS = 4  # anything above 40 mm

# Observed wind-speed classes in m/s: (class, lower bound inclusive, upper bound exclusive).
WIND_CLASSES = (
    (1, 0.0, 0.5),
    (2, 0.5, 4.0),
    (3, 4.0, 8.0),
    (4, 8.0, 14.0),
)
WIND_TOP_CLASS = 5  # 14 m/s and above

# Compass sectors of the wind bearing in degrees: (sector, low, high, high inclusive).
# Sector 1 wraps around north: at most 11.25 or at least 348.76.  The bounds keep
# the published scale as it is, with its 0.01-degree gaps, sector 8 ending at
# 169.75, sector 9 starting at 169.76 and sector 12 open at 258.75.
WIND_SECTORS = (
    (2, 11.26, 33.75, True),
    (3, 33.76, 56.25, True),
    (4, 56.26, 78.75, True),
    (5, 78.76, 101.25, True),
    (6, 101.26, 123.75, True),
    (7, 123.76, 146.25, True),
    (8, 146.26, 169.75, True),
    (9, 169.76, 191.25, True),
    (10, 191.26, 213.75, True),
    (11, 213.76, 236.25, True),
    (12, 236.26, 258.75, False),
    (13, 258.76, 281.25, True),
    (14, 281.26, 303.75, True),
    (15, 303.76, 326.25, True),
    (16, 326.26, 348.75, True),
)
NORTH_SECTOR = (1, 11.25, 348.76)

# Temperature grade tolerances in degrees: error <= 1 grades 3, <= 3 grades 2.
TEMP_TOLERANCES = ((1.0, 3), (3.0, 2))
# Forecast codes and temperatures use -1 for "not available".
UNAVAILABLE = -1

# Number of 15-minute slots in a 6-hour band: band rain is 24 x mean slot rain.
SLOTS_PER_BAND = 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL and -0.0 becomes 0.0; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c + F.lit(0.0))


def narrow32(c: Column | str) -> Column:
    """Round a double to the nearest 32-bit float and widen it back to double."""
    return _col(c).cast("float").cast("double")


def band_6h(ts: Column | str) -> Column:
    """6-hour band label of a timestamp's hour of day."""
    h = F.hour(_col(ts))
    return (
        F.when(h < 6, F.lit(BANDS_6H[0]))
        .when(h < 12, F.lit(BANDS_6H[1]))
        .when(h < 18, F.lit(BANDS_6H[2]))
        .otherwise(F.lit(BANDS_6H[3]))
    )


def band_12h(band: Column | str) -> Column:
    """12-hour label of a 6-hour label; anything but the morning bands is afternoon."""
    b = _col(band)
    return F.when(b.isin(*MORNING_6H), F.lit(BANDS_12H[0])).otherwise(F.lit(BANDS_12H[1]))


def _valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (x >= 0)


def rain_class(mm: Column | str) -> Column:
    """Rain amount (mm) to class 1-4; negative, NaN or NULL gives NULL."""
    x = _col(mm)
    out = None
    for cls, lo, hi, hi_incl in RAIN_CLASSES:
        cond = (x >= lo) & ((x <= hi) if hi_incl else (x < hi))
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    out = out.when(x > RAIN_CLASSES[-1][2], F.lit(RAIN_TOP_CLASS))
    return F.when(_valid(x), out).cast("int")


def wind_class(ms: Column | str) -> Column:
    """Wind speed (m/s) to class 1-5; negative, NaN or NULL gives NULL."""
    x = _col(ms)
    out = None
    for cls, lo, hi in WIND_CLASSES:
        cond = (x >= lo) & (x < hi)
        out = F.when(cond, F.lit(cls)) if out is None else out.when(cond, F.lit(cls))
    out = out.when(x >= WIND_CLASSES[-1][2], F.lit(WIND_TOP_CLASS))
    return F.when(_valid(x), out).cast("int")


def wind_sector(deg: Column | str, circular: bool = False) -> Column:
    """Bearing (degrees) to compass sector 1-16; NaN, NULL or a gap gives NULL, a negative bearing north.

    With ``circular=True`` the bearing is wrapped into [0, 360) and cut into even
    22.5-degree sectors centred on north, without gaps.
    """
    x = _col(deg)
    if circular:
        w = F.pmod(x + F.lit(11.25), F.lit(360.0))
        return F.when(x.isNotNull() & ~F.isnan(x), (F.floor(w / 22.5) + 1)).cast("int")
    north, north_hi, north_lo = NORTH_SECTOR
    out = F.when((x <= north_hi) | (x >= north_lo), F.lit(north))
    for sector, lo, hi, hi_incl in WIND_SECTORS:
        cond = (x >= lo) & ((x <= hi) if hi_incl else (x < hi))
        out = out.when(cond, F.lit(sector))
    return F.when(~F.isnan(x), out).cast("int")


def ordinal_grade(observed: Column | str, forecast: Column | str, wrap: int | None = None) -> Column:
    """Grade of an ordinal forecast: 3 equal, 2 one class apart, 1 otherwise.

    NULL when either side is NULL or -1.  ``wrap`` (e.g. 16 for compass sectors)
    makes the scale circular, so the first and last classes are neighbours.
    """
    o, f = _col(observed), _col(forecast)
    d = F.abs(o - f)
    if wrap is not None:
        d = F.least(d, F.lit(wrap) - d)
    missing = o.isNull() | f.isNull() | (o == UNAVAILABLE) | (f == UNAVAILABLE)
    return (
        F.when(missing, F.lit(None))
        .when(d == 0, F.lit(3))
        .when(d == 1, F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def temperature_grade(observed: Column | str, forecast: Column | str, sentinel: float | None = UNAVAILABLE) -> Column:
    """Grade of a temperature forecast by absolute error: <= 1 gives 3, <= 3 gives 2, else 1.

    NULL when either side is NULL or equals ``sentinel`` (-1 by default, so a
    real reading of exactly -1 counts as missing); ``sentinel=None`` disables it.
    """
    o, f = _col(observed), _col(forecast)
    missing = o.isNull() | f.isNull() | F.isnan(o.cast("double"))
    if sentinel is not None:
        missing = missing | (o == sentinel) | (f == sentinel)
    err = F.abs(o.cast("double") - f.cast("double"))
    (t3, g3), (t2, g2) = TEMP_TOLERANCES
    return (
        F.when(missing, F.lit(None))
        .when(err <= t3, F.lit(g3))
        .when(err <= t2, F.lit(g2))
        .otherwise(F.lit(1))
        .cast("int")
    )


def station_locality(name: Column | str) -> Column:
    """Registry station name to its locality.

    Every space-prefixed parenthesised group is removed, then the text is
    lower-cased; nothing is trimmed.  'Foo (Nord)' gives 'foo', 'Foo(Nord)'
    gives 'foo(nord)'.
    """
    return F.lower(F.regexp_replace(_col(name), r" \([^()]*\)", ""))


def forecast_locality(name: Column | str) -> Column:
    """Bulletin locality name to the join key: lower-cased, not trimmed."""
    return F.lower(_col(name))


def rain_estimate(prediction: Column | str, scale: float = 24.0, threshold: float = 1.0) -> Column:
    """Post-process a rain model prediction.

    t = scale x max(prediction, 0); the estimate is 0 when t < threshold and t
    otherwise.  NULL stays NULL (``greatest`` alone would skip it).
    """
    p = _col(prediction)
    t = F.lit(scale) * F.greatest(p, F.lit(0.0))
    return F.when(p.isNull(), F.lit(None)).when(t < threshold, F.lit(0.0)).otherwise(t).cast("double")
