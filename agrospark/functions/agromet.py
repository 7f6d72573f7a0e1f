"""Agro-meteorological formulas as native column expressions.

Extraterrestrial radiation follows FAO-56 (Allen et al. 1998, eq. 21-25),
reference evapotranspiration the Hargreaves-Samani (1985) form, and the
vapour pressure deficit the Tetens saturation curve. ``J`` is the day of year
and the year length stays 365 in leap years.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrospark.functions.expr import col, nonneg

# Solar constant in MJ/m2/min and the FAO-56 ETo radiation conversion (MJ to mm).
SOLAR_CONSTANT = 0.082
RADIATION_TO_MM = 0.408


def extraterrestrial_radiation(lat, date) -> Column:
    """Ra in MJ/m2/day from latitude in degrees and a date; null in, null out."""
    phi = F.radians(col(lat))
    j = F.dayofyear(col(date)).cast("double")
    angle = F.lit(2 * math.pi) * j / F.lit(365.0)
    delta = F.lit(0.409) * F.sin(angle - F.lit(1.39))
    dr = F.lit(1.0) + F.lit(0.033) * F.cos(angle)
    arg = -F.tan(phi) * F.tan(delta)
    arg = F.when(arg > 1.0, F.lit(1.0)).when(arg < -1.0, F.lit(-1.0)).otherwise(arg)
    omega = F.acos(arg)
    ra = (F.lit(1440.0 / math.pi) * F.lit(SOLAR_CONSTANT) * dr
          * (omega * F.sin(phi) * F.sin(delta) + F.cos(phi) * F.cos(delta) * F.sin(omega)))
    return nonneg(ra)


def hargreaves_eto(tmin, tmax, tmean, ra, ra_factor: float = 1.0) -> Column:
    """max(0, 0.0023 (tmean + 17.8) sqrt(max(0, tmax - tmin)) ra_factor Ra).

    ``ra_factor=0.408`` converts Ra to mm of water, giving ETo in mm/day.
    """
    spread = nonneg(col(tmax) - col(tmin))
    eto = F.lit(0.0023) * (col(tmean) + F.lit(17.8)) * F.sqrt(spread) * col(ra)
    if ra_factor != 1.0:
        eto = eto * F.lit(ra_factor)
    return nonneg(eto)


def vapour_pressure_deficit(temp, rh) -> Column:
    """es - ea in kPa with es = 0.6108 exp(17.27 T / (T + 237.3)), floored at 0."""
    t = col(temp)
    es = F.lit(0.6108) * F.exp(F.try_divide(F.lit(17.27) * t, t + F.lit(237.3)))
    return nonneg(es - es * col(rh) / F.lit(100.0))
