"""Advisory tags and pump run time explaining an irrigation decision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agrospark.functions.expr import col

# Pump run time per millimetre of water.
MINUTES_PER_MM = 10.0


def advisory_tags(eto, vpd, moisture, soil_temp, decision_on, volume) -> Column:
    """Ordered tags; a value between bands or a null input adds no tag.

    ETo: high_eto above 4, low_eto below 2. VPD: high_vpd above 0.35, low_vpd
    below 0.15. Moisture: dry below 45, wet above 65, optimal from 50 to 60.
    Soil: cold below 8, hot above 18. Decision: no_irrigation when OFF, else
    heavy above 8 mm, moderate above 4 mm, light otherwise.
    """
    e, v, m, s, on, vol = col(eto), col(vpd), col(moisture), col(soil_temp), col(decision_on), col(volume)
    tags = F.array(
        F.when(e > 4, F.lit("high_eto")).when(e < 2, F.lit("low_eto")),
        F.when(v > 0.35, F.lit("high_vpd")).when(v < 0.15, F.lit("low_vpd")),
        F.when(m < 45, F.lit("dry")).when(m > 65, F.lit("wet")).when(m.between(50, 60), F.lit("optimal")),
        F.when(s < 8, F.lit("cold")).when(s > 18, F.lit("hot")),
        F.when(~on, F.lit("no_irrigation")).when(vol > 8, F.lit("heavy")).when(vol > 4, F.lit("moderate"))
        .when(on, F.lit("light")))
    return F.array_compact(tags)


def run_minutes(volume, minutes_per_mm: float = MINUTES_PER_MM) -> Column:
    return col(volume) * F.lit(minutes_per_mm)
