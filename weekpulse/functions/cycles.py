"""Circular statistics for the phase and concentration of events within a repeating period."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_resultant_length(seconds: Column, period_s: int) -> Column:
    """Aggregate times to their phase concentration, from 0 (evenly spread) to 1 (single phase)."""
    angle = _angle(seconds, period_s)
    return F.hypot(F.avg(F.sin(angle)), F.avg(F.cos(angle)))


def mean_phase(seconds: Column, period_s: int) -> Column:
    """Aggregate times to their circular mean, in seconds from the start of the period."""
    angle = _angle(seconds, period_s)
    mean_angle = F.atan2(F.sum(F.sin(angle)), F.sum(F.cos(angle)))
    return F.pmod(mean_angle / math.tau * period_s, F.lit(period_s))


def _angle(seconds: Column, period_s: int) -> Column:
    return F.pmod(seconds, F.lit(period_s)) * (math.tau / period_s)
