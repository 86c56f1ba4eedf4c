"""Time-decay value shared by the decayed history and popularity rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the decay curve: value = max(0, A / sqrt(x) + B * exp(-C * x) - D) * quotient.
DECAY_A = 25000.0
DECAY_B = 150000.0
DECAY_C = 0.2
DECAY_D = 1000.0


def decay_curve(gap_days: Column) -> Column:
    """``max(0, 25000 / sqrt(x) + 150000 * exp(-0.2 x) - 1000)`` with ``x = max(gap, 1)``."""
    x = F.greatest(gap_days, F.lit(1)).cast("double")
    return F.greatest(F.lit(0.0), F.lit(DECAY_A) / F.sqrt(x) + F.lit(DECAY_B) * F.exp(-F.lit(DECAY_C) * x) - F.lit(DECAY_D))
