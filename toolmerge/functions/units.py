"""Unit conversion for sizes given in the row's own unit system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Millimetres per inch.
MM_PER_INCH = 25.4

#: The one unit text that is converted; ``Inches``, ``inch`` and NULL are not.
INCHES = "inches"


def to_millimetres(value: Column, unit: Column) -> Column:
    """``value`` x 25.4 when ``unit`` is exactly ``inches``, else ``value``."""
    return F.when(unit == F.lit(INCHES), value * F.lit(MM_PER_INCH)).otherwise(value)
