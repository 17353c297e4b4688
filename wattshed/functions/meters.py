"""Column expressions derived from meter IDs and electrical measurements."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, substring, when

REPORTING_INTERVAL = timedelta(minutes=5)


def region(meter_id: Column | str = "meter_id") -> Column:
    """Extract the region as the first character of the meter ID, without validating it."""
    return substring(meter_id, 1, 1).alias("region")


def expected_current(power: Column, voltage: Column) -> Column:
    """Compute the current in amperes drawn at ``power`` kW.

    Voltage is clamped to at least 1 V to avoid division by zero on a de-energised line.
    """
    return when(voltage.isNotNull(), power * 1000 / greatest(lit(1.0), voltage))


def expected_energy(power: Column, interval: timedelta = REPORTING_INTERVAL) -> Column:
    """Compute the energy in kWh consumed at constant ``power`` over one reporting interval."""
    return power * interval.total_seconds() / 3600
