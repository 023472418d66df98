"""Column expressions used by the reports: time parts, elapsed units, division."""

from tripkit.functions.arith import int_div, safe_divide
from tripkit.functions.time import (
    elapsed_days,
    elapsed_seconds,
    elapsed_years,
    instant_to_wall_clock,
    month_name,
    month_number,
    pickup_hour,
)

__all__ = [
    "elapsed_days",
    "elapsed_seconds",
    "elapsed_years",
    "instant_to_wall_clock",
    "int_div",
    "month_name",
    "month_number",
    "pickup_hour",
    "safe_divide",
]
