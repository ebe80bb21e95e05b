"""Column expressions shared by the jobs."""

from eventide.functions.columns import (
    day_of_instant,
    delay_ms,
    epoch_ms_to_timestamp,
    floor_div,
    floor_to,
    utc_day_of_ms,
)
from eventide.functions.fibonacci import fibonacci, fibonacci_label
from eventide.functions.summary_json import summary_json

__all__ = [
    "day_of_instant",
    "delay_ms",
    "epoch_ms_to_timestamp",
    "floor_div",
    "floor_to",
    "utc_day_of_ms",
    "fibonacci",
    "fibonacci_label",
    "summary_json",
]
