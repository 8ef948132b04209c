"""Column expressions: time bucketing, text parsing, formatting, seeded noise."""

from featurepulse.functions.time import (
    parse_event_time,
    utc_date,
    utc_hour,
    month_start,
    week_start,
)
from featurepulse.functions.numbers import parse_latency_text, usable_latency
from featurepulse.functions.sizes import readable_bytes
from featurepulse.functions.noise import seeded_half_normal_jitter

__all__ = [
    "parse_event_time",
    "utc_date",
    "utc_hour",
    "month_start",
    "week_start",
    "parse_latency_text",
    "usable_latency",
    "readable_bytes",
    "seeded_half_normal_jitter",
]
