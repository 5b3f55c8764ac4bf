"""Column expressions shared by the analyses."""

from patronage.functions.bands import band_labels, bucket_label
from patronage.functions.numeric import (
    int_div,
    money,
    percent_half_up,
    ratio_round_half_away,
    share_percent,
)
from patronage.functions.text import (
    delivery_status,
    is_cancelled,
    is_delivered,
    is_pending,
    parse_km,
    parse_dirty,
    parse_minutes,
    parse_pickup,
    present,
)
from patronage.functions.time import (
    anchored_week_start,
    as_date,
    minute_number,
    minutes_between,
    month_range,
    month_start,
    time_bucket,
    week_friday_label,
    weekday_name,
    year_range,
)

__all__ = [
    "anchored_week_start",
    "as_date",
    "band_labels",
    "bucket_label",
    "delivery_status",
    "int_div",
    "is_cancelled",
    "is_delivered",
    "is_pending",
    "minute_number",
    "minutes_between",
    "money",
    "month_range",
    "month_start",
    "parse_dirty",
    "parse_km",
    "parse_minutes",
    "parse_pickup",
    "percent_half_up",
    "present",
    "ratio_round_half_away",
    "share_percent",
    "time_bucket",
    "week_friday_label",
    "weekday_name",
    "year_range",
]
