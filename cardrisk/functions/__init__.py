"""Column expressions: pure, JVM-side, inside whole-stage code generation."""

from cardrisk.functions.features import (
    age_group,
    age_years,
    amount_log,
    full_name,
    weekend_flag,
    whole_age_years,
)
from cardrisk.functions.geo import haversine_km
from cardrisk.functions.time import (
    day_name,
    day_of_week_monday0,
    day_of_week_sunday0,
    hour_key,
    hour_start,
    minutes_between,
    month_name,
    parse_date,
    parse_event_time,
)

__all__ = [
    "age_group",
    "age_years",
    "amount_log",
    "day_name",
    "day_of_week_monday0",
    "day_of_week_sunday0",
    "full_name",
    "haversine_km",
    "hour_key",
    "hour_start",
    "minutes_between",
    "month_name",
    "parse_date",
    "parse_event_time",
    "weekend_flag",
    "whole_age_years",
]
