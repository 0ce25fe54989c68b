"""Column expressions shared by the builders and analyses."""

from playmart.functions.columns import (
    epoch_ntz,
    date_parts,
    epoch_ms_to_start_time,
    epoch_ms_to_timestamp_ms,
    int_div,
    region_code,
    seconds_between,
    utc_date,
    utc_hour,
    utf8_width,
    weekday_sunday0,
)

__all__ = [
    "epoch_ntz", "date_parts", "epoch_ms_to_start_time", "epoch_ms_to_timestamp_ms",
    "int_div", "region_code", "seconds_between", "utc_date", "utc_hour", "utf8_width",
    "weekday_sunday0",
]
