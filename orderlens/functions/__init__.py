"""Column expressions shared by all analyses."""

from orderlens.functions.expressions import (
    DAY_TIME_PATTERN,
    cents,
    exact_percent,
    format_amount,
    format_percent,
    half_away_ratio,
    line_value,
    month_index,
    month_start,
    money,
    parse_timestamp,
    rounded_cents_ratio,
)
