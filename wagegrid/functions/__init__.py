"""Column expressions shared by the operators."""

from wagegrid.functions.columns import (
    UUID_PATTERN,
    floor_div,
    month_start,
    name_key,
    normalise_uuid,
    price_hours,
    trim_blanks,
    trunc_div,
)

__all__ = [
    "UUID_PATTERN",
    "floor_div",
    "month_start",
    "name_key",
    "normalise_uuid",
    "price_hours",
    "trim_blanks",
    "trunc_div",
]
