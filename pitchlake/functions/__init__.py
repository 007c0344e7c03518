"""Column-level helpers: surrogate keys, UTC time handling, text normalization."""

from pitchlake.functions.keys import NULL_KEY_TOKEN, surrogate_key
from pitchlake.functions.time import (
    days_between,
    path_part,
    path_date,
    utc_date,
    utc_wall_clock,
)
from pitchlake.functions.text import decimal_or_null, normalize_name

__all__ = [
    "NULL_KEY_TOKEN",
    "surrogate_key",
    "days_between",
    "path_part",
    "path_date",
    "utc_date",
    "utc_wall_clock",
    "decimal_or_null",
    "normalize_name",
]
