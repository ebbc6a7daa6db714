"""Column expressions used across the builders."""

from matchmart.functions.dates import (
    calendar_parts,
    days_late,
    normalize_date,
    parse_date,
    parse_feed_date,
    utc_date,
)
from matchmart.functions.names import fold_name, full_name, full_name_strict, name_key

__all__ = [
    "calendar_parts", "days_late", "normalize_date", "parse_date", "parse_feed_date",
    "utc_date", "fold_name", "full_name", "full_name_strict", "name_key",
    
]
