"""Column-level functions: keys, money arithmetic, name comparison, calendar names."""

from starmart.functions.columns import (
    calendar_year, date_key, full_name, line_profit, line_profit_exact, name_key,
    null_safe_differs, ratio, week_start,
)

__all__ = [
    "calendar_year", "date_key", "full_name", "line_profit", "line_profit_exact", "name_key",
    "null_safe_differs", "ratio", "week_start",
]
