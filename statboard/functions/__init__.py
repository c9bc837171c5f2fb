"""Column expressions used throughout the library."""

from statboard.functions.columns import (
    array_to_text,
    display_name,
    first_present,
    goal_value,
    strip_spaces,
    to_integer,
    to_number,
    truncate,
)

__all__ = [
    "array_to_text",
    "display_name",
    "first_present",
    "goal_value",
    "strip_spaces",
    "to_integer",
    "to_number",
    "truncate",
]
