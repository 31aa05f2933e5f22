"""Column expressions shared by the jobs; all run inside the JVM."""

from adlytics.functions.text import first_char, split_tokens, tuple_text
from adlytics.functions.time import (
    epoch_day_string,
    floor_to_multiple,
    is_integer_text,
    utc_datetime_string,
)

__all__ = [
    "epoch_day_string",
    "first_char",
    "floor_to_multiple",
    "is_integer_text",
    "split_tokens",
    "tuple_text",
    "utc_datetime_string",
]
