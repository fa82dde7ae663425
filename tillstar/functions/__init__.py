"""Column builders. Each returns a JVM-side expression over whole tables."""

from tillstar.functions.calendar import (
    calendar_columns,
    clock_columns,
    clock_text,
    date_key,
    day_period,
    return_flag,
    time_key,
    truncate_to_day,
    weekday_number,
    year_month,
)
from tillstar.functions.numeric import (
    decimal_cast,
    integer_cast,
    line_amount,
    money,
    revenue,
)
from tillstar.functions.text import (
    SURROGATE_NULL,
    hash_fields,
    iso_second_text,
    money_text,
    normalize_text,
    plain_number_text,
    surrogate_key,
)

__all__ = [
    "SURROGATE_NULL",
    "calendar_columns",
    "clock_columns",
    "clock_text",
    "date_key",
    "day_period",
    "decimal_cast",
    "hash_fields",
    "integer_cast",
    "iso_second_text",
    "line_amount",
    "money",
    "money_text",
    "normalize_text",
    "plain_number_text",
    "return_flag",
    "revenue",
    "surrogate_key",
    "time_key",
    "truncate_to_day",
    "weekday_number",
    "year_month",
]
