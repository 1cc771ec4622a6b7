"""Column expressions shared by the jobs."""

from slicewise.functions.numbers import (
    DEFAULT_PRICE,
    DEFAULT_PRICES,
    LIST_PRICES,
    PAY_PER_KM,
    metres,
    mileage_pay,
    pizza_price,
    round_ratio,
)
from slicewise.functions.text import (
    clean_text,
    id_from_text,
    id_list,
    is_missing_text,
    missing_spelling,
    strip_spaces_and_tabs,
    strip_white_space,
)
from slicewise.functions.time import (
    anchored_period_start,
    date_literal,
    minute_gap,
    minute_index,
    sunday_on_or_before,
    sunday_week_of_year,
    sunday_weeks_between,
)

__all__ = [
    "DEFAULT_PRICE", "DEFAULT_PRICES", "LIST_PRICES", "PAY_PER_KM",
    "anchored_period_start", "clean_text", "date_literal",
    "id_from_text", "id_list", "is_missing_text", "metres", "mileage_pay",
    "minute_gap", "minute_index", "missing_spelling", "pizza_price", "round_ratio",
    "strip_spaces_and_tabs", "strip_white_space", "sunday_on_or_before", "sunday_week_of_year",
    "sunday_weeks_between",
]
