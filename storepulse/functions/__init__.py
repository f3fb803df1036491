"""Column functions shared by the operators: strict date parsing and exact money."""

from storepulse.functions.dates import (
    DAY_FIRST_PATTERN,
    loaded_after_days,
    midnight_utc,
    parse_date,
    parse_day_first,
    unix_day_of,
    utc_date_of,
)
from storepulse.functions.money import (
    AMOUNT_TYPE,
    exact_sum,
    is_nan,
    is_present_amount,
    mean_cents,
    round_cents,
    sum_cents,
    to_exact,
)

__all__ = [
    "AMOUNT_TYPE",
    "DAY_FIRST_PATTERN",
    "exact_sum",
    "is_nan",
    "is_present_amount",
    "loaded_after_days",
    "mean_cents",
    "midnight_utc",
    "parse_date",
    "parse_day_first",
    "round_cents",
    "sum_cents",
    "to_exact",
    "unix_day_of",
    "utc_date_of",
]
