"""Column-level helpers: periods, numbers and identifier rules."""

from calibra.functions.numeric import (
    all_present_sum,
    is_finite,
    is_number_text,
    nan_to_null,
    parse_number,
    safe_ratio,
)
from calibra.functions.periods import (
    calendar,
    date_quarter_label,
    from_datenum,
    period_index,
    period_label,
    quarter_index,
    quarter_label,
    quarter_of,
    to_datenum,
    year_of,
)

__all__ = [
    "all_present_sum", "calendar", "date_quarter_label", "from_datenum", "is_finite",
    "is_number_text", "nan_to_null", "parse_number", "period_index", "period_label",
    "quarter_index", "quarter_label", "quarter_of", "safe_ratio", "to_datenum", "year_of",
]
