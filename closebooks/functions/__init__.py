"""Column functions: predicates, field cleaning and masks."""

from closebooks.functions.formats import (
    DATE_MASKS,
    compact_timestamp,
    format_amount,
    format_date,
    month_name,
    period_label,
)
from closebooks.functions.predicates import (
    drop_zero,
    optional_eq,
    optional_range,
    segment_in_range,
    segment_not_excluded,
    split_list,
    up_to_day,
    up_to_midnight,
)
from closebooks.functions.text import (
    fixed_description,
    fixed_width,
    one_line,
    strip_special,
    strip_zeros,
)

__all__ = [
    "DATE_MASKS", "compact_timestamp", "format_amount", "format_date", "month_name",
    "period_label", "drop_zero", "optional_eq", "optional_range", "segment_in_range",
    "segment_not_excluded", "split_list", "up_to_day", "up_to_midnight", "fixed_description",
    "fixed_width", "one_line", "strip_special", "strip_zeros",
]
