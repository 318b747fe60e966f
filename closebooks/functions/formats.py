"""Number and date masks of the extract files.

``format_amount`` renders a number like the masks of the extract programs:
right-aligned in ``digits + scale + 2`` characters, a floating minus, no zero
before the decimal point and ``#`` over the whole field when the integer part
has more than ``digits`` digits.  Spark's ``to_char`` differs on all of these,
so the mask is built from a decimal cast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Date masks offered by the extracts, as Spark datetime patterns.
DATE_MASKS = {
    "MM/DD/YYYY": "MM/dd/yyyy",
    "MMDDYYYY": "MMddyyyy",
    "DD/MM/YYYY": "dd/MM/yyyy",
    "DDMMYYYY": "ddMMyyyy",
}

#: Mask of the account extracts and the default of the rate extract.
ACCOUNT_DATE_MASK = "MM/DD/YYYY"
RATE_DATE_MASK = "DD/MM/YYYY"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_amount(c, digits: int, scale: int) -> Column:
    """Render ``c`` with mask ``digits.scale``; NULL stays NULL."""
    width = digits + scale + 2
    rounded = F.round(_col(c).cast("decimal(38,18)"), scale).cast(f"decimal(38,{scale})")
    text = F.regexp_replace(rounded.cast("string"), "^(-?)0\\.", "$1.")
    too_long = F.abs(rounded) >= F.lit(10 ** digits).cast(f"decimal({digits + 1},0)")
    return F.when(too_long, F.lit("#" * width)).otherwise(F.lpad(text, width, " "))


def format_date(c, mask: str = ACCOUNT_DATE_MASK) -> Column:
    """Render a date with one of ``DATE_MASKS``."""
    if mask not in DATE_MASKS:
        raise ValueError(f"unknown date mask {mask!r}; offered: {sorted(DATE_MASKS)}")
    return F.date_format(_col(c), DATE_MASKS[mask])


def period_label(c) -> Column:
    """Period number as at least two digits."""
    return F.format_string("%02d", _col(c))


def month_name(c) -> Column:
    """A date as an ERP monthly period name, e.g. ``Dec-24``."""
    return F.date_format(_col(c), "MMM-yy")


def run_time(moment: datetime) -> Column:
    """A run time as given, whatever the time zone of the machine or session."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def compact_timestamp(c) -> Column:
    """``yyyyMMddHHmmss`` on a 24-hour clock, used in file names and batch ids."""
    return F.date_format(_col(c), "yyyyMMddHHmmss")
