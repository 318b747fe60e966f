"""Field cleaning used when extract lines are written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Width of the account description field in extract lines.
DESCRIPTION_WIDTH = 50

# Characters kept by strip_special: letters and decimal digits of any script,
# the ASCII space and the apostrophe.
_SPECIAL = "[^\\p{L}\\p{Nd}' ]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_zeros(c) -> Column:
    """Remove leading zeros; a value of zeros only gives '0'; NULL stays NULL."""
    return F.regexp_replace(_col(c), F.lit("^0+(?=.)"), F.lit(""))


def strip_special(c) -> Column:
    """Keep letters, digits, spaces and apostrophes; NULL stays NULL."""
    return F.regexp_replace(_col(c), F.lit(_SPECIAL), F.lit(""))


def fixed_width(c, width: int = DESCRIPTION_WIDTH) -> Column:
    """Cut or right-pad to ``width`` characters; NULL or '' gives NULL."""
    v = F.nullif(_col(c), F.lit(""))
    return F.rpad(v, width, " ")


def fixed_description(c, clean: bool = False, width: int = DESCRIPTION_WIDTH) -> Column:
    """The description field of an extract line, optionally cleaned first."""
    v = strip_special(c) if clean else _col(c)
    return fixed_width(v, width)


def one_line(c) -> Column:
    """Replace tabs, carriage returns and newlines by spaces."""
    return F.regexp_replace(_col(c), F.lit("[\t\r\n]"), F.lit(" "))
