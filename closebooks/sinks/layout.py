"""Output layouts: which columns an extract line shows, in which order.

The typed extract keeps raw segment values; the layout applies the selection
(numeric position order, labels, strip-zeros and strip-special cleaning,
constant text columns) and the optional ledger and period-end columns.
Cleaning runs after grouping, so values differing only in leading zeros stay
separate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.text import strip_special, strip_zeros
from closebooks.sources.configs import ExtractConfig, Selection

CCY_COLUMNS = ["ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]


def selection_column(sel: Selection) -> Column:
    if sel.is_constant:
        return F.lit(sel.text).cast("string").alias(sel.label)
    c = F.col(sel.source)
    if sel.strip_zeros:
        c = strip_zeros(c)
    if sel.strip_special:
        c = strip_special(c)
    return c.alias(sel.label)


def layout_columns(config: ExtractConfig, df_columns: list[str]) -> list[Column]:
    """Columns of an account extract line in order: selection, [ledger],
    accountdescription, fiscal year, period, [period end], currencies."""
    cols = [selection_column(s) for s in config.ordered_selection()]
    if config.show_ledger:
        cols.append(F.col("ledger_id").cast("string").alias("ledger"))
    cols.append(F.col("accountdescription"))
    for c in ("fiscalyear", "period"):
        if c in df_columns:
            cols.append(F.col(c))
    if config.show_period_end and "periodenddate" in df_columns:
        cols.append(F.col("periodenddate"))
    cols += [F.col(c) for c in CCY_COLUMNS]
    return cols


def apply_layout(df: DataFrame, config: ExtractConfig) -> DataFrame:
    """Layout columns plus ``ledger_id`` and ``period_name`` for routing."""
    keep = [F.col(c) for c in ("ledger_id", "period_name") if c in df.columns]
    return df.select(*keep, *layout_columns(config, df.columns))
