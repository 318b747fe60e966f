"""Account lookups: natural account, descriptions and segment labels.

The natural account is the segment a chart flags as the account; its value's
description in the chart's value set is the account description shown in every
extract.  All lookups here are joins on the account dimension and grow with
the number of accounts, not with the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.sources.configs import SEGMENTS


def chart_positions(ledgers: DataFrame) -> DataFrame:
    """``(chart_of_accounts_id, segment_num)``: the natural-account position per chart.

    All ledgers of a chart agree on it; the smallest is taken so that the
    result is deterministic even if they do not.
    """
    return (ledgers.groupBy("chart_of_accounts_id")
            .agg(F.min("account_segment_num").cast("int").alias("segment_num")))


def natural_account_values(accounts: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Every account of a chart that has a ledger, with its natural account value."""
    seg_array = F.array(*[F.col(f"segment{i}") for i in SEGMENTS])
    return (accounts.join(chart_positions(ledgers), "chart_of_accounts_id")
            .select("code_combination_id", "chart_of_accounts_id", "segment_num",
                    F.when(F.col("segment_num").between(1, 9),
                           F.element_at(seg_array, F.col("segment_num")))
                    .alias("natural_account")))


def value_descriptions(segment_values: DataFrame, language: str = "US") -> DataFrame:
    """One description per (chart, segment, value) in one language.

    The smallest non-NULL description wins when a value appears in several
    value sets, so the lookup never multiplies the rows it is joined to.
    """
    return (segment_values.filter(F.col("language") == F.lit(language))
            .groupBy("chart_of_accounts_id", "segment_num", "flex_value")
            .agg(F.min("description").alias("accountdescription")))


def table_value_descriptions(value_tables) -> DataFrame | None:
    """One lookup from table-validated value sets.

    ``value_tables`` are DataFrames with ``chart_of_accounts_id, segment_num,
    flex_value`` and, when the table has one, ``description``; a table
    without a description column describes its values as NULL.
    """
    parts = []
    for vt in value_tables:
        desc = F.col("description") if "description" in vt.columns else F.lit(None)
        parts.append(vt.select("chart_of_accounts_id", "segment_num", "flex_value",
                               desc.cast("string").alias("accountdescription")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_accounts(naturals: DataFrame, segment_values: DataFrame,
                      language: str = "US", value_tables=()) -> DataFrame:
    """Add ``accountdescription`` to rows carrying chart, segment_num and natural_account.

    Values described in a table-validated value set (``value_tables``) are
    looked up there as well; the smallest non-NULL description wins.
    """
    desc = value_descriptions(segment_values, language)
    extra = table_value_descriptions(value_tables)
    if extra is not None:
        desc = (desc.unionByName(extra)
                .groupBy("chart_of_accounts_id", "segment_num", "flex_value")
                .agg(F.min("accountdescription").alias("accountdescription")))
    return naturals.join(
        desc,
        (naturals["chart_of_accounts_id"] == desc["chart_of_accounts_id"])
        & (naturals["segment_num"] == desc["segment_num"])
        & (naturals["natural_account"] == desc["flex_value"]),
        "left",
    ).select(naturals["*"], desc["accountdescription"])


def segment_descriptions(accounts: DataFrame, segment_values: DataFrame,
                         value_tables: dict[tuple[int, int], DataFrame] | None = None,
                         language: str = "US") -> DataFrame:
    """Every filled segment of every account with its value's description.

    ``value_tables`` maps a (chart, segment number) to the table that validates
    it instead of a value set: ``flex_value`` and, where it has them,
    ``language`` and ``description``.  Such a segment is described by its table
    alone.  Of several descriptions the smallest counts.
    """
    value_tables = value_tables or {}
    own = F.lit(False)
    parts = []
    for (chart, number), table in value_tables.items():
        own = own | ((F.col("chart_of_accounts_id") == chart) & (F.col("segment_num") == number))
        if "language" in table.columns:
            table = table.filter(F.col("language") == F.lit(language))
        parts.append(table.withColumns({"chart_of_accounts_id": F.lit(chart).cast("bigint"),
                                        "segment_num": F.lit(number)}))
    known = value_descriptions(segment_values.filter(~own), language)
    tables = table_value_descriptions(parts)
    if tables is not None:
        known = known.unionByName(
            tables.groupBy("chart_of_accounts_id", "segment_num", "flex_value")
            .agg(F.min("accountdescription").alias("accountdescription")))
    filled = accounts.select(
        "code_combination_id", "chart_of_accounts_id",
        F.posexplode(F.array(*[F.col(f"segment{i}") for i in SEGMENTS])).alias("at", "flex_value")
    ).filter("flex_value is not null").withColumn("segment_num", F.col("at") + 1)
    return filled.join(known, ["chart_of_accounts_id", "segment_num", "flex_value"], "left").select(
        "code_combination_id", "segment_num", F.col("flex_value").alias("segment_value"),
        F.col("accountdescription").alias("description"))


def account_descriptions(accounts: DataFrame, ledgers: DataFrame, segment_values: DataFrame,
                         language: str = "US") -> DataFrame:
    """Natural account and description of every account whose chart has a ledger."""
    return describe_accounts(natural_account_values(accounts, ledgers), segment_values, language)


def account_dimension(accounts: DataFrame, ledgers: DataFrame, segment_values: DataFrame,
                      language: str = "US", value_table: DataFrame | None = None) -> DataFrame:
    """Accounts with segments, type, flags, natural account and description.

    This is the dimension every extract joins its facts to, after filtering it
    to the extract's scope.  With a ``value_table`` (``value`` and, where it has
    them, ``language`` and ``description``) that table alone describes accounts.
    """
    seg_array = F.array(*[F.col(f"segment{i}") for i in SEGMENTS])
    naturals = (accounts.join(chart_positions(ledgers), "chart_of_accounts_id")
                .withColumn("natural_account",
                            F.when(F.col("segment_num").between(1, 9),
                                   F.element_at(seg_array, F.col("segment_num")))))
    if value_table is None:
        return describe_accounts(naturals, segment_values, language)
    if "language" in value_table.columns:
        value_table = value_table.filter(F.col("language") == F.lit(language))
    text = F.col("description") if "description" in value_table.columns else F.lit(None)
    known = value_table.groupBy(F.col("value").alias("natural_account")).agg(
        F.min(F.nullif(text.cast("string"), F.lit(""))).alias("accountdescription"))
    return naturals.join(known, "natural_account", "left")


def segment_label(name) -> "F.Column":
    """Lower case without spaces or symbols; ``Company`` becomes ``companycode``."""
    cleaned = F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")
    return F.when(cleaned == "company", F.lit("companycode")).otherwise(cleaned)


def segment_catalog(ledgers: DataFrame, segment_names: DataFrame,
                    max_segment: int = 4) -> DataFrame:
    """Display labels of segments 1..``max_segment`` of each ledger's chart.

    ``segment_names`` holds each chart's own names.  A segment that its chart
    does not name is left out.
    """
    names = segment_names.filter(F.col("segment_num") <= max_segment).select(
        "chart_of_accounts_id", F.col("segment_num").cast("int").alias("segment_num"),
        "segment_name")
    return (ledgers.select("ledger_id", "chart_of_accounts_id")
            .join(names, "chart_of_accounts_id")
            .select("ledger_id", "chart_of_accounts_id", "segment_num", "segment_name",
                    segment_label(F.col("segment_name")).alias("label")))
