"""Accounting tables: declared schemas and loading.

Every table is read with its declared schema, never inferred.  Money is
``decimal(20,4)``, rates ``decimal(20,12)``, timestamps carry no time zone.

Empty strings are turned into NULL on load, because the ERP stores ``''`` as
NULL.  The never-null key and status columns of a table (``period_name``,
``status``, ``currency_code`` ...) are left as they are so that filters on them
still reach the Parquet scan and partition pruning; an empty value there is a
data error that the quarantine jobs report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = "decimal(20,4)"
RATE = "decimal(20,12)"

#: Declared schema of each table, in file column order.
SCHEMAS: dict[str, str] = {
    "gl_ledgers": (
        "ledger_id bigint, name string, currency_code string, chart_of_accounts_id bigint, "
        "period_set_name string, accounted_period_type string, ledger_category_code string, "
        "account_segment_num int"),
    "gl_periods": (
        "period_set_name string, period_type string, period_name string, period_year int, "
        "period_num int, start_date date, end_date date, adjustment_period_flag string"),
    "gl_code_combinations": (
        "code_combination_id bigint, chart_of_accounts_id bigint, "
        + ", ".join(f"segment{i} string" for i in range(1, 10))
        + ", concatenated_segments string, account_type string, enabled_flag string"),
    "gl_segment_values": (
        "chart_of_accounts_id bigint, segment_num int, flex_value_set_id bigint, flex_value string, "
        "language string, summary_flag string, enabled_flag string, description string"),
    "gl_daily_rates": (
        "from_currency string, to_currency string, conversion_type string, "
        f"user_conversion_type string, conversion_date date, conversion_rate {RATE}"),
    "gl_je_headers": (
        "je_header_id bigint, je_batch_id bigint, batch_name string, ledger_id bigint, name string, "
        "period_name string, currency_code string, actual_flag string, status string, "
        "posted_date timestamp_ntz, je_category string, je_source string, "
        "accrual_rev_period_name string, creation_date timestamp_ntz"),
    "gl_je_lines": (
        "je_header_id bigint, je_line_num int, code_combination_id bigint, status string, "
        "creation_date timestamp_ntz, effective_date date, description string, tax_code string, "
        f"invoice_identifier string, accounted_dr {MONEY}, accounted_cr {MONEY}, "
        f"entered_dr {MONEY}, entered_cr {MONEY}"),
    "gl_balances": (
        "ledger_id bigint, code_combination_id bigint, currency_code string, period_name string, "
        "period_year int, period_num int, actual_flag string, "
        + ", ".join(f"{c} {MONEY}" for c in (
            "begin_balance_dr", "begin_balance_cr", "period_net_dr", "period_net_cr",
            "begin_balance_dr_beq", "begin_balance_cr_beq", "period_net_dr_beq",
            "period_net_cr_beq"))),
    "xla_trial_balances": (
        "ledger_id bigint, code_combination_id bigint, source_application_id bigint, "
        "invoice_id bigint, party_id bigint, trx_currency_code string, gl_date timestamp_ntz, "
        f"acctd_rounded_dr {MONEY}, acctd_rounded_cr {MONEY}, entered_rounded_dr {MONEY}, "
        f"entered_rounded_cr {MONEY}"),
    "ar_payment_schedules": (
        "payment_schedule_id bigint, customer_trx_id bigint, customer_id bigint, "
        "invoice_currency_code string, gl_date timestamp_ntz, due_date date, "
        "terms_sequence_number int, class string, status string, "
        f"amount_due_original {MONEY}, amount_due_remaining {MONEY}"),
    "ar_distributions": (
        "cust_trx_line_gl_dist_id bigint, customer_trx_id bigint, set_of_books_id bigint, "
        f"code_combination_id bigint, account_class string, amount {MONEY}, acctd_amount {MONEY}, "
        "gl_date timestamp_ntz, percent decimal(9,4)"),
    "fa_asset_books": (
        "asset_id bigint, asset_number string, book_type_code string, book_class string, "
        "set_of_books_id bigint, category_id bigint, asset_cost_acct string, "
        "asset_cost_account_ccid bigint, reserve_account_ccid bigint, "
        "dist_code_combination_id bigint, units_assigned decimal(12,4), "
        f"original_cost {MONEY}, date_placed_in_service timestamp_ntz, "
        "date_ineffective timestamp_ntz, dist_date_ineffective timestamp_ntz, date_retired date"),
}

ACCOUNTING_TABLES = tuple(SCHEMAS)

#: Names of a chart's segments and its map to the group's chart of accounts.
SCHEMAS["gl_segments"] = (
    "chart_of_accounts_id bigint, segment_num int, segment_name string, "
    "account_map array<struct<account_value: string, group_account: string, group_name: string>>")


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or stores it with another type."""


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if declared == found:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(found, T.DecimalType):
        return (found.precision - found.scale <= declared.precision - declared.scale
                and found.scale <= declared.scale)
    widen = {T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
             T.IntegerType: (T.ShortType, T.ByteType)}
    for wide, narrow in widen.items():
        if isinstance(declared, wide) and isinstance(found, narrow):
            return True
    if isinstance(declared, T.TimestampNTZType) and isinstance(found, T.TimestampType):
        return False
    return False


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Compare the file footer with the declared schema; raise naming the table.

    Only Parquet metadata is read, so the check costs one footer per table.
    """
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(location, name)).schema}
    problems = []
    for fld in schema_of(name):
        if fld.name not in found:
            problems.append(f"missing column {fld.name}")
        elif not _compatible(fld.dataType, found[fld.name]):
            problems.append(f"column {fld.name} is {found[fld.name].simpleString()}, "
                            f"declared {fld.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace '' by NULL in every string column."""
    cols = []
    for fld in df.schema:
        if isinstance(fld.dataType, T.StringType):
            cols.append(F.nullif(F.col(fld.name), F.lit("")).alias(fld.name))
        else:
            cols.append(F.col(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, location: str, name: str, *, normalise: bool = True,
               validate: bool = False) -> DataFrame:
    """Read one accounting table with its declared schema."""
    if validate:
        check_schema(spark, location, name)
    df = spark.read.schema(schema_of(name)).parquet(table_path(location, name))
    if normalise:
        df = empty_to_null(df)
    return df


@dataclass
class Tables:
    """Lazy access to the accounting tables of one location.

    ``tables.gl_balances`` returns the normalised DataFrame; each table's file
    schema is checked once, on first use.  ``value_tables`` holds the named tables
    that saved configurations may describe accounts from.
    """

    spark: SparkSession
    location: str
    validate: bool = True
    value_tables: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name,
                                           validate=self.validate)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, location: str, validate: bool = True) -> Tables:
    return Tables(spark, location, validate)


def load_report(spark: SparkSession, location: str,
                names: tuple[str, ...] = ACCOUNTING_TABLES) -> DataFrame:
    """One row per table: rows read and string fields changed from '' to NULL.

    Every table is schema-checked first; a mismatch raises naming the table.
    The counts run as one distributed aggregation per table, unioned.
    """
    parts = []
    for name in names:
        check_schema(spark, location, name)
        raw = spark.read.schema(schema_of(name)).parquet(table_path(location, name))
        strings = [f.name for f in raw.schema if isinstance(f.dataType, T.StringType)]
        empties = [F.when(F.col(c) == "", 1).otherwise(0) for c in strings]
        changed = sum(empties[1:], empties[0]) if empties else F.lit(0)
        parts.append(raw.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                             F.coalesce(F.sum(changed), F.lit(0)).cast("bigint")
                             .alias("empty_to_null"))
                     .select(F.lit(name).alias("table_name"), "row_count", "empty_to_null"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
