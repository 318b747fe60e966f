"""GL transaction extract: posted journal lines with three-currency amounts.

One row per unique line (``je_header_id, je_line_num``) of a posted header,
converted at the period-end rate of the header's ledger and period.  The local
amount is ``accounted_dr - accounted_cr`` and the transaction amount the same
over the entered columns, in the header currency.

Plan: headers are filtered first (flag, batch, posted date) and joined to the
run context, which is small; lines with status ``P`` join them in stretches that
split large journals, and copies go within the same partitioning.  The scoped account dimension joins on ``(code_combination_id,
chart)``; the hot clearing account is handled by a broadcast of the dimension
when it is small and by adaptive skew splitting when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.functions.predicates import drop_zero as without_zero
from closebooks.operators.journals import join_headers, signed_amount, tasks_for
from closebooks.plans.common import currency_columns, extract_context, scoped_accounts
from closebooks.sources.configs import ExtractConfig

#: Extra columns offered for the transaction extract, as (label, source) in
#: the order they are appended: header, line and batch attributes.
OFFERED_EXTRAS = {
    "je_category": "je_category",
    "je_source": "je_source",
    "journal_name": "h_name",
    "line_description": "description",
    "tax_code": "tax_code",
    "invoice_identifier": "invoice_identifier",
    "reversal_period": "accrual_rev_period_name",
    "batch_name": "batch_name",
}

TRANSACTION_COLUMNS = ["ledger_id", "period_name", "segment1", "natural_account",
                       "accountdescription", "periodenddate", "postingdate", "documentdate",
                       "documentnumber", "je_line_num", "ccy1", "ccy1amt", "ccy2", "ccy2amt",
                       "ccy3", "ccy3amt"]


class UnknownExtraColumn(ValueError):
    """A requested extra column is not among the offered ones."""


def validate_extras(extras) -> list[str]:
    """Check requested extras before any scan; keep their order."""
    unknown = [e for e in extras if e not in OFFERED_EXTRAS]
    if unknown:
        raise UnknownExtraColumn(f"extra columns not offered: {unknown}; "
                                 f"offered: {list(OFFERED_EXTRAS)}")
    return list(extras)


def segment_columns(count: int) -> list[str]:
    return [f"segment{i}" for i in range(1, count + 1)]


def journal_rows(tables, config: ExtractConfig, *, actual_only: bool = True,
                 enabled_only: bool = True, require_batch: bool = True,
                 context: DataFrame | None = None, lines: DataFrame | None = None,
                 headers: DataFrame | None = None, segments: int = 1) -> DataFrame:
    """Unique posted lines of OK requests with header, context and account columns."""
    extras = validate_extras(config.extras)
    ctx = extract_context(tables, config, context=context).select(
        "ledger_id", "period_name", "chart_of_accounts_id", "end_date", "local_currency",
        "global_currency", "rate")
    hdr = (headers if headers is not None else tables.gl_je_headers).filter(F.col("posted_date").isNotNull())
    if actual_only:
        hdr = hdr.filter(F.col("actual_flag") == "A")
    if require_batch:
        hdr = hdr.filter(F.col("je_batch_id").isNotNull())
    hdr = hdr.select("je_header_id", "ledger_id", "period_name", "posted_date",
                     F.col("currency_code").alias("ccy3"), "je_category", "je_source",
                     F.col("name").alias("h_name"), "accrual_rev_period_name", "batch_name")
    hdr = hdr.join(ctx, ["ledger_id", "period_name"])
    src = lines if lines is not None else tables.gl_je_lines
    line_cols = ["je_header_id", "je_line_num", "code_combination_id", "creation_date",
                 "accounted_dr", "accounted_cr", "entered_dr", "entered_cr"]
    line_cols += [OFFERED_EXTRAS[e] for e in extras
                  if OFFERED_EXTRAS[e] in ("description", "tax_code", "invoice_identifier")]
    joined = join_headers(src.filter(F.col("status") == "P").select(*dict.fromkeys(line_cols)), hdr,
                          tasks_for(src))
    accounts = scoped_accounts(tables, config, enabled_only=enabled_only, typed_only=False) \
        .select("code_combination_id", "chart_of_accounts_id", *segment_columns(segments),
                "natural_account", "accountdescription")
    return joined.join(accounts, ["code_combination_id", "chart_of_accounts_id"])


def gl_transactions(tables, config: ExtractConfig = ExtractConfig(), *,
                    actual_only: bool = True, enabled_only: bool = True,
                    require_batch: bool = True, drop_zero: bool = False,
                    context: DataFrame | None = None, lines: DataFrame | None = None,
                    headers: DataFrame | None = None, segments: int = 1) -> DataFrame:
    """Typed GL transaction extract with the configured extra columns appended.

    ``segments`` is the number of leading account segments shown; journal files
    need five.

    The defaults give the standard extract (actual balances, enabled accounts,
    headers with a batch, zero lines kept); ``actual_only=False,
    enabled_only=False, require_batch=False, drop_zero=True`` gives the
    all-types variant.
    """
    rows = journal_rows(tables, config, actual_only=actual_only, enabled_only=enabled_only,
                        require_batch=require_batch, context=context, lines=lines,
                        headers=headers, segments=segments)
    local = signed_amount("accounted_dr", "accounted_cr")
    trans = signed_amount("entered_dr", "entered_cr")
    extras = [F.nullif(F.col(OFFERED_EXTRAS[e]), F.lit("")).alias(e) for e in config.extras]
    out = rows.select(
        "ledger_id", "period_name", *segment_columns(segments), "natural_account",
        "accountdescription", F.col("end_date").alias("periodenddate"), F.col("posted_date").alias("postingdate"),
        F.col("creation_date").alias("documentdate"),
        F.col("je_header_id").alias("documentnumber"), "je_line_num",
        *currency_columns(local, trans, round3=False), *extras)
    if drop_zero:
        out = without_zero(out, "ccy1amt", "ccy2amt", "ccy3amt")
    return out


def gl_transaction_extract(tables, config: ExtractConfig = ExtractConfig(), **kw) -> DataFrame:
    return gl_transactions(tables, config.with_(extras=()), **kw).select(*TRANSACTION_COLUMNS)


def gl_transaction_extract_all_types(tables, config: ExtractConfig = ExtractConfig()) -> DataFrame:
    return gl_transactions(tables, config.with_(extras=()), actual_only=False,
                           enabled_only=False, require_batch=False,
                           drop_zero=True).select(*TRANSACTION_COLUMNS)
