"""Ready-to-run jobs: each takes ``(spark, tables_location)`` and returns a DataFrame.

``tables_location`` is a folder holding one Parquet file per accounting table
(``gl_balances.parquet`` ...).  Each job runs one query with its documented
default parameters over the whole tables; the library functions they call
take the parameters explicitly.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebooks.sources import load_tables
from closebooks.sources.configs import ExtractConfig, ScopeRule, Selection, SegmentRange
from closebooks.session import materialize

#: Defaults shared by the jobs: the close date, run time, instance and global currency.
TODAY = date(2025, 1, 10)
RUN_TS = datetime(2025, 1, 10, 14, 5, 9)
GLOBAL_CURRENCY = "USD"
INSTANCE = "ERP1"
RATE_DATE = date(2024, 12, 31)
CLOSE_PERIOD = "Dec-24"

#: Period ends that the accumulated subledger reports and the rate lookup cover.
REPORTED = (date(2019, 1, 1), date(2024, 12, 31))

#: Example selection rules over chart 101: companies 01-03 with accounts
#: 1000-2999 except 2990 and 2100, plus every account up to 1000.
EXAMPLE_RULES = (
    ScopeRule.of("r1", segment1=SegmentRange("01", "03"),
                 segment3=SegmentRange("1000", "2999", "2990,,2100")),
    ScopeRule.of("r2", segment3=SegmentRange(None, "1000")),
)


def _tables(spark: SparkSession, location: str):
    return load_tables(spark, location)


# --- accounts and scope -------------------------------------------------------

def account_scope(spark: SparkSession, location: str) -> DataFrame:
    """Accounts of chart 101 selected by the example rules."""
    from closebooks.operators.scope import account_scope as scope

    t = _tables(spark, location)
    return scope(t.gl_code_combinations, EXAMPLE_RULES, chart=101).select(
        "code_combination_id", "chart_of_accounts_id", "concatenated_segments")


def account_scope_balance_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Asset, liability and equity accounts of every chart under one open rule."""
    from closebooks.operators.scope import account_scope as scope

    t = _tables(spark, location)
    return scope(t.gl_code_combinations, balance_sheet_only=True).select(
        "code_combination_id", "chart_of_accounts_id", "account_type")


def natural_account_values(spark: SparkSession, location: str) -> DataFrame:
    """Natural-account position and value of every account."""
    from closebooks.operators.accounts import natural_account_values as run

    t = _tables(spark, location)
    return run(t.gl_code_combinations, t.gl_ledgers)


def account_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Description of every account's natural-account value (language US)."""
    from closebooks.operators.accounts import account_descriptions as run

    t = _tables(spark, location)
    return run(t.gl_code_combinations, t.gl_ledgers, t.gl_segment_values).select(
        "code_combination_id", "natural_account", "accountdescription")


def segment_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Display labels of segments 1-4 of each ledger's chart."""
    from closebooks.operators.accounts import segment_catalog as run

    t = _tables(spark, location)
    return run(t.gl_ledgers, t.gl_segments)


def clean_fields(spark: SparkSession, location: str) -> DataFrame:
    """Segment values without leading zeros and descriptions without symbols."""
    from closebooks.functions.text import strip_special, strip_zeros

    sv = _tables(spark, location).gl_segment_values
    return sv.select("flex_value_set_id", "flex_value", "language",
                     strip_zeros("flex_value").alias("stripped_value"),
                     strip_special("description").alias("clean_description"))


def fixed_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Account descriptions as 50-character fields, plain and cleaned."""
    from closebooks.functions.text import fixed_description
    from closebooks.operators.accounts import account_descriptions as run

    t = _tables(spark, location)
    d = run(t.gl_code_combinations, t.gl_ledgers, t.gl_segment_values)
    return d.select("code_combination_id",
                    fixed_description("accountdescription").alias("fixed"),
                    fixed_description("accountdescription", clean=True).alias("fixed_clean"))


# --- calendars, currencies, rates --------------------------------------------

def ledger_currencies(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.operators.currency import ledger_currencies as run

    return run(_tables(spark, location).gl_ledgers, GLOBAL_CURRENCY)


def period_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Calendar details of every (ledger, period name) found in journals or balances."""
    from closebooks.operators.periods import period_by_name as run
    from closebooks.operators.validation import requests_from_facts

    t = _tables(spark, location)
    req = requests_from_facts(t.gl_je_headers, t.gl_balances)
    return run(req, t.gl_ledgers, t.gl_periods)


def period_by_cutoff(spark: SparkSession, location: str) -> DataFrame:
    """Period holding the close date minus 0, 10, 40 and 400 days per ledger."""
    from closebooks.operators.periods import period_by_cutoff as run

    t = _tables(spark, location)
    return run(t.gl_ledgers, t.gl_periods, TODAY, (0, 10, 40, 400))


def period_of_date(spark: SparkSession, location: str) -> DataFrame:
    """Period of every journal line's effective date against its journal's period."""
    from closebooks.operators.journals import unique_lines
    from closebooks.operators.periods import period_of_date as run

    t = _tables(spark, location)
    return run(unique_lines(t.gl_je_lines), t.gl_je_headers, t.gl_ledgers, t.gl_periods)


def conversion_rate_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Rate from each ledger currency to USD at every period end of 2019-2024."""
    from closebooks.operators.currency import conversion_rate_lookup as run

    t = _tables(spark, location)
    return run(t.gl_ledgers, t.gl_periods, t.gl_daily_rates, GLOBAL_CURRENCY, *REPORTED)


def latest_rates(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.operators.currency import latest_rates as run

    return run(_tables(spark, location).gl_daily_rates, RATE_DATE)


def missing_inverse_pairs(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.operators.currency import missing_inverse_pairs as run

    return run(_tables(spark, location).gl_daily_rates)


def exchange_rate_extract(spark: SparkSession, location: str) -> DataFrame:
    """Corporate rate snapshot as of 2024-12-31 with missing inverses.

    Writes the rate file and its manifest; fails when there are no rates."""
    from closebooks.operators.currency import rate_snapshot
    from closebooks.plans.delivery import deliver_rate_snapshot
    from closebooks.session import new_work_dir

    snapshot = materialize(rate_snapshot(_tables(spark, location).gl_daily_rates, RATE_DATE,
                                         "Corporate", "Corporate"))
    work = new_work_dir(spark, "exchange-rates")
    deliver_rate_snapshot(snapshot, f"{work}/files", INSTANCE, "FX-CORP", RUN_TS).write.parquet(
        f"{work}/manifest")
    return snapshot


def exchange_rate_extract_month_end(spark: SparkSession, location: str) -> DataFrame:
    """Corporate snapshot at the month end before the base date 2025-01-15."""
    from closebooks.operators.currency import effective_date, rate_snapshot

    eff = effective_date(date(2025, 1, 15), "LAST", TODAY)
    return rate_snapshot(_tables(spark, location).gl_daily_rates, eff, "Corporate", "Corporate")


def exchange_rate_extract_all_types(spark: SparkSession, location: str) -> DataFrame:
    """Snapshot of every type whose display name equals its code."""
    from closebooks.operators.currency import rate_snapshot

    return rate_snapshot(_tables(spark, location).gl_daily_rates, RATE_DATE, None)


def line_rates_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Latest Corporate quote per foreign-currency journal line."""
    from closebooks.operators.currency import line_rates_as_of as run
    from closebooks.operators.journals import unique_lines

    t = _tables(spark, location)
    return run(unique_lines(t.gl_je_lines), t.gl_je_headers, t.gl_ledgers, t.gl_daily_rates)


def format_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Journal line amounts under the 10.2 and 14.2 masks."""
    from closebooks.functions.formats import format_amount
    from closebooks.operators.journals import signed_amount, unique_lines

    t = _tables(spark, location)
    amt = F.round(signed_amount("accounted_dr", "accounted_cr"), 2).cast("decimal(20,2)")
    return unique_lines(t.gl_je_lines).select(
        "je_header_id", "je_line_num", amt.alias("amount"),
        format_amount(amt, 10, 2).alias("text_10_2"),
        format_amount(amt, 14, 2).alias("text_14_2"))


def format_dates(spark: SparkSession, location: str) -> DataFrame:
    """Period end dates under every date mask, and the two-digit period label."""
    from closebooks.functions.formats import format_date, period_label

    p = _tables(spark, location).gl_periods.dropDuplicates(["period_set_name", "period_name"])
    return p.select("period_set_name", "period_name",
                    format_date("end_date", "MM/DD/YYYY").alias("mdy_slash"),
                    format_date("end_date", "MMDDYYYY").alias("mdy"),
                    format_date("end_date", "DD/MM/YYYY").alias("dmy_slash"),
                    format_date("end_date", "DDMMYYYY").alias("dmy"),
                    period_label("period_num").alias("period_label"))


# --- data quality and reconciliation -----------------------------------------

def load_accounting_tables(spark: SparkSession, location: str) -> DataFrame:
    """Rows read and '' fields turned into NULL per table, after schema checks."""
    from closebooks.sources.tables import load_report

    return load_report(spark, location)


def journal_line_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Write clean and bad journal lines to two tables; summarise the bad ones."""
    from closebooks.operators.quality import classify_journal_lines as run

    t = _tables(spark, location)
    return _write_quarantine(spark, "journal-lines", run(
        t.gl_je_lines, t.gl_je_headers, t.gl_code_combinations), ["je_header_id", "je_line_num"],
        "copies")


def trial_balance_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Write usable and unusable trial-balance rows to two tables; summarise the latter."""
    from closebooks.operators.quality import classify_trial_balance as run

    return _write_quarantine(spark, "trial-balance", run(
        _tables(spark, location).xla_trial_balances), ["ledger_id", "invoice_id"], "rows")


def _write_quarantine(spark: SparkSession, name: str, classified: DataFrame, keys: list[str],
                      count: str) -> DataFrame:
    from closebooks.operators.quality import quarantine_summary, write_split
    from closebooks.session import new_work_dir

    work = new_work_dir(spark, name)
    write_split(classified, f"{work}/clean", f"{work}/quarantine")
    return quarantine_summary(spark.read.parquet(f"{work}/quarantine"), keys, count)


def balance_roll_forward_check(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.operators.quality import balance_roll_forward_check as run

    return run(_tables(spark, location).gl_balances)


def balances_from_journals(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.reconciliation import balances_from_journals as run

    t = _tables(spark, location)
    return run(t.gl_je_lines, t.gl_je_headers, t.gl_ledgers, t.gl_periods)


def balance_journal_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.reconciliation import balance_journal_reconciliation as run

    t = _tables(spark, location)
    return run(t.gl_balances, t.gl_je_headers, t.gl_je_lines)


def ap_subledger_gl_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.reconciliation import ap_subledger_gl_reconciliation as run
    from closebooks.plans.reconciliation import closing_requests

    t = _tables(spark, location)
    req = closing_requests(t.gl_ledgers, t.gl_periods, *REPORTED).select("ledger_id", "period_name",
                                                               "end_date")
    return run(t.xla_trial_balances, t.gl_balances, t.gl_ledgers, req)


# --- GL balances ----------------------------------------------------------------

def gl_balance_extract(spark: SparkSession, location: str) -> DataFrame:
    """Closing GL balance per ledger, period, segment 1, natural account,
    description and currency, in global, local and transaction currency.

    Writes one file per ledger and period, and a manifest."""
    from closebooks.plans.delivery import deliver, gl_balance_file_name, write_gl_balance_files
    from closebooks.plans.gl_balances import gl_balance_extract as run
    from closebooks.session import new_work_dir

    t = _tables(spark, location)
    context = _requested(t, t.gl_balances)
    return deliver(run(t, context=context), context,
                   lambda df, out: write_gl_balance_files(df, out, INSTANCE, RUN_TS),
                   gl_balance_file_name(INSTANCE, RUN_TS), new_work_dir(spark, "gl-balances"),
                   RUN_TS, SUBMITTER)


def _requested(tables, facts: DataFrame) -> DataFrame:
    """Run context of every ledger and period that the facts hold."""
    from closebooks.plans.context import run_context

    return run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                       GLOBAL_CURRENCY, facts.select("ledger_id", "period_name"))


def gl_balance_extract_non_summary(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.gl_balances import gl_balance_extract as run

    return run(_tables(spark, location), non_summary=True)


def gl_balance_extract_non_summary_quirks(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.gl_balances import gl_balance_extract as run

    return run(_tables(spark, location), non_summary=True, reference_quirks=True).drop(
        "fiscalyear", "period", "periodenddate", "ccy1", "ccy2")


def gl_balance_hidden_segments(spark: SparkSession, location: str) -> DataFrame:
    """GL balances with only segment 1 displayed."""
    from closebooks.plans.gl_balances import gl_balances

    cfg = ExtractConfig(selection=(Selection(1, "segment1", "segment1"),))
    return gl_balances(_tables(spark, location), cfg).drop("periodenddate")


def gl_balance_extract_by_cutoff(spark: SparkSession, location: str) -> DataFrame:
    """GL balances of the period holding the close date minus 40 days."""
    from closebooks.plans.by_cutoff import gl_balances_by_cutoff

    return gl_balances_by_cutoff(_tables(spark, location), TODAY, 40).select(
        "ledger_id", "period_name", "segment1", "natural_account", "accountdescription",
        "ccy1amt", "ccy2amt", "ccy3", "ccy3amt")


def gl_balance_extract_layout_options(spark: SparkSession, location: str) -> DataFrame:
    """GL balances with a constant column, the ledger, the period end and cleaned segments."""
    from closebooks.plans.gl_balances import gl_balances
    from closebooks.sinks.layout import apply_layout

    cfg = ExtractConfig(
        selection=(Selection(1, "segment1", "segment1", strip_zeros=True),
                   Selection(2, "natural_account", "natural_account", strip_special=True),
                   Selection(10, "custom", "entity_tag", text="CLOSE-Q4")),
        show_ledger=True, show_period_end=True)
    df = gl_balances(_tables(spark, location), cfg)
    return apply_layout(df, cfg).select(
        "segment1", "natural_account", "entity_tag", "ledger", "period_name",
        "accountdescription", "periodenddate", "ccy3", "ccy1amt", "ccy2amt", "ccy3amt")


# --- GL transactions -----------------------------------------------------------

def gl_transaction_extract(spark: SparkSession, location: str) -> DataFrame:
    """Posted actual journal lines of every ledger and period in three currencies.

    Writes one file per ledger and period, and a manifest."""
    from closebooks.plans.gl_transactions import TRANSACTION_COLUMNS
    from closebooks.session import new_work_dir

    return _delivered_journals(_tables(spark, location), (), new_work_dir(spark, "gl-transactions")
                               ).select(*TRANSACTION_COLUMNS)


def _delivered_journals(tables, extras: tuple[str, ...], out_dir: str) -> DataFrame:
    """Journal lines of every ledger and period, with their files and manifest written."""
    from closebooks.plans.delivery import deliver, gl_transaction_file_name, write_journal_files
    from closebooks.plans.gl_transactions import gl_transactions

    context = _requested(tables, tables.gl_je_headers)
    return deliver(
        gl_transactions(tables, ExtractConfig(extras=extras), context=context, segments=5), context,
        lambda df, out: write_journal_files(df, tables, list(extras), out, INSTANCE, RUN_TS),
        gl_transaction_file_name(INSTANCE, RUN_TS), out_dir, RUN_TS, SUBMITTER)


def journal_files(spark: SparkSession, location: str) -> DataFrame:
    """Journal files of every ledger and period, read back line by line."""
    from closebooks.session import new_work_dir
    from closebooks.sinks.files import read_named_files

    out = new_work_dir(spark, "journal-files")
    _delivered_journals(_tables(spark, location), EXAMPLE_EXTRAS, out)
    return read_named_files(spark, f"{out}/files")


def gl_transaction_extract_all_types(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.gl_transactions import gl_transaction_extract_all_types as run

    return run(_tables(spark, location))


#: Extra columns of the example transaction extract, in output order.
EXAMPLE_EXTRAS = ("je_category", "je_source", "journal_name", "line_description", "tax_code",
                  "invoice_identifier", "reversal_period", "batch_name")


def gl_transaction_extract_extras(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.gl_transactions import gl_transactions

    df = gl_transactions(_tables(spark, location), ExtractConfig(extras=EXAMPLE_EXTRAS))
    return df.select("documentnumber", "je_line_num", "ledger_id", "period_name", "ccy1amt",
                     "ccy2amt", "ccy3amt", *EXAMPLE_EXTRAS)


def gl_transaction_extract_by_cutoff(spark: SparkSession, location: str) -> DataFrame:
    """Journal lines of the period named by the close date minus 40 days.

    Runs as an incremental extract: the period is resolved first, the slice
    is written, and only then is the new high-water mark appended.
    """
    from closebooks.plans.by_cutoff import cutoff_period_name
    from closebooks.session import new_work_dir
    from closebooks.streaming.runs import incremental_transactions

    work = new_work_dir(spark, "gl-cutoff")
    cfg = ExtractConfig(code="GLTRAN-CUTOFF", period_name=cutoff_period_name(TODAY, 40))
    out = incremental_transactions(_tables(spark, location), cfg, f"{work}/marks",
                                   f"{work}/slices", RUN_TS)
    return out.select("documentnumber", "je_line_num", "ledger_id", "period_name", "ccy1amt",
                      "ccy2amt", "ccy3amt")


# --- subledgers ------------------------------------------------------------------

def _reported_requests(tables) -> DataFrame:
    from closebooks.plans.subledgers import period_end_requests

    return period_end_requests(tables, ExtractConfig(), *REPORTED)


def ap_balance_extract(spark: SparkSession, location: str) -> DataFrame:
    """Payables liability at every reported period end.

    Writes one file per ledger and period, and a manifest."""
    from closebooks.plans.subledger_files import LAYOUTS, write_subledger_files
    from closebooks.plans.subledgers import ap_balance_extract as run
    from closebooks.session import new_work_dir

    t = _tables(spark, location)
    requests = _reported_requests(t)
    extract = materialize(run(t, requests=requests))
    work = new_work_dir(spark, "payables")
    write_subledger_files(extract, requests, LAYOUTS["payables"], f"{work}/files", INSTANCE,
                          RUN_TS).write.parquet(f"{work}/manifest")
    return extract


def ap_open_items(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.subledgers import ap_open_items as run

    return run(_tables(spark, location).xla_trial_balances, RATE_DATE)


def ap_open_balance_extract(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.subledgers import ap_open_balance_extract as run

    t = _tables(spark, location)
    return run(t, requests=_reported_requests(t))


def ar_balance_extract(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.subledgers import ar_balance_extract as run

    t = _tables(spark, location)
    return run(t, requests=_reported_requests(t))


def ar_balance_extract_quirks(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.subledgers import ar_balance_extract as run

    t = _tables(spark, location)
    return run(t, reference_quirks=True, requests=_reported_requests(t)).drop("fiscalyear",
                                                                              "period")


def fixed_asset_extract(spark: SparkSession, location: str) -> DataFrame:
    from closebooks.plans.subledgers import fixed_asset_extract as run

    return run(_tables(spark, location), ExtractConfig(period_name=CLOSE_PERIOD)).drop("period_name")


def fixed_asset_extract_filtered(spark: SparkSession, location: str) -> DataFrame:
    """Assets of book CORP-NW-US, class CORPORATE, asset classes 1500-1599."""
    from closebooks.plans.subledgers import fixed_asset_extract as run

    return run(_tables(spark, location), ExtractConfig(period_name=CLOSE_PERIOD),
               book_type_code="CORP-NW-US", book_class="CORPORATE", class_range=(1500, 1599)
               ).drop("period_name")


def inventory_extract(spark: SparkSession, location: str) -> DataFrame:
    """Stock on hand of every organisation at the end of Dec-24, valued at unit cost."""
    from closebooks.plans.inventory import inventory_balances, load_inventory

    return inventory_balances(_tables(spark, location), load_inventory(spark, location),
                              (None, None), ExtractConfig(period_name=CLOSE_PERIOD))


def subledger_files(spark: SparkSession, location: str) -> DataFrame:
    """Payables, receivables, asset and inventory files, read back line by line."""
    from closebooks.plans import subledgers
    from closebooks.plans.inventory import inventory_balances, load_inventory
    from closebooks.plans.subledger_files import LAYOUTS, write_subledger_files
    from closebooks.session import new_work_dir
    from closebooks.sinks.files import read_named_files

    t = _tables(spark, location)
    requests, close = _reported_requests(t), ExtractConfig(period_name=CLOSE_PERIOD)
    extracts = {
        "payables": subledgers.ap_balance_extract(t, requests=requests),
        "open payables": subledgers.ap_open_balance_extract(t, requests=requests),
        "receivables": subledgers.ar_balance_extract(t, requests=requests),
        "fixed assets": subledgers.fixed_asset_extract(t, close),
        "inventory": inventory_balances(t, load_inventory(spark, location), (None, None), close)}
    work = new_work_dir(spark, "subledgers")
    for name, extract in extracts.items():
        write_subledger_files(materialize(extract), requests, LAYOUTS[name], f"{work}/files",
                              INSTANCE, RUN_TS).write.mode("append").parquet(f"{work}/manifest")
    return read_named_files(spark, f"{work}/files")


# --- analysis ----------------------------------------------------------------------

def fx_revaluation(spark: SparkSession, location: str) -> DataFrame:
    """Unrealised gain or loss of foreign-currency balances at every period end."""
    from closebooks.plans.analysis import fx_revaluation as run

    return run(_tables(spark, location))


def balance_flux_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Changes of closing balances from the previous period and from a year earlier."""
    from closebooks.plans.analysis import balance_flux_analysis as run

    return run(_tables(spark, location))


def late_posting_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose period changed more than 25 days after its end."""
    from closebooks.plans.analysis import late_posting_restatements as run

    return run(_tables(spark, location))


def intercompany_matching(spark: SparkSession, location: str) -> DataFrame:
    """Balances between the companies of chart 101 at every period end, in USD."""
    from closebooks.plans.analysis import intercompany_matching as run

    return run(_tables(spark, location))


def group_balance_sheet(spark: SparkSession, location: str) -> DataFrame:
    """Balance sheet of the whole group per month in USD."""
    from closebooks.plans.group_balance import group_balance_sheet as run

    return run(_tables(spark, location), GLOBAL_CURRENCY)


def open_item_matching(spark: SparkSession, location: str) -> DataFrame:
    """Matched and open journal lines of balance-sheet accounts on 2024-12-31."""
    from closebooks.plans.open_items import open_item_matching as run

    return run(_tables(spark, location), RATE_DATE)


def receivables_ageing(spark: SparkSession, location: str) -> DataFrame:
    """Open receivables by days overdue on 2024-12-31."""
    from closebooks.plans.analysis import receivables_ageing as run

    t = _tables(spark, location)
    return run(t.ar_payment_schedules, t.gl_daily_rates, RATE_DATE, GLOBAL_CURRENCY)


# --- delivery --------------------------------------------------------------------

#: Payload envelope ids and the submitter recorded in manifests.
AID, SID, SUBMITTER, RUN_ID = "A1", "S1", "CLOSE_BATCH", "RUN1"


def rendered_lines(spark: SparkSession, location: str) -> DataFrame:
    """GL balance extract as numbered tab-delimited lines per ledger and period."""
    from closebooks.plans.gl_balances import gl_balance_extract as run
    from closebooks.sinks.render import REQUEST, gl_balance_lines, numbered

    return numbered(gl_balance_lines(materialize(run(_tables(spark, location)))), REQUEST)


def delimited_files(spark: SparkSession, location: str) -> DataFrame:
    """One CRLF file per ledger and period, read back line by line."""
    from closebooks.plans.delivery import delimited_files as run
    from closebooks.plans.gl_balances import gl_balance_extract
    from closebooks.session import new_work_dir

    out = new_work_dir(spark, "gl-balance-files")
    return run(gl_balance_extract(_tables(spark, location)), out, INSTANCE, RUN_TS)


def run_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Row count and output file per GL balance request."""
    from closebooks.operators.validation import requests_from_facts
    from closebooks.plans.delivery import gl_balance_file_name
    from closebooks.plans.gl_balances import gl_balance_extract
    from closebooks.sinks.outbox import run_manifest as manifest

    t = _tables(spark, location)
    return manifest(requests_from_facts(t.gl_balances), gl_balance_extract(t),
                    gl_balance_file_name(INSTANCE, RUN_TS), RUN_TS, SUBMITTER)


def json_payloads(spark: SparkSession, location: str) -> DataFrame:
    """GL balance payloads of at most 5,000 rows, stored as ENC_J_ files."""
    from closebooks.plans.delivery import config_code, gl_balance_payloads, \
        write_payload_files
    from closebooks.plans.gl_balances import gl_balance_extract
    from closebooks.session import new_work_dir

    payloads = gl_balance_payloads(gl_balance_extract(_tables(spark, location)), aid=AID,
                                   sid=SID)
    payloads = materialize(payloads)
    write_payload_files(payloads, new_work_dir(spark, "gl-balance-json"), "ENC_J_",
                        config_code("GLB"), RUN_TS)
    return payloads


def gl_transaction_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Journal line payloads with extra columns and a numeric batch id."""
    from closebooks.plans.delivery import gl_transaction_payloads as run
    from closebooks.plans.gl_transactions import gl_transactions
    from closebooks.session import new_work_dir, stored

    # Payloads read the extract twice: to count the lines of a request and to hold them.
    df = stored(gl_transactions(_tables(spark, location), ExtractConfig(extras=EXAMPLE_EXTRAS)),
                f"{new_work_dir(spark, 'gl-transaction-payloads')}/rows")
    return run(df, list(EXAMPLE_EXTRAS), RUN_TS, aid=AID, sid=SID)


def exchange_rate_payloads(spark: SparkSession, location: str) -> DataFrame:
    """The Corporate rate snapshot as one payload, stored as a text file."""
    from closebooks.operators.currency import rate_snapshot
    from closebooks.plans.delivery import exchange_rate_payload, write_payload_files
    from closebooks.session import new_work_dir

    snap = rate_snapshot(_tables(spark, location).gl_daily_rates, RATE_DATE, "Corporate",
                         "Corporate")
    if snap.limit(1).count() == 0:
        raise RuntimeError("exchange rate snapshot is empty; no payload sent")
    payload = materialize(exchange_rate_payload(snap, "FX-CORP_API", aid=AID, sid=SID))
    write_payload_files(payload.withColumn("chunk", F.lit(0)),
                        new_work_dir(spark, "fx-json"), "ENC_J_", F.lit("FX-CORP"), RUN_TS)
    return payload


def encrypted_payloads(spark: SparkSession, location: str) -> DataFrame:
    """GL balance payloads with filedata encrypted under a fresh random key."""
    import os

    from closebooks.plans.delivery import config_code, gl_balance_payloads, \
        write_payload_files
    from closebooks.plans.gl_balances import gl_balance_extract
    from closebooks.session import new_work_dir
    from closebooks.sinks.payloads import encrypt_payloads

    key = spark.createDataFrame([(bytearray(os.urandom(32)),)], "key binary")
    payloads = gl_balance_payloads(gl_balance_extract(_tables(spark, location)), aid=AID,
                                   sid=SID)
    enc = encrypt_payloads(payloads, key).select("ledger_id", "period_name", "chunk",
                                                 "payload", "encrypted")
    enc = materialize(enc)
    write_payload_files(enc, new_work_dir(spark, "gl-balance-enc"), "ENC_EJ_",
                        config_code("GLB"), RUN_TS)
    return enc


def api_outbox(spark: SparkSession, location: str) -> DataFrame:
    """GL balance payloads of run RUN1 appended to a fresh outbox."""
    from closebooks.plans.delivery import config_code, gl_balance_payloads
    from closebooks.plans.gl_balances import gl_balance_extract
    from closebooks.session import new_work_dir
    from closebooks.sinks.outbox import append_outbox, outbox_rows, read_outbox

    payloads = gl_balance_payloads(gl_balance_extract(_tables(spark, location)), aid=AID,
                                   sid=SID)
    rows = outbox_rows(payloads, config_code("GLB"), "GLBALS", RUN_ID, RUN_TS)
    path = new_work_dir(spark, "outbox") + "/outbox"
    append_outbox(rows, path)
    return read_outbox(spark, path)


def close_batch_run(spark: SparkSession, location: str) -> DataFrame:
    """Every extract type for every ledger in Dec-24, with files and a manifest."""
    from closebooks.session import new_work_dir

    return _close(spark, location, new_work_dir(spark, "close-batch")).drop("file_name")


def close_batch_files(spark: SparkSession, location: str) -> DataFrame:
    """The files of the Dec-24 close, read back line by line."""
    from closebooks.plans.close_batch import close_batch_files as run
    from closebooks.session import new_work_dir

    out = new_work_dir(spark, "close-files")
    return run(_close(spark, location, out), out)


def _close(spark: SparkSession, location: str, out_dir: str) -> DataFrame:
    from closebooks.plans.close_batch import close_batch_run as run

    return run(_tables(spark, location), CLOSE_PERIOD, RUN_TS, out_dir, INSTANCE, GLOBAL_CURRENCY)


# --- streams ----------------------------------------------------------------------

def gl_transaction_stream(spark: SparkSession, location: str) -> DataFrame:
    """Journal lines read as a file stream, each posted line delivered once."""
    from closebooks.session import new_work_dir
    from closebooks.streaming.runs import stream_transactions

    work = new_work_dir(spark, "gl-stream")
    df = stream_transactions(_tables(spark, location), ExtractConfig(), location,
                             "gl_je_lines.parquet", work, f"{work}/checkpoint")
    return df.select("documentnumber", "je_line_num", "ledger_id", "period_name",
                     "postingdate", "ccy1amt", "ccy2amt", "ccy3amt")


def ap_balance_stream(spark: SparkSession, location: str) -> DataFrame:
    """Payables balances kept from trial-balance rows read as a stream."""
    from closebooks.session import new_work_dir
    from closebooks.streaming.runs import stream_payables

    work = new_work_dir(spark, "ap-stream")
    t = _tables(spark, location)
    df = stream_payables(t, ExtractConfig(), location, "xla_trial_balances.parquet", work,
                         f"{work}/checkpoint", requests=_reported_requests(t))
    df = df.filter((F.col("local") != 0) & (F.col("trans") != 0))
    from closebooks.plans.common import currency_columns

    df = df.withColumn("ccy3", F.col("trx_currency_code"))
    return df.select("ledger_id", "period_name", "code_combination_id",
                     *currency_columns(F.col("local"), F.col("trans"), round3=False)).select(
        "ledger_id", "period_name", "code_combination_id", "ccy1amt", "ccy2amt", "ccy3",
        "ccy3amt")


def exchange_rate_stream(spark: SparkSession, location: str) -> DataFrame:
    """Corporate rate snapshot as of 2024-12-31 kept from quotes read as a stream."""
    from closebooks.session import new_work_dir
    from closebooks.streaming.runs import stream_rate_snapshot

    work = new_work_dir(spark, "fx-stream")
    return stream_rate_snapshot(spark, location, "gl_daily_rates.parquet", work,
                                f"{work}/checkpoint", RATE_DATE, "Corporate")
