"""Run extracts from their saved configurations alone.

A saved record names its extract type, ledger, period or cutoff, currency and
account rules.  Records that differ only in ledger and period share one run of
the extract, so the facts are scanned once per distinct setting.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from closebooks.operators.periods import period_by_cutoff
from closebooks.plans.context import ok_context, run_context
from closebooks.plans.gl_balances import gl_balance_extract, gl_balances
from closebooks.plans.gl_transactions import gl_transactions
from closebooks.plans.subledger_files import LAYOUTS, subledger_lines
from closebooks.plans.subledgers import ap_balance_extract, ar_balance_extract, \
    fixed_asset_extract
from closebooks.session import checkpoint_root, materialize
from closebooks.sinks.files import extract_file_name, write_named_files
from closebooks.sinks.render import gl_balance_lines, journal_lines, segment_headings
from closebooks.sources.configs import ExtractConfig, ScopeRule, SegmentRange, Selection

log = logging.getLogger(__name__)

SUBLEDGERS = {"APBALS": (ap_balance_extract, "payables"),
              "ARBALS": (ar_balance_extract, "receivables")}
TOTAL = "decimal(30,2)"
RESULT = ("config_code string, row_count bigint, ccy1_total decimal(30,2), "
          "ccy2_total decimal(30,2), failure string")


def read_config(record: Row) -> ExtractConfig:
    """The run that a gathered record describes (see ``gather_saved_configs``)."""
    rules = tuple(
        ScopeRule(r["name"], tuple((s["segment"], SegmentRange(s["lo"], s["hi"], s["exclude"]))
                                   for s in r["segments"] if s["lo"] or s["hi"] or s["exclude"]))
        for r in record["rules"])
    selection = tuple(Selection(s["position"], s["source"], s["label"], s["strip_zeros"],
                                s["strip_special"], s["text"]) for s in record["selection"])
    known = record.asDict()
    chosen = {"rules": rules, "selection": selection}
    return ExtractConfig(
        code=record["config_code"], extract_type=record["config_type"],
        ledger_id=record["ledger_id"], period_name=known.get("period_name"),
        cutoff_days=known.get("cutoff_days"), global_currency=record["global_currency"],
        extras=tuple(record["extras"]), value_table=known.get("value_table"),
        **{k: v for k, v in chosen.items() if v})


def _extract(tables, config: ExtractConfig, context: DataFrame, stamp: str
             ) -> tuple[DataFrame, DataFrame]:
    """An extract's rows and its file lines, for all requests of the context."""
    if config.extract_type == "GLBALS":
        rows = materialize(gl_balance_extract(tables, config, context=context))
        return rows, gl_balance_lines(rows)
    if config.extract_type == "GLTRAN":
        rows = materialize(gl_transactions(tables, config, context=context, segments=5))
        return rows, journal_lines(rows, list(config.extras), stamp,
                                   segment_headings(tables.gl_ledgers, tables.gl_segments))
    if config.extract_type == "FABALS":
        rows, layout = fixed_asset_extract(tables, config, context=context), "fixed assets"
    else:
        run, layout = SUBLEDGERS[config.extract_type]
        rows = run(tables, config, requests=ok_context(context))
    rows = materialize(rows)
    return rows, subledger_lines(rows, context, LAYOUTS[layout])


def saved_balances(tables, records: DataFrame) -> DataFrame:
    """Balances of saved configurations, in every period that their ledgers have.

    Rows carry ``ledger_id, period_name``, the displayed segments, the description
    and the amounts.  Configurations that differ only in their ledger share a scan.
    """
    spark = tables.gl_ledgers.sparkSession
    ledgers: dict[ExtractConfig, list[tuple]] = {}
    for config in map(read_config, records.collect()):
        ledgers.setdefault(config.with_(code="", ledger_id=None), []).append((config.ledger_id,))
    parts = []
    for config, wanted in ledgers.items():
        requests = tables.gl_balances.select("ledger_id", "period_name").join(
            spark.createDataFrame(wanted, "ledger_id bigint"), "ledger_id", "left_semi")
        parts.append(gl_balances(tables, config, requests=requests).drop(
            "fiscalyear", "period", "periodenddate"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def run_saved_configs(tables, records: DataFrame, today: date, run_ts: datetime, out_dir: str,
                      instance: str) -> DataFrame:
    """One row per saved configuration: status, row count, totals and output file.

    Periods, currencies and rates are resolved before any extract runs.  A
    configuration that fails has no rows and no file, and others still run.
    """
    spark = tables.gl_ledgers.sparkSession
    configs = [read_config(r) for r in records.collect()]
    cutoffs = sorted({c.cutoff_days for c in configs if c.cutoff_days is not None})
    placed = {(r.ledger_id, r.cutoff_days): r.period_name for r in period_by_cutoff(
        tables.gl_ledgers, tables.gl_periods, today, cutoffs).collect()} if cutoffs else {}
    runs: dict[ExtractConfig, list[tuple]] = {}
    for c in configs:
        period = c.period_name or placed.get((c.ledger_id, c.cutoff_days))
        shared = c.with_(code="", ledger_id=None, period_name=None, cutoff_days=None)
        runs.setdefault(shared, []).append((c.code, c.ledger_id, period))
    contexts = {}
    for currency in {c.global_currency for c in runs}:
        asked = {(ledger, period) for c, wanted in runs.items() if c.global_currency == currency
                 for _, ledger, period in wanted}
        contexts[currency] = run_context(
            tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates, currency,
            spark.createDataFrame(list(asked), "ledger_id bigint, period_name string"))

    def run(config: ExtractConfig, wanted: list[tuple]) -> DataFrame:
        codes = spark.createDataFrame(
            wanted, "config_code string, ledger_id bigint, period_name string")
        request = ["ledger_id", "period_name"]
        try:
            context = materialize(contexts[config.global_currency].join(
                codes.select(request).distinct(), request))
            rows, lines = _extract(tables, config, context, run_ts.strftime("%Y%m%d%H%M%S"))
            name = extract_file_name(config.extract_type, instance, F.col("config_code"), run_ts)
            write_named_files(lines.join(codes, request).select(
                name.alias("file_name"), "place", "line"), f"{out_dir}/{config.extract_type}")
            return rows.join(codes, request).groupBy("config_code").agg(
                F.count("*").alias("row_count"), F.sum("ccy1amt").cast(TOTAL).alias("ccy1_total"),
                F.sum("ccy2amt").cast(TOTAL).alias("ccy2_total"),
                F.lit(None).cast("string").alias("failure"))
        except Exception as error:
            log.exception("%s extract failed", config.extract_type)
            return spark.createDataFrame(
                [(code, 0, None, None, f"FAILED_{type(error).__name__}")
                 for code, _, _ in wanted], RESULT)

    checkpoint_root(spark)
    with ThreadPoolExecutor(max_workers=4) as pool:  # the threads only submit Spark jobs
        parts = list(pool.map(run, *zip(*runs.items()))) if runs else []
    results = spark.createDataFrame([], RESULT)
    for part in parts:
        results = results.unionByName(part)
    statuses = None
    for currency, context in contexts.items():
        part = context.select("ledger_id", "period_name", "status",
                              F.lit(currency).alias("global_currency"))
        statuses = part if statuses is None else statuses.unionByName(part)
    requested = spark.createDataFrame(
        [(code, c.extract_type, ledger, period, c.global_currency)
         for c, wanted in runs.items() for code, ledger, period in wanted],
        "config_code string, extract_type string, ledger_id bigint, period_name string, "
        "global_currency string")
    if statuses is None:
        statuses = requested.select("ledger_id", "period_name", F.lit("").alias("status"),
                                    "global_currency")
    on = [requested[c].eqNullSafe(statuses[c])
          for c in ("ledger_id", "period_name", "global_currency")]
    counted = F.coalesce("row_count", F.lit(0))
    return (requested.join(statuses, on, "left").select(requested["*"], "status")
            .join(results, "config_code", "left").select(
                "config_code", "extract_type", "ledger_id",
                F.coalesce("failure", "status").alias("status"), counted.alias("row_count"),
                "ccy1_total", "ccy2_total",
                F.when(counted > 0, extract_file_name("", instance, F.col("config_code"), run_ts))
                .alias("file_name"))
            .withColumn("file_name", F.concat("extract_type", "file_name")))
