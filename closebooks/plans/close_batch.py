"""A whole period close: every extract type for every ledger of one period.

Requests are resolved once for all ledgers (one small context shared by all
extracts).  The extracts run concurrently.  Each extract's rows are
checkpointed, counted per ledger for the manifest and written as one file per
ledger; a request that fails
validation writes nothing and counts 0, and the other requests still run.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.operators.currency import rate_snapshot
from closebooks.plans.context import run_context
from closebooks.plans.delivery import NoRates, deliver_rate_snapshot, gl_balance_file_name, \
    gl_transaction_file_name, write_gl_balance_files, write_journal_files
from closebooks.plans.gl_balances import gl_balance_extract
from closebooks.plans.gl_transactions import OFFERED_EXTRAS, gl_transactions
from closebooks.plans.subledger_files import LAYOUTS, subledger_file_name, write_subledger_files
from closebooks.plans.subledgers import ap_balance_extract, ar_balance_extract, \
    fixed_asset_extract
from closebooks.session import checkpoint_root, materialize
from closebooks.sinks.files import read_named_files
from closebooks.sources.configs import ExtractConfig

log = logging.getLogger(__name__)

#: File layouts of the subledger extracts.
SUBLEDGERS = {"APBALS": LAYOUTS["payables"], "ARBALS": LAYOUTS["receivables"],
              "FABALS": LAYOUTS["fixed assets"]}


def _result(etype: str, future: Future, ledgers: DataFrame) -> DataFrame:
    """Manifest rows of one extract; an error in it is reported, not passed on."""
    try:
        return future.result()
    except Exception as error:
        log.exception("%s extract failed", etype)
        return ledgers.select(
            F.lit(etype).alias("extract_type"), "ledger_id",
            F.lit(0).cast("bigint").alias("row_count"),
            F.when(F.col("status") == "OK", F.lit(f"FAILED_{type(error).__name__}"))
            .otherwise(F.col("status")).alias("status"), F.lit(None).cast("string").alias("file_name"))


def close_batch_run(tables, period_name: str, run_ts: datetime, out_dir: str,
                    instance: str = "ERP1", global_currency: str = "USD") -> DataFrame:
    """Manifest ``(extract_type, ledger_id, row_count, status, file_name)`` of a period close.

    Every extract's files are written to ``out_dir/files``, each in its own
    layout; a rerun replaces the run's own files.
    """
    spark = tables.gl_ledgers.sparkSession
    requests = tables.gl_ledgers.select("ledger_id", F.lit(period_name).alias("period_name"))
    ctx = run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                      global_currency, requests)
    config = ExtractConfig(period_name=period_name, global_currency=global_currency,
                           extras=tuple(OFFERED_EXTRAS))
    ending = ctx.filter((F.col("status") == "OK") & ~F.col("is_adjusting"))
    extracts = {
        "GLBALS": gl_balance_extract(tables, config, context=ctx),
        "GLTRAN": gl_transactions(tables, config, context=ctx, segments=5),
        "APBALS": ap_balance_extract(tables, config, requests=ending),
        "ARBALS": ar_balance_extract(tables, config, requests=ending),
        "FABALS": fixed_asset_extract(tables, config, context=ctx),
    }
    names = {"GLBALS": gl_balance_file_name(instance, run_ts),
             "GLTRAN": gl_transaction_file_name(instance, run_ts)} | {
        etype: subledger_file_name(layout, instance, run_ts) for etype, layout in SUBLEDGERS.items()}
    asked = ctx.filter(F.col("period_year").isNotNull()).select("ledger_id", "period_name", "status")
    files = f"{out_dir}/files"

    def run_extract(etype: str, df: DataFrame) -> DataFrame:
        kept = materialize(df)
        if etype == "GLBALS":
            write_gl_balance_files(kept, files, instance, run_ts)
        elif etype == "GLTRAN":
            write_journal_files(kept, tables, list(config.extras), files, instance, run_ts)
        else:
            write_subledger_files(kept, ctx, SUBLEDGERS[etype], files, instance, run_ts)
        counts = kept.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("n"))
        return asked.join(counts, "ledger_id", "left").select(
            F.lit(etype).alias("extract_type"), "ledger_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"), "status",
            F.when(F.col("n") > 0, names[etype]).alias("file_name"))

    # The extracts are independent Spark jobs.  Submitting them from separate
    # driver threads lets their stages share the cluster's cores instead of
    # running one after another; the threads only submit jobs.
    checkpoint_root(spark)  # resolve the shared folder once, before the threads use it
    with ThreadPoolExecutor(max_workers=len(extracts)) as pool:
        futures = [pool.submit(run_extract, etype, df) for etype, df in extracts.items()]
        parts = [_result(etype, f, asked) for etype, f in zip(extracts, futures)]
    end = ctx.filter(F.col("end_date").isNotNull()).agg(F.max("end_date")).first()[0]
    try:
        sent = deliver_rate_snapshot(
            rate_snapshot(tables.gl_daily_rates, end, "Corporate", "Corporate"), files, instance,
            "FX-CORP", run_ts).select("row_count", F.lit("OK").alias("status"), "file_name")
    except NoRates:  # the file holds its header alone
        sent = spark.createDataFrame([(0, "NO_RATES", None)],
                                     "row_count bigint, status string, file_name string")
    out = sent.select(F.lit("FXRATE").alias("extract_type"),
                      F.lit(None).cast("bigint").alias("ledger_id"), "row_count", "status", "file_name")
    for part in parts:
        out = out.unionByName(part)
    out.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def close_batch_files(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Every line of a close's files: ``file_name, line_no, extract_type, ledger_id, line``."""
    lines = read_named_files(manifest.sparkSession, f"{out_dir}/files")
    return lines.join(manifest.select("file_name", "extract_type", "ledger_id"), "file_name").select(
        "file_name", "line_no", "extract_type", "ledger_id", "line")
