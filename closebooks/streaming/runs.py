"""Incremental and streaming extracts.

* ``incremental_transactions``: journal lines posted after each request's
  stored high-water mark, up to the newest posting in scope; the slice is
  written first, to a folder of its own, and the new marks are appended
  afterwards, so a run that fails in between is repeated in full.
* ``stream_transactions``: journal lines as a file stream.  Each micro-batch is
  joined to the static tables and written under its batch id, so a replayed batch
  overwrites itself and a restart from the checkpoint neither loses nor repeats
  lines.  The keys of delivered lines are stored by ranges of journals; a batch
  reads the ranges that it touches and drops what was delivered before.  The
  stream itself keeps no state and has no watermark: late postings are delivered.
* ``stream_payables``: trial-balance rows as a stream, reduced per batch to
  sums per account, currency and day; the balances are the running sums over
  these days, equal to the batch payables extract.  Rows dated after the
  last requested period end stay stored for when that period is requested.
* ``stream_rate_snapshot``: daily quotes as a stream, all kept, so a later
  effective date finds them too; the snapshot is recomputed over them.

The last two merge what they store into a snapshot on each run (see ``batches``).
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from closebooks.functions.formats import run_time
from closebooks.plans.context import run_context
from closebooks.session import materialize, new_work_dir, stored
from closebooks.sources.folders import child_folders
from closebooks.sources.tables import SCHEMAS, empty_to_null, schema_of
from closebooks.streaming.batches import read_merged, stored_folders, write_batch

MARK_SCHEMA = ("config_code string, ledger_id bigint, period_year int, period_name string, "
               "mark timestamp_ntz, recorded timestamp_ntz")
NO_MARK = datetime(1900, 1, 1)


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MARK_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], MARK_SCHEMA)


def last_marks(marks: DataFrame, config_code: str) -> DataFrame:
    """Largest stored mark per (ledger, year, period) of one config."""
    return (marks.filter(F.col("config_code") == F.lit(config_code))
            .groupBy("ledger_id", "period_year", "period_name")
            .agg(F.max("mark").alias("last_mark")))


def next_slice(tables, config, marks_path: str, segments: int = 1) -> tuple[DataFrame, DataFrame]:
    """Journal lines posted since each request's stored mark, and the requests.

    A request is a ledger and period that has journals, or the config's period in
    every ledger that has it.  Periods, currencies and rates are resolved first
    (the run context).  Only lines of headers posted after the request's stored
    mark are read; the new ``mark`` is the largest posted time of those that are
    in scope, whatever their balance type or account flag, or the old mark when
    there are none.
    """
    from closebooks.plans.common import extract_context, scoped_accounts
    from closebooks.plans.gl_transactions import gl_transactions

    request = ["ledger_id", "period_name"]
    if config.period_name is None:
        requests = tables.gl_je_headers.select(*request).distinct()
    else:
        requests = tables.gl_ledgers.select("ledger_id", F.lit(config.period_name).alias("period_name"))
    if config.ledger_id is not None:
        requests = requests.filter(F.col("ledger_id") == F.lit(config.ledger_id))
    context = run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                          config.global_currency, requests)
    if config.period_name is not None:
        context = context.filter(F.col("status") != "PERIOD_DETAILS_")
    lower = last_marks(read_marks(tables.gl_ledgers.sparkSession, marks_path), config.code)
    marked = materialize(
        context.select(*request, "period_year")
        .join(lower, [*request, "period_year"], "left")
        .withColumn("last_mark", F.coalesce("last_mark", run_time(NO_MARK))))
    new = (tables.gl_je_headers.join(marked.drop("period_year"), request)
           .filter(F.col("posted_date") > F.col("last_mark")).drop("last_mark"))
    posted = tables.gl_je_lines
    if config.period_name is not None:
        # One period has few of all journals.  Once they are stored, Spark knows how few and
        # sends them to the lines, so that only the period's lines are shuffled.
        new = stored(new, f"{new_work_dir(new.sparkSession, 'new-journals')}/headers")
        posted = posted.join(new.select("je_header_id"), "je_header_id", "left_semi")
    accounts = scoped_accounts(tables, config, enabled_only=False, typed_only=False).select(
        "code_combination_id", "chart_of_accounts_id")
    current = (tables.gl_je_lines.filter(F.col("status") == "P")
               .select("je_header_id", "code_combination_id")
               .join(new.select("je_header_id", *request, "posted_date"), "je_header_id")
               .join(extract_context(tables, config, context=context).select(
                   *request, "chart_of_accounts_id"), request)
               .join(accounts, ["code_combination_id", "chart_of_accounts_id"], "left_semi")
               .groupBy(*request).agg(F.max("posted_date").alias("current_mark")))
    bounds = materialize(marked.join(current, request, "left"))
    lines = (gl_transactions(tables, config, context=context, lines=posted, headers=new, segments=segments)
             .join(bounds.select(*request, "current_mark"), request)
             .filter(F.col("postingdate") <= F.col("current_mark")).drop("current_mark"))
    return lines, bounds.select(*request, F.col("period_year").cast("int").alias("period_year"),
                                F.coalesce("current_mark", "last_mark").alias("mark"))


def mark_rows(requests: DataFrame, config, run_ts: datetime) -> DataFrame:
    """Rows of the mark table for the requests of one run."""
    return requests.select(F.lit(config.code).alias("config_code"), "ledger_id", "period_year",
                           "period_name", "mark", run_time(run_ts).alias("recorded"))


def incremental_transactions(tables, config, marks_path: str, out_dir: str,
                             run_ts: datetime) -> DataFrame:
    """Run one incremental transaction extract; returns the slice read back.

    The marks follow once the slice is written: every request gets one.
    """
    lines, requests = next_slice(tables, config, marks_path)
    slice_path = f"{out_dir.rstrip('/')}/slice-{uuid.uuid4().hex}"
    lines.write.parquet(slice_path)
    mark_rows(requests, config, run_ts).write.mode("append").parquet(marks_path)
    return lines.sparkSession.read.parquet(slice_path)


def _stream(spark: SparkSession, table: str, source_dir: str, file_glob: str,
            max_files: int | None) -> DataFrame:
    reader = (spark.readStream.schema(schema_of(table))
              .option("pathGlobFilter", file_glob))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return empty_to_null(reader.parquet(source_dir))


def _run_until_consumed(df: DataFrame, batch_fn, checkpoint: str) -> None:
    q = (df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


#: Journals whose delivered line keys are stored together.
JOURNAL_RANGE = 1_000_000


def _not_delivered(rows: DataFrame, keys_path: str, batch_id: int) -> DataFrame:
    """Lines that no other batch has delivered."""
    spark = rows.sparkSession
    ranges = [r[0] for r in rows.select(_journal_range()).distinct().collect()]
    known = [f"{keys_path}/journals={r}" for r in ranges]
    known = [path for path in known if child_folders(spark, path)]
    if not known:
        return rows
    keys = (spark.read.option("basePath", keys_path)
            .schema("documentnumber bigint, je_line_num int, journals bigint, batch_id bigint")
            .parquet(*known).filter(F.col("batch_id") != batch_id))
    return rows.join(keys.select("documentnumber", "je_line_num"), ["documentnumber", "je_line_num"],
                     "left_anti")


def _journal_range():
    return F.floor(F.col("documentnumber") / F.lit(JOURNAL_RANGE)).alias("journals")


def stream_transactions(tables, config, source_dir: str, file_glob: str, out_dir: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Deliver every posted journal line exactly once from a stream of line files."""
    from closebooks.plans.gl_transactions import gl_transactions

    spark = tables.gl_ledgers.sparkSession
    deliveries, keys = f"{out_dir}/deliveries", f"{out_dir}/delivered_keys"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(gl_transactions(tables, config, lines=batch))
        write_batch(_not_delivered(rows, keys, batch_id), deliveries, batch_id)
        # Keys come second: a batch stopped in between runs again and finds none of its own.
        (spark.read.schema(rows.schema).parquet(f"{deliveries}/batch_id={batch_id}")
         .select("documentnumber", "je_line_num", _journal_range(), F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("journals", "batch_id").parquet(keys))

    _run_until_consumed(_stream(spark, "gl_je_lines", source_dir, file_glob, max_files), deliver,
                        checkpoint)
    schema = gl_transactions(tables, config, lines=spark.createDataFrame([], schema_of("gl_je_lines"))).schema
    folders, _ = stored_folders(spark, deliveries)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


DAY_SUMS = ("ledger_id bigint, code_combination_id bigint, trx_currency_code string, day date, "
            "local decimal(38,4), trans decimal(38,4)")


def stream_payables(tables, config, source_dir: str, file_glob: str, out_dir: str,
                    checkpoint: str, max_files: int | None = None,
                    requests: DataFrame | None = None) -> DataFrame:
    """Payables balances from a stream of trial-balance files."""
    from closebooks.operators.cumulative import assign_buckets
    from closebooks.plans.subledgers import payables_day_sums, payables_from_sums, \
        period_end_requests

    spark = tables.gl_ledgers.sparkSession
    req = requests if requests is not None else period_end_requests(tables, config)
    amounts = [F.col(c).cast("decimal(38,4)").alias(c) for c in ("local", "trans")]

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        sums = payables_day_sums(tables, config, batch)
        write_batch(sums.select("ledger_id", "code_combination_id", "trx_currency_code", "day", *amounts),
                    f"{out_dir}/days", batch_id)

    def merge(days: DataFrame) -> DataFrame:
        return days.groupBy("ledger_id", "code_combination_id", "trx_currency_code", "day").agg(
            *(F.sum(c).cast("decimal(38,4)").alias(c) for c in ("local", "trans")))

    _run_until_consumed(_stream(spark, "xla_trial_balances", source_dir, file_glob, max_files),
                        reduce_batch, checkpoint)
    days = read_merged(spark, f"{out_dir}/days", DAY_SUMS, merge)
    sums = assign_buckets(days, F.col("day"), req.select("ledger_id", "end_date"))
    return payables_from_sums(tables, config, sums, req)


def stream_rate_snapshot(spark: SparkSession, source_dir: str, file_glob: str, out_dir: str,
                         checkpoint: str, as_of, rate_type: str = "Corporate",
                         max_files: int | None = None) -> DataFrame:
    """Rate snapshot as of ``as_of`` maintained from a stream of quote files."""
    from closebooks.operators.currency import rate_snapshot, three_letter_pairs

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(three_letter_pairs(batch), f"{out_dir}/quotes", batch_id)

    _run_until_consumed(_stream(spark, "gl_daily_rates", source_dir, file_glob, max_files), keep,
                        checkpoint)
    quotes = read_merged(spark, f"{out_dir}/quotes", SCHEMAS["gl_daily_rates"], lambda rows: rows)
    return rate_snapshot(quotes, as_of, rate_type, rate_type)
