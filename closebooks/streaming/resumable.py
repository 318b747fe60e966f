"""Journal deliveries that finish even when they are stopped halfway.

A run first stores what it is about to deliver: its lines, its requests with their
new marks, and its time.  Files, manifest and marks are then made from that record
alone, each under the run's id, so every step can be repeated and gives the same
result, whatever has been posted in between.  The marks come last.  Once they are
there, the run is complete and starting it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebooks.functions.formats import run_time
from closebooks.plans.delivery import gl_transaction_file_name, write_journal_files
from closebooks.sinks.outbox import run_manifest
from closebooks.sources.folders import is_complete
from closebooks.streaming.runs import mark_rows, next_slice

FILES, MANIFEST, MARKS = STEPS = ("FILES", "MANIFEST", "MARKS")


def deliver_journals(tables, config, store: str, run_id: str, run_ts: datetime, instance: str,
                     submitted_by: str, after_step: Callable[[str], None] = lambda step: None) -> None:
    """Deliver the journals posted since the last run, or finish the run ``run_id``.

    ``store`` holds ``files``, and ``manifest`` and ``marks`` with a folder per
    run.  ``after_step`` is called with each of ``STEPS`` once it is done.  One run
    at a time may write to a store.
    """
    spark = tables.gl_ledgers.sparkSession
    record, manifest, marks = (f"{store}/{part}/run_id={run_id}" for part in ("runs", "manifest", "marks"))
    if is_complete(spark, marks):
        return
    if not is_complete(spark, f"{record}/requests"):
        lines, requests = next_slice(tables, config, f"{store}/marks", segments=5)
        lines.write.mode("overwrite").parquet(f"{record}/lines")
        requests.withColumn("run_ts", run_time(run_ts)).write.mode("overwrite").parquet(
            f"{record}/requests")
    lines, requests = (spark.read.parquet(f"{record}/{part}") for part in ("lines", "requests"))
    started = requests.agg(F.max("run_ts")).first()[0] or run_ts
    if not is_complete(spark, manifest):
        write_journal_files(lines, tables, list(config.extras), f"{store}/files", instance, started)
        after_step(FILES)
        run_manifest(requests, lines, gl_transaction_file_name(instance, started), started,
                     submitted_by).write.mode("overwrite").parquet(manifest)
        after_step(MANIFEST)
    mark_rows(requests, config, started).write.mode("overwrite").parquet(marks)
    after_step(MARKS)


def stored_table(spark: SparkSession, store: str, part: str) -> DataFrame:
    """The ``manifest`` or the ``marks`` of all runs, with their ``run_id``."""
    return spark.read.parquet(f"{store}/{part}")
