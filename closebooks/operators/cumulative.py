"""Balances accumulated to every period end, without replicating facts.

The payables and receivables extracts report, for each period end, the sum of
all movements on or before it.  Joining every fact row to every later period
would multiply the facts by the number of periods.  Instead:

1. each row is assigned to one bucket: the first requested period end on or
   after its cut date (rows before the first period fall in the first one;
   rows after the last are dropped);
2. rows are summed per key and bucket (partial aggregation on the map side,
   so a hot key costs nothing extra);
3. each key series is expanded to every requested period from its first
   bucket on -- exactly the output rows -- and a running sum over the
   ledger's period order gives the balance at each period end.

The bucket lookup is a per-ledger day table (ledgers x calendar days), a
dimension whose size does not depend on the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebooks.session import materialize


def cut_day(ts: Column, midnight_inclusive: bool = False) -> Column:
    """The day from which a timestamp counts.

    With ``midnight_inclusive`` a time after 00:00 counts from the next day,
    as for filters of the form ``ts <= end_date 00:00``.
    """
    day = F.to_date(ts)
    if not midnight_inclusive:
        return day
    return F.when(ts > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def bucket_days(requests: DataFrame) -> DataFrame:
    """``(ledger_id, _day, _bucket_end)``: each day mapped to its period end.

    ``requests`` has ``ledger_id, period_name, end_date`` and optionally
    ``start_date``; the first period covers its own days only, earlier days
    are clamped to it by ``assign_buckets``.
    """
    w = Window.partitionBy("ledger_id").orderBy("end_date")
    has_start = "start_date" in requests.columns
    first_lo = F.col("start_date") if has_start else F.date_sub("end_date", 0)
    r = requests.select("ledger_id", "end_date",
                        F.coalesce(F.date_add(F.lag("end_date").over(w), 1), first_lo)
                        .alias("_lo"))
    return r.select("ledger_id", F.explode(F.sequence("_lo", "end_date")).alias("_day"),
                    F.col("end_date").alias("_bucket_end"))


def assign_buckets(facts: DataFrame, cut: Column, requests: DataFrame) -> DataFrame:
    """Add ``_bucket_end`` to facts (dropping rows after the last period end)."""
    bounds = requests.groupBy("ledger_id").agg(F.min("end_date").alias("_first_end"),
                                               F.max("end_date").alias("_last_end"))
    first_days = bucket_days(requests).groupBy("ledger_id").agg(F.min("_day").alias("_first_day"))
    f = (facts.withColumn("_cut", cut)
         .filter(F.col("_cut").isNotNull())
         .join(bounds.join(first_days, "ledger_id"), "ledger_id")
         .filter(F.col("_cut") <= F.col("_last_end"))
         .withColumn("_day", F.greatest(F.col("_cut"), F.col("_first_day"))))
    return (f.join(bucket_days(requests), ["ledger_id", "_day"])
            .drop("_cut", "_first_end", "_last_end", "_first_day", "_day"))


def running_balances(bucketed_sums: DataFrame, keys: list[str], measures: list[str],
                     requests: DataFrame) -> DataFrame:
    """Expand each key series over the requested periods and accumulate.

    ``bucketed_sums`` has ``ledger_id``, ``keys``, ``_bucket_end`` and the
    ``measures``; the result has one row per key and requested period from the
    key's first bucket on, with the measures summed up to that period end and
    the request columns (``period_name``, ``end_date`` ...) attached.
    """
    # The bucket sums feed two branches (series starts and the running sum);
    # keeping them, much smaller than the facts, scans the facts once.
    bucketed_sums = materialize(bucketed_sums)
    series = (bucketed_sums.groupBy("ledger_id", *keys)
              .agg(F.min("_bucket_end").alias("_from")))
    # The series table is small but expands to one row per period: spread it
    # over all shuffle partitions with a fixed-count shuffle on a hash of the
    # key, which adaptive execution keeps (it would merge a shuffle on the
    # aggregation keys themselves into a single task for a table this small).
    n = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = series.repartition(n, F.xxhash64("ledger_id", *keys))
    # Each series takes its ledger's period ends from a small per-ledger list
    # and explodes the ones from its first bucket on, inside its own partition.
    req_cols = [c for c in requests.columns if c != "ledger_id"]
    calendars = requests.groupBy("ledger_id").agg(
        F.sort_array(F.collect_list(F.struct(*req_cols))).alias("_periods"))
    dense = (series.join(calendars, "ledger_id")
             .select("ledger_id", *keys,
                     F.explode(F.filter("_periods", lambda p: p["end_date"] >= F.col("_from")))
                     .alias("_p"))
             .select("ledger_id", *keys, *[F.col(f"_p.{c}").alias(c) for c in req_cols]))
    # Keys may be NULL (an account without a description): match them null-safely.
    sums = bucketed_sums.select(*[F.col(c).alias(f"_s_{c}") for c in ["ledger_id", *keys]],
                                F.col("_bucket_end").alias("_s_end"), *measures)
    on = [dense["ledger_id"] == sums["_s_ledger_id"], dense["end_date"] == sums["_s_end"],
          *[dense[k].eqNullSafe(sums[f"_s_{k}"]) for k in keys]]
    joined = dense.join(sums, on, "left").drop(*[c for c in sums.columns
                                                 if c.startswith("_s_")])
    w = (Window.partitionBy("ledger_id", *keys).orderBy("end_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined
    for m in measures:
        out = out.withColumn(m, F.sum(F.col(m)).over(w))
    return out


def cumulative_sums(facts: DataFrame, cut: Column, keys: list[str],
                    measures: dict[str, Column], requests: DataFrame) -> DataFrame:
    """Sum ``measures`` of ``facts`` up to every requested period end per key.

    ``facts`` carry ``ledger_id``; ``requests`` has one row per ledger and
    period with ``period_name`` and ``end_date``.  A measure is NULL at a
    period end only when every contributing value was NULL.
    """
    b = assign_buckets(facts, cut, requests.select("ledger_id", "end_date",
                                                   *(["start_date"] if "start_date"
                                                     in requests.columns else [])))
    sums = b.groupBy("ledger_id", *keys, "_bucket_end").agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()])
    return running_balances(sums, keys, list(measures), requests)
