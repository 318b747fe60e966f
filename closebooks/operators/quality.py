"""Data-quality checks on landed tables: quarantines and roll-forward checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.operators.journals import LINE_KEY
from closebooks.session import materialize

LINE_REASONS = ("DUPLICATE", "NO_HEADER", "UNKNOWN_ACCOUNT", "NO_AMOUNT", "BOTH_SIDES")


def classify_journal_lines(lines: DataFrame, headers: DataFrame,
                           accounts: DataFrame) -> DataFrame:
    """Every landed line with ``reason``: the first problem that applies, or NULL.

    Order: DUPLICATE (a later copy of a line key; the first copy in file order
    is judged on the other rules), NO_HEADER, UNKNOWN_ACCOUNT, NO_AMOUNT (all
    four amounts NULL), BOTH_SIDES (both accounted sides non-zero).  Header and
    account existence are left joins to their distinct keys; copies are found
    with a row number per line key, one shuffle of the lines.
    """
    ordered = lines.withColumn("_seq", F.monotonically_increasing_id())
    w = Window.partitionBy(*LINE_KEY).orderBy("_seq")
    ranked = ordered.withColumn("_copy", F.row_number().over(w))
    hdr = headers.select("je_header_id").distinct().withColumn("_has_header", F.lit(True))
    acc = (accounts.select("code_combination_id").distinct()
           .withColumn("_known_account", F.lit(True)))
    df = ranked.join(hdr, "je_header_id", "left").join(acc, "code_combination_id", "left")
    amounts = ["accounted_dr", "accounted_cr", "entered_dr", "entered_cr"]
    no_amount = F.lit(True)
    for a in amounts:
        no_amount = no_amount & F.col(a).isNull()
    both = ((F.col("accounted_dr").isNotNull() & (F.col("accounted_dr") != 0))
            & (F.col("accounted_cr").isNotNull() & (F.col("accounted_cr") != 0)))
    reason = (F.when(F.col("_copy") > 1, F.lit("DUPLICATE"))
              .when(F.col("_has_header").isNull(), F.lit("NO_HEADER"))
              .when(F.col("_known_account").isNull(), F.lit("UNKNOWN_ACCOUNT"))
              .when(no_amount, F.lit("NO_AMOUNT"))
              .when(both, F.lit("BOTH_SIDES")))
    return df.withColumn("reason", reason).drop("_seq", "_copy", "_has_header", "_known_account")


def quarantine_summary(classified: DataFrame, keys: list[str], count_name: str) -> DataFrame:
    """Quarantined rows counted per key and reason."""
    return (classified.filter(F.col("reason").isNotNull())
            .groupBy(*keys, "reason").agg(F.count(F.lit(1)).cast("bigint").alias(count_name)))


def journal_line_quarantine(lines: DataFrame, headers: DataFrame,
                            accounts: DataFrame) -> DataFrame:
    """``(je_header_id, je_line_num, reason, copies)`` of quarantined lines."""
    return quarantine_summary(classify_journal_lines(lines, headers, accounts), LINE_KEY,
                              "copies")


def classify_trial_balance(tb: DataFrame) -> DataFrame:
    """Trial-balance rows with ``reason`` NO_DATE or NO_AMOUNT (or NULL).

    Repeated identical rows are not errors; each copy is judged on its own.
    """
    no_amount = F.lit(True)
    for a in ["acctd_rounded_dr", "acctd_rounded_cr", "entered_rounded_dr", "entered_rounded_cr"]:
        no_amount = no_amount & F.col(a).isNull()
    reason = (F.when(F.col("gl_date").isNull(), F.lit("NO_DATE"))
              .when(no_amount, F.lit("NO_AMOUNT")))
    return tb.withColumn("reason", reason)


def trial_balance_quarantine(tb: DataFrame) -> DataFrame:
    """``(ledger_id, invoice_id, reason, rows)`` of rows no payables extract can use."""
    return quarantine_summary(classify_trial_balance(tb), ["ledger_id", "invoice_id"], "rows")


def write_split(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with their reason) to two tables.

    The rows are classified once, so the two outputs come from the same
    computation even if an executor is lost.
    """
    done = materialize(classified)
    done.filter(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    done.filter(F.col("reason").isNotNull()).write.parquet(quarantine_path)


def balance_roll_forward_check(balances: DataFrame) -> DataFrame:
    """Balance rows whose opening differs from the previous row's opening plus net.

    Series are (ledger, account, currency, balance type) ordered by year and
    period number; gaps are not errors.  A NULL among the six values compared
    reports the row too.  The window's partitions are single account series,
    bounded by the number of periods.
    """
    series = ["ledger_id", "code_combination_id", "currency_code", "actual_flag"]
    w = Window.partitionBy(*series).orderBy("period_year", "period_num")
    prev = {c: F.lag(c).over(w) for c in ("begin_balance_dr", "begin_balance_cr",
                                          "period_net_dr", "period_net_cr")}
    df = balances.select(
        *series, "period_name", "begin_balance_dr", "begin_balance_cr",
        (F.row_number().over(w) > 1).alias("_has_prev"),
        (prev["begin_balance_dr"] + prev["period_net_dr"]).cast("decimal(21,4)")
        .alias("expected_dr"),
        (prev["begin_balance_cr"] + prev["period_net_cr"]).cast("decimal(21,4)")
        .alias("expected_cr"),
        prev["begin_balance_dr"].isNull().alias("_n1"), prev["begin_balance_cr"].isNull().alias("_n2"),
        prev["period_net_dr"].isNull().alias("_n3"), prev["period_net_cr"].isNull().alias("_n4"))
    bad = ((F.col("begin_balance_dr") != F.col("expected_dr"))
           | (F.col("begin_balance_cr") != F.col("expected_cr"))
           | F.col("begin_balance_dr").isNull() | F.col("begin_balance_cr").isNull()
           | F.col("_n1") | F.col("_n2") | F.col("_n3") | F.col("_n4"))
    return df.filter(F.col("_has_prev") & F.coalesce(bad, F.lit(True))).select(
        *series, "period_name", "begin_balance_dr", "begin_balance_cr", "expected_dr",
        "expected_cr")


# Reference SQL (DuckDB): trial-balance rows no payables extract can use.
TRIAL_BALANCE_QUARANTINE_SQL = """
SELECT ledger_id, invoice_id, reason, count(*) AS rows FROM (
  SELECT ledger_id, invoice_id,
         CASE WHEN gl_date IS NULL THEN 'NO_DATE'
              WHEN acctd_rounded_dr IS NULL AND acctd_rounded_cr IS NULL
               AND entered_rounded_dr IS NULL AND entered_rounded_cr IS NULL THEN 'NO_AMOUNT'
         END AS reason
  FROM xla_trial_balances)
WHERE reason IS NOT NULL GROUP BY ALL
"""
