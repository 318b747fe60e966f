"""Journal lines: deduplication, header join and posting filters.

Journal lines are the largest table.  A line is identified by
``(je_header_id, je_line_num)``; exact re-landed copies count once.

A journal's lines are joined to its header in stretches of ``STRETCH`` line
numbers.  Nearly all journals have one.  A journal that holds a large part of all
lines has many, which go to different tasks.  A line and its copies share a
stretch, so one shuffle of the lines serves both the join and the removal of copies.

The number of tasks follows the number of lines, so that a task's memory stays the
same however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["je_header_id", "je_line_num"]
#: Line numbers of a journal that are joined to its header in one task.
STRETCH = 100_000
#: Lines that one task sorts and joins, on average.
TASK_LINES = 250_000


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per (je_header_id, je_line_num)."""
    return lines.dropDuplicates(LINE_KEY)


def tasks_for(lines: DataFrame) -> int:
    """Tasks that share the lines: at least two per core, and more for more lines.

    A whole table's lines are counted from its file footers, filtered ones by reading them.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return max(2 * cores, -(-lines.count() // TASK_LINES))


def _first_of(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, sorted by the keys within each task."""
    copies = Window.partitionBy(*keys).orderBy(keys[-1])
    return rows.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").drop("copy")


def join_headers(lines: DataFrame, headers: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every line of a header once, with the header's columns.

    ``task`` is the number of the task that holds the line.  Sums per ``task`` and
    other columns need no further shuffle.
    """
    tasks = tasks or tasks_for(lines)
    number = F.col("je_line_num")
    stretch = F.coalesce(F.floor(number / F.lit(STRETCH)), F.lit(0)).alias("stretch")
    # Only journals with high line numbers have further stretches; the filter
    # reaches the scan, which skips nearly all data.
    further = (lines.filter((number >= STRETCH) | (number < 0))
               .select("je_header_id", stretch).distinct())
    everywhere = headers.withColumn("stretch", F.lit(0).cast("bigint")).unionByName(
        headers.join(further, "je_header_id"))
    task = F.pmod(F.xxhash64("je_header_id", "stretch"), F.lit(tasks)).cast("int")
    place = ["je_header_id", "stretch", "task"]
    # Copies go before the join, which then finds both sides sorted.
    one_each = [_first_of(rows.withColumn("task", task).repartitionById(tasks, F.col("task")), keys)
                for rows, keys in ((lines.select("*", stretch), [*place, "je_line_num"]), (everywhere, place))]
    return one_each[0].join(one_each[1], place).drop("stretch")


def lines_with_headers(lines: DataFrame, headers: DataFrame, header_cols: list[str],
                       tasks: int | None = None) -> DataFrame:
    """Unique lines joined to the listed header columns.

    Header columns are renamed with a ``h_`` prefix where they clash with line
    columns (``status``, ``creation_date``).
    """
    clash = {"status", "creation_date", "description"}
    hdr = headers.select("je_header_id", *[F.col(c).alias(f"h_{c}") if c in clash else F.col(c)
                                           for c in header_cols])
    return join_headers(lines, hdr, tasks)


def signed_amount(dr: str, cr: str):
    """Debit minus credit with NULL as zero."""
    return F.coalesce(F.col(dr), F.lit(0)) - F.coalesce(F.col(cr), F.lit(0))
