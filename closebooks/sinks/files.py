"""Named text files: one file per extract request, written and named by tasks.

An extract file has a fixed name, while Spark's writers name their own part files.
Here the lines of all files are sorted together over all tasks.  The ranges that tasks
get are chosen by the start of each line, so long lines stay off the driver.  Each task writes
the stretch of every file that it holds, so a large file has several writers.  A
second, small step puts each file's parts together in order and gives it its name.
The driver handles no file of its own but the folder that held the parts.

``out_dir`` may be any location that Hadoop and Arrow's file systems both reach.

Reading back keeps file order without a single task per file: each split is
numbered locally and offset by the line counts of the earlier splits of the
same file.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby, pairwise
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebooks.functions.formats import compact_timestamp, run_time
from closebooks.session import materialize, stored
from closebooks.sources.folders import hadoop_path

# Functions of this module travel to tasks as code, so that executors can write
# files without having this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRLF = "\r\n"
#: Characters of a line that count when lines are dealt out to tasks in order.
LINE_START = 300

#: File name prefixes per extract type.
FILE_PREFIXES = {"GLBALS": "GLBALS", "GLTRAN": "GLTRAN", "APBALS": "APBALS",
                 "ARBALS": "ARBALS", "FABALS": "FABALS", "INBALS": "INBALS",
                 "FXRATE": "FXRATE"}


def extract_file_name(prefix: str, instance: str, config_code: Column,
                      run_ts: datetime) -> Column:
    """``PREFIX_INSTANCE_CODE_yyyyMMddHHmmss.txt`` on a 24-hour clock."""
    stamp = compact_timestamp(run_time(run_ts))
    return F.concat(F.lit(f"{prefix}_{instance}_"), config_code, F.lit("_"), stamp,
                    F.lit(".txt"))


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system of a location, and the path in it."""
    uri = urlsplit(location)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.path.rstrip("/")
    found, path = fs.FileSystem.from_uri(location.replace("s3a:", "s3:", 1))
    return found, path.rstrip("/")


def write_named_files(lines: DataFrame, out_dir: str, line_sep: str = CRLF,
                      render_once: bool = False) -> DataFrame:
    """Write ``(file_name, place, line)`` rows as one text file per file name.

    A file's lines are ordered by ``place`` and then by the line.  Returns
    ``file_name, line_count``.  A rerun writes the same names and replaces the
    files; a reader sees the old file or the new one, never a part of it.

    Sorting reads the lines twice.  ``render_once`` stores them in between, which
    pays where many lines are rendered from their columns.
    """
    parts_dir = f"{out_dir.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    spark = lines.sparkSession
    hadoop, folder = hadoop_path(spark, parts_dir)
    hadoop.mkdirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(parts_dir)
        stretches = ((name, part) for b in batches for name, part in _stretches(b))
        number = TaskContext.get().partitionId()
        for name, found in groupby(stretches, key=lambda s: s[0]):
            path, count = f"{root}/{uuid.uuid4().hex}", 0
            with files.open_output_stream(path) as out:
                for _, part in found:
                    out.write(pc.binary_join(pa.ListArray.from_arrays([0, len(part)], part), line_sep)[0].as_buffer())
                    out.write(line_sep.encode())
                    count += len(part)
            yield pa.record_batch({"file_name": [name], "part": [number], "path": [path],
                                   "line_count": [count]})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(out_dir)
        for b in batches:
            for name, parts in zip(*(b.column(c).to_pylist() for c in ("file_name", "parts"))):
                _join([p["path"] for p in parts], f"{root}/{name}", files)
            yield b.select(["file_name", "line_count"])

    lines = lines.select("file_name", "place", "line")
    if render_once:
        lines = stored(lines, f"{parts_dir}/lines")
    written = materialize(
        lines.repartitionByRange("file_name", "place", F.substring("line", 1, LINE_START))
        .sortWithinPartitions("file_name", "place", "line")
        .select("file_name", "line")
        .mapInArrow(write, "file_name string, part long, path string, line_count long"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    done = materialize(
        written.repartition(tasks, "file_name").groupBy("file_name").agg(
            F.sort_array(F.collect_list(F.struct("part", "path"))).alias("parts"),
            F.sum("line_count").alias("line_count"))
        .mapInArrow(finish, "file_name string, line_count long"))
    hadoop.delete(folder, True)
    return done


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Neighbouring lines of one file."""
    names, lines = batch.columns
    changes = pc.indices_nonzero(pc.not_equal(names[1:], names[:-1])).to_pylist() if len(names) else []
    for start, end in pairwise([0, *(i + 1 for i in changes), len(names)]):
        if end > start:
            yield names[start].as_py(), lines[start:end]


def _join(parts: list[str], target: str, files: fs.FileSystem) -> None:
    """Put parts together in order under their final name.

    Parts go last, so when one is missing, an earlier attempt of the task has
    already given the file its name.
    """
    if any(info.type == fs.FileType.NotFound for info in files.get_file_info(parts)):
        return
    whole = parts[0]
    if len(parts) > 1:
        whole += "-whole"
        with files.open_output_stream(whole) as out:
            for part in parts:
                with files.open_input_stream(part) as source:
                    while data := source.read(2 ** 24):
                        out.write(data)
    files.move(whole, target)


def read_named_files(spark: SparkSession, out_dir: str, pattern: str = "*.txt",
                     line_sep: str = CRLF) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files in ``out_dir``, 0-based."""
    raw = (spark.read.option("lineSep", line_sep).option("pathGlobFilter", pattern)
           .text(out_dir)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line")))
    blocks = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_mid").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int")
        .alias("line_no"), "line")
