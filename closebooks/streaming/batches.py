"""What a stream has stored, batch by batch, in a shared folder.

Every micro-batch is written under its id, so a batch that runs again replaces
itself.  Tables that are read as a whole are merged into snapshots now and then:
a reader takes the latest complete snapshot and the batches after it.  Older
folders stay until whoever keeps the storage removes them; nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebooks.sources.folders import child_folders

BATCH, SNAPSHOT = "batch_id=", "snapshot="


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch; running it again replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}{batch_id}")


def stored_folders(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """Folders that hold all rows so far, and the number of the last batch (-1 for none).

    A snapshot counts once it is complete.
    """
    batches, snapshots = [], []
    for name, complete in child_folders(spark, path):
        for prefix, found in ((BATCH, batches), (SNAPSHOT, snapshots)):
            if name.startswith(prefix) and complete:
                found.append(int(name[len(prefix):]))
    latest = max(snapshots, default=-1)
    newer = sorted(b for b in batches if b > latest)
    folders = [f"{path}/{SNAPSHOT}{latest}"] * (latest >= 0) + [f"{path}/{BATCH}{b}" for b in newer]
    return folders, max([latest, *newer])


def read_merged(spark: SparkSession, path: str, schema: str,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All stored rows after ``merge``, which may be applied to its own results.

    Batches newer than the last snapshot are merged with it into the next one.
    """
    folders, last = stored_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    if folders != [f"{path}/{SNAPSHOT}{last}"]:
        merge(spark.read.schema(schema).parquet(*folders)).write.mode("overwrite").parquet(
            f"{path}/{SNAPSHOT}{last}")
    return spark.read.schema(schema).parquet(f"{path}/{SNAPSHOT}{last}")
