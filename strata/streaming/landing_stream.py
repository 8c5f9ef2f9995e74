"""Streaming ingestion of landed extract files into a keyed bronze table.

A file stream source remembers, in its checkpoint, every file it has handed
out, so a restarted stream never loads a file twice, even if the same file is
offered again. Each micro-batch is merged with the same rules as the batch
loader; a replayed micro-batch changes nothing because equal values never
count as a change.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import decode_uri_path
from strata.plans.bronze import LandedFile, archive_loaded, landed_name_column, merge_into_table
from strata.sources.keyed import DEFAULT_BUCKETS


def _utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def start_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str,
    keys: list[str],
    order_within_file: list[Column],
    checkpoint: str,
    root: str,
    files_per_batch: int = 10,
    archive: bool = True,
    clock: Callable[[], _dt.datetime] = _utc_now,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start loading every parquet file arriving in ``folder`` into ``table``.

    Rows with a NULL key are rejected. A new table gets ``buckets`` buckets on
    its keys; a batch rewrites only those it touches. Loaded files move to
    ``processed/yyyy/MM/dd`` after their batch was written. With
    ``available_now`` the query stops once everything present was loaded.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", "36500d")
        .parquet(folder)
        .withColumn("__file", landed_name_column())
        .withColumn("__path", decode_uri_path(F.col("_metadata.file_path")))
    )

    def apply(batch: DataFrame, epoch_id: int) -> None:
        now = clock()
        # The batch feeds both the file list and the merge: read its files once.
        batch = batch.cache()
        paths = [r["__path"] for r in batch.select("__path").distinct().collect()]
        if not paths:
            batch.unpersist()
            return
        session = batch.sparkSession
        merge_into_table(session, batch.drop("__path"), table, keys, order_within_file, root, now, buckets)
        batch.unpersist()
        if archive:
            files = [LandedFile(p.rsplit("/", 1)[-1], p) for p in paths]
            archive_loaded(batch.sparkSession, files, now.date())

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
