"""Exactly-once streaming sinks.

* Append-only outputs use Spark's file sink: its ``_spark_metadata`` log
  commits each micro-batch once, so a restarted query neither loses nor
  repeats rows, and batch readers see only committed files.
* Running counts use an upsert log: every micro-batch writes the rows whose
  counts changed into its own ``_batch=<id>`` folder, overwriting that folder
  if the batch is replayed after a failure. The current table is the latest
  row per key, so readers always see each key once with its newest count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_file_sink(stream: DataFrame, path: str, checkpoint: str,
                    partition_by: Sequence[str] = (), available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files at ``path`` with progress in ``checkpoint``."""
    writer = (stream.writeStream.format("parquet")
              .option("path", path)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = _with_trigger(writer, available_now, processing_time)
    return writer.start()


def start_upsert_log(stream: DataFrame, path: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write the changed rows of a streaming aggregate (update mode) into an upsert log."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/_batch={batch_id}"))

    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = _with_trigger(writer, available_now, processing_time)
    return writer.start()


def read_upsert_log(spark: SparkSession, path: str, keys: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """Current table of an upsert log: the newest row of every key."""
    log = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for queries run with an available-now trigger; re-raise a failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


def _with_trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer
