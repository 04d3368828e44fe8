"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (or one landed file).

    New files in the folder become new micro-batches.  A single file is
    read through a glob that matches only it, since the file source watches
    folders.
    """
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        path = f"{folder}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with a durable checkpoint.

    ``available_now`` consumes everything present and stops (scheduled
    runs); otherwise the query keeps running on ``processing_time``.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query of this checkpoint; it survives restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Consume all available input, then stop; errors are raised."""
    q = run(writer, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
