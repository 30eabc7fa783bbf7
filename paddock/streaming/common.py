"""Stream sources, sinks and the run-then-restart driver shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from paddock.sources.keyed import newest
from paddock.sources.schemas import ALL_SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """``<data_dir>/<name>.parquet`` read as a stream under the declared schema.

    A micro-batch takes all files that have arrived, or at most ``files_per_batch``. A single file is
    matched through a glob, which the file source requires for a path that is not a directory.
    """
    location = f"{data_dir.rstrip('/')}/{name}.parquet"
    path = location if _is_dir(spark, location) else f"{data_dir.rstrip('/')}/{name}.parque[t]"
    schema: StructType = ALL_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_and_restart(start: Callable[[], DataStreamWriter], restarts: int = 1) -> None:
    """Runs the query over everything available, stops, and starts it again from its checkpoint.

    The restart must find nothing new to process; sinks are idempotent per batch, so the stored
    result is unchanged by it.
    """
    for _ in range(1 + restarts):
        query = start().trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def run_to_keyed_table(result: DataFrame, path: str, key: list[str], checkpoint: str, mode: str = "update") -> DataFrame:
    """Streams ``result`` into Parquet folders under ``path`` and returns the newest row per ``key``.

    In update mode each micro-batch has a folder with the new values of the keys it changed. In complete mode it holds
    everything and replaces the one before. A micro-batch that runs again after a failure rewrites its own folder.
    """
    spark, schema = result.sparkSession, StructType(result.schema.fields + [StructField("batch", LongType())])

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id if mode == 'update' else 0}")

    spark.createDataFrame([], result.schema).write.mode("overwrite").parquet(f"{path}/batch=-1")  # readable before any row comes
    run_and_restart(lambda: result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write))
    return newest(spark.read.schema(schema).parquet(path), key, F.desc("batch")).drop("batch")


def run_to_parquet(result: DataFrame, path: str, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """Appends ``result`` to a Parquet folder through the exactly-once file sink; returns its rows."""
    run_and_restart(
        lambda: result.writeStream.outputMode("append").format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    spark = result.sparkSession
    return spark.read.schema(result.schema).parquet(path).select(*columns)
