"""Reading stored tables as streams and running bounded streams to completion."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import state_dir


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream `<base_dir>/<name>.parquet`: one file, or a folder whose part files may grow in number."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[t]")  # as a pattern, the path may be a file as well as a folder


def with_event_time(df: DataFrame, col: str = "ts", out: str = "et") -> DataFrame:
    """Event time as a time-zone-aware timestamp, which watermarks require."""
    return df.withColumn(out, F.col(col).cast("timestamp"))


def stream_paths(spark: SparkSession, name: str, *source: str) -> tuple[str, str]:
    """The (sink, checkpoint) pair of a job over a source, in the shared state folder.

    A job that is called again with the same source goes on where it stopped.
    """
    base = f"{state_dir(spark)}/streams/{name}/{hashlib.sha1(chr(0).join(source).encode()).hexdigest()[:16]}"
    return f"{base}/sink", f"{base}/checkpoint"


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now into a Parquet sink, then stop.

    The checkpoint records progress; calling again with the same paths resumes
    after the last committed batch.
    """
    query = (stream.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode(output_mode)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Committed output of a file sink (an empty frame if nothing was committed yet)."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
