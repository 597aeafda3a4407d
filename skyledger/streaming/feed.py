"""The streaming source for readings and helpers for running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from skyledger import schemas
from skyledger.operators.staging import stage_observations
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse

# By default, the file source silently skips files more than a week older than the newest file.
_MAX_FILE_AGE = "365000d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def read_readings_stream(
    spark: SparkSession, input_path: str, **options: str
) -> DataFrame:
    """Stream cleaned readings, including `received_at`, from raw Parquet files in `input_path`.

    `options` are passed to Spark's file source, e.g. `maxBytesPerTrigger` to limit the batch size.
    """
    raw_df = (
        file_stream(spark)
        .schema(schemas.RAW_OBSERVATIONS)
        .options(**options)
        .parquet(input_path)
    )
    return stage_observations(raw_df, "received_at")


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` per micro-batch and checkpoints to the warehouse."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option(
        "checkpointLocation", f"{warehouse.root}/stream-progress/{name}"
    )


def append_idempotent(table: Table, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless an earlier attempt has already committed it."""
    if table.progress().get("last_batch_id", -1) < batch_id:
        table.append(batch_df, last_batch_id=batch_id)


def run_until_idle(writer: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_deliveries(
    raw_df: DataFrame, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split raw observations into roughly equal batches by arrival date, to replay the feed."""
    arrival_day = F.unix_date(F.col("received_at").cast("date"))
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = raw_df.select(arrival_day.alias("day")).approxQuantile(
        "day", probabilities, 0.05
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield raw_df.filter((arrival_day > lower) & (arrival_day <= upper))
