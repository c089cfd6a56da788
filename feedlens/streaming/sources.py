"""Reading a change feed as a stream, and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    file_pattern: str | None = None,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A feed stored as files under `folder`, read as a stream in arrival order.

    `file_pattern` (a glob on file names) picks the feed's files when the
    folder holds other tables too. A declared schema is required, as for any
    file stream. New files are picked up as they land.
    """
    reader = spark.readStream.format(format).schema(schema)
    if file_pattern is not None:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
