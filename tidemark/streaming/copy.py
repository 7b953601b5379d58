"""Checkpointed table-to-table stream copies."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Late deliveries carry old file times; a stream must not skip files for their age.
MAX_FILE_AGE = "36500d"


def stream_copy(
    spark: SparkSession,
    source: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every source row not yet copied to ``target``, then stop.

    The source is read as a file stream; the checkpoint remembers which of
    its files were copied, and the Parquet file sink commits each batch once.
    A run with no new source files adds nothing.  The call returns only when
    the copy has finished, so table properties may be changed afterwards.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
