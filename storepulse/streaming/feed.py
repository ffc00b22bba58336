"""The sales feed as a stream of files, handed on batch by batch in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources.schemas import STORE_DAYS


def start_feed_stream(
    spark: SparkSession,
    source: str,
    apply_batch: Callable[[DataFrame, int], None],
    name: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source`` (a folder or glob of Parquet feed files) and return the
    running query. With ``available_now`` it processes everything present, then stops.

    After a stop the query goes on with the first batch that it did not complete. That batch may have
    been applied already, so ``apply_batch`` must bear getting the same batch and number twice.
    """
    reader = spark.readStream.schema(STORE_DAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (
        reader.parquet(source)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .queryName(name)
        .trigger(**trigger)
        .start()
    )
