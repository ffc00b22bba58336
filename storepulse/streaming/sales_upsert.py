"""Streaming upsert of the sales feed into the current store-day table.

The feed is read as a file stream in arrival order. Each micro-batch is merged into the
current table with the same latest-record-wins upsert as the batch merge, via ``foreachBatch``.
Progress lives in the stream's checkpoint: after a stop or a crash the query resumes with the
first uncommitted batch. A batch that was applied but not yet committed is applied again on
restart, which changes nothing because the merge is idempotent; no record is lost and none
counts twice. No watermark is set and no record is dropped for lateness: a restatement that
arrives months after its day still replaces the older record, since the state is the table
itself rather than bounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storepulse.sources.sales_table import SalesTable
from storepulse.streaming.feed import start_feed_stream


def start_sales_upsert(
    spark: SparkSession,
    source: str,
    table: SalesTable,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from ``source`` (a folder or glob of Parquet feed files) and return the
    running query. With ``available_now`` it processes everything present, then stops."""

    return start_feed_stream(
        spark,
        source,
        table.merge,
        "sales_upsert",
        checkpoint_location,
        max_files_per_trigger,
        available_now,
    )
