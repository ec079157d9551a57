"""Load transaction feed files into bronze as they land, each file exactly once.

The file source records every file it has read in the checkpoint, and the
Parquet file sink commits each micro-batch in its own log, so a restart from
the same checkpoint skips files already loaded and never appends a batch twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketworks import schemas
from basketworks.sources import csv_feeds


def start_feed_ingest(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending new feed files of ``landing_dir`` to the bronze table at ``bronze_dir``.

    With ``available_now`` the query processes every file present and stops, which
    suits a scheduled job; otherwise it keeps polling the folder.
    """
    reader = csv_feeds.read_csv_stream(spark, landing_dir, schemas.TRANSACTION_FEED)
    writer = (
        reader.writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
