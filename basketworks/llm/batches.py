"""How many groups to deal documents into, so that each fits in a task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8 << 20


def batch_count(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> int:
    """Groups of about ``batch_bytes`` of text each, and enough to keep every core busy."""
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-volume // batch_bytes))
