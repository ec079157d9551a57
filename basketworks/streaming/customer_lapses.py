"""Which customers stopped reordering, kept current while order lines arrive.

The stream keeps each customer's set of order days as the state of an aggregate. A batch writes the
gaps of its customers anew, under a higher version (the number of days) if a line added a day, so a
late line corrects what was reported before, and the report reads each customer's latest version. No
line is too late, so there is no watermark. Whether a customer who hasn't returned has lapsed depends
on the latest day of all customers. The report compares with it, so a lapse appears as soon as its
time has passed, also without a line of that customer.

Spark's checkpoint holds the progress and the state. A batch that is run again after a restart replaces
its own folder, and equal rows of several batches count once, so nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketworks.functions.text import is_active_status
from basketworks.operators.customers import is_known_email

C = F.col
GAPS = "customer_email string, version int, last_order_date date, returned_on date"


def order_days(lines: DataFrame) -> DataFrame:
    """(customer_email, date) of active order lines that name their customer."""
    email = F.lower(F.trim("customer_email"))
    counts = C("order_id").isNotNull() & C("date").isNotNull() & is_active_status("order_status") & is_known_email(email)
    return lines.where(counts).select(email.alias("customer_email"), "date")


def start_lapse_stream(lines: DataFrame, gaps_dir: str, checkpoint_dir: str, quiet_days: int = 180) -> StreamingQuery:
    """Read all transaction lines that are there and write their customers' gaps to ``gaps_dir``, then stop.

    A gap is an order day after which the next comes more than ``quiet_days`` days later. Each
    customer's last order day is written too, without a return.
    """
    days = order_days(lines).groupBy("customer_email").agg(F.array_sort(F.collect_set("date")).alias("days"))
    steps = F.transform("days", lambda day, i: F.struct(day.alias("last_order_date"), F.get("days", i + 1).alias("returned_on")))
    gaps = F.filter(steps, lambda g: g["returned_on"].isNull() | (F.datediff(g["returned_on"], g["last_order_date"]) > quiet_days))
    found = days.select("customer_email", F.size("days").alias("version"), F.inline(gaps))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(gaps_dir, f"batch={batch_id}"))

    writer = found.writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def lapses(spark: SparkSession, gaps_dir: str, quiet_days: int = 180) -> DataFrame:
    """(customer_email, last_order_date, returned_on) of every lapse, from what the stream has written."""
    gaps = spark.read.schema(GAPS).parquet(gaps_dir)
    latest = gaps.groupBy("customer_email").agg(F.max("version").alias("version"))
    today = gaps.agg(F.max("last_order_date")).scalar()
    lapsed = C("returned_on").isNotNull() | (F.datediff(today, "last_order_date") > quiet_days)
    return gaps.join(latest, ["customer_email", "version"]).where(lapsed).select("customer_email", "last_order_date", "returned_on").distinct()
