"""The stored state of the streaming pair report."""

from __future__ import annotations

import os

from basketworks import schemas
from basketworks.sources import storage
from basketworks.streaming import pair_rules


def test_each_bucket_is_one_file(spark, tmp_path):
    # Made-up order lines for the test: two items in each of 200 orders.
    line = dict.fromkeys(schemas.TRANSACTION_FEED.fieldNames())
    line.update(order_status="Không hủy", manufacturer="Maker", product_category="Makeup", revenue=1000, quantity=1)
    rows = [{**line, "order_id": i, "product_name": name} for i in range(200) for name in ("red soap", "blue soap")]
    batch = spark.createDataFrame(rows, schemas.TRANSACTION_FEED).repartition(4)
    pair_rules.apply_batch(batch, 0, str(tmp_path), buckets=2)
    version = pair_rules.latest_version(spark, str(tmp_path))
    for table in pair_rules.BUCKETED:
        for bucket in storage.list_dirs(spark, os.path.join(version, table)):
            assert len(storage.list_files(spark, os.path.join(version, table, bucket), ".parquet")) == 1
    (pair,) = pair_rules.report(spark, str(tmp_path)).collect()
    assert (pair.product_a, pair.product_b, pair.pair_order_count) == ("blue soap", "red soap", 200)
