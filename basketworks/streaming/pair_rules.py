"""Keep the product pair report current while order lines arrive as a stream.

Each micro-batch is merged into a small set of state tables kept as versioned
Parquet folders (one folder per batch id, published by a commit marker):

``lines``
    the best line so far per (order, product name), in feed layout;
``products``
    qualifying lines per product and spelling (quantity and revenue above 0, a
    category and a known maker), which decides whether a product exists and how
    it is spelled;
``basket_lines``
    (order, product, item) of every active order's lines of existing products;
``pairs``
    orders per pair of items.

Two facts keep the work proportional to the batch: whether a line qualifies for
its product depends only on that line, and a line's item key is the lower-cased
first three words of its own name. So a batch only changes its own orders, plus
the orders holding a product that appeared or disappeared. For those orders the
old baskets' pairs are subtracted and the new baskets' pairs added.

The order-keyed tables (``lines``, ``basket_lines``) grow with the data, so they
are stored in hash buckets of order_id, and a version's manifest names the
version folder that holds each bucket: a batch rewrites only the buckets of the
orders it touches. ``products`` and ``pairs`` are bounded by the catalogue, not
by the number of orders, and are rewritten whole.

A replayed batch recomputes the same version from the previous one, so the
state is exactly-once across restarts, and after the whole feed has arrived the
report equals the batch report on the same lines.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketworks import schemas
from basketworks.functions.text import ci_key, first_words, is_active_status
from basketworks.operators import basket, cleanse, model
from basketworks.operators.model import PRODUCT_KEY
from basketworks.session import stored
from basketworks.sources import csv_feeds, storage

C = F.col
COMMIT_MARKER = "_COMMITTED"

STATE_SCHEMAS = {
    "lines": schemas.TRANSACTION_FEED,
    "products": "pk_name string, pk_version string, product_name string, n bigint",
    "basket_lines": "order_id bigint, pk_name string, pk_version string, item_key string",
    "pairs": "key_a string, key_b string, pair_order_count bigint",
}


BUCKETED = ("lines", "basket_lines")
WHOLE = ("products", "pairs")
MANIFEST = "_manifest.json"


def _version_dir(state_dir: str, batch_id: int) -> str:
    return os.path.join(state_dir, f"v{batch_id:012d}")


def latest_version(spark: SparkSession, state_dir: str, before: int | None = None) -> str | None:
    versions = [
        v for v in storage.list_dirs(spark, state_dir)
        if storage.exists(spark, os.path.join(state_dir, v, COMMIT_MARKER))
        and (before is None or int(v[1:]) < before)
    ]
    return os.path.join(state_dir, versions[-1]) if versions else None


def read_manifest(spark: SparkSession, version: str | None) -> dict[str, dict[str, str]]:
    """For each bucketed table, the version folder holding each non-empty bucket."""
    if version is None:
        return {name: {} for name in BUCKETED}
    return json.loads(storage.read_text(spark, os.path.join(version, MANIFEST)))


def bucket_of(order_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, manifest: dict[str, dict[str, str]], name: str, buckets=None) -> DataFrame:
    """Rows of a bucketed table, optionally only of the given buckets."""
    paths = [
        os.path.join(folder, name, f"_b={b}")
        for b, folder in sorted(manifest[name].items())
        if buckets is None or int(b) in buckets
    ]
    schema = STATE_SCHEMAS[name]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_whole(spark: SparkSession, version: str | None, name: str) -> DataFrame:
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMAS[name])
    return spark.read.parquet(os.path.join(version, name))


def read_state(spark: SparkSession, version: str | None) -> dict[str, DataFrame]:
    manifest = read_manifest(spark, version)
    state = {name: read_buckets(spark, manifest, name) for name in BUCKETED}
    state.update({name: read_whole(spark, version, name) for name in WHOLE})
    return state


def _spelling_counts(lines: DataFrame, sign: int) -> DataFrame:
    silver = model.with_product_key(cleanse.clean_lines(lines))
    return (
        silver.filter(model.proves_product())
        .groupBy(*PRODUCT_KEY, "product_name")
        .agg((F.count(F.lit(1)) * sign).alias("n"))
    )


def _membership(products: DataFrame) -> DataFrame:
    return products.groupBy(*PRODUCT_KEY).agg((F.sum("n") > 0).alias("member"))


def _basket_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, product key, item_key) of active orders' lines of existing products."""
    silver = model.with_product_key(cleanse.clean_lines(lines))
    active = model.order_heads(silver, order_status=C("order_status")).filter(is_active_status("order_status"))
    members = _membership(products).filter("member").select(*PRODUCT_KEY)
    return (
        silver.join(active, "order_id", "left_semi")
        .join(members, PRODUCT_KEY, "left_semi")
        .select("order_id", *PRODUCT_KEY, ci_key(first_words("product_name")).alias("item_key"))
        .filter(C("item_key") != "")
    )


def _sum_counts(parts: list[DataFrame], keys: list[str], value: str) -> DataFrame:
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)).filter(C(value) != 0)


def _write_buckets(df: DataFrame, version: str, name: str, buckets: int) -> None:
    """Store rows by bucket, gathered first, so that a bucket is a few files and not one of every task."""
    dealt = df.withColumn("_b", bucket_of(C("order_id"), buckets)).hint("rebalance", "_b")
    dealt.write.mode("overwrite").partitionBy("_b").parquet(os.path.join(version, name))


def _rewritten(spark: SparkSession, version: str, name: str, touched: set[int], previous: dict[str, str]) -> dict[str, str]:
    """The manifest entries of a table after rewriting ``touched`` buckets into ``version``."""
    written = {int(d.split("=", 1)[1]) for d in storage.list_dirs(spark, os.path.join(version, name)) if d.startswith("_b=")}
    entries = {b: f for b, f in previous.items() if int(b) not in touched}
    entries.update({str(b): version for b in written})
    return entries


def apply_batch(batch: DataFrame, batch_id: int, state_dir: str, buckets: int = 64) -> None:
    """Merge one micro-batch of feed lines into the state and publish it as version ``batch_id``."""
    spark = batch.sparkSession
    target = _version_dir(state_dir, batch_id)
    if storage.exists(spark, os.path.join(target, COMMIT_MARKER)):
        return
    prev_version = latest_version(spark, state_dir, before=batch_id)
    manifest = read_manifest(spark, prev_version)
    prev_products = read_whole(spark, prev_version, "products")
    prev_pairs = read_whole(spark, prev_version, "pairs")

    # Stored once: a landed file is text that one task parses, and the batch is read several times.
    raw = stored(batch.select(*schemas.TRANSACTION_FEED.fieldNames()).filter(C("order_id").isNotNull()), "batch-lines")
    touched = raw.select("order_id").distinct().checkpoint(eager=True)
    # One number per bucket reaches the driver: which buckets this batch changes.
    line_buckets = {r[0] for r in touched.select(bucket_of(C("order_id"), buckets)).distinct().collect()}

    prev_lines = read_buckets(spark, manifest, "lines", line_buckets)
    old_lines = prev_lines.join(touched, "order_id", "left_semi")
    new_lines = cleanse.keep_best_lines(old_lines.unionByName(raw))
    _write_buckets(prev_lines.join(touched, "order_id", "left_anti").unionByName(new_lines), target, "lines", buckets)
    lines_manifest = _rewritten(spark, target, "lines", line_buckets, manifest["lines"])
    current = {**manifest, "lines": lines_manifest}
    new_lines = read_buckets(spark, current, "lines", line_buckets).join(touched, "order_id", "left_semi")

    delta = _sum_counts([_spelling_counts(new_lines, 1), _spelling_counts(old_lines, -1)], [*PRODUCT_KEY, "product_name"], "n")
    products = _sum_counts([prev_products, delta], [*PRODUCT_KEY, "product_name"], "n")
    _write(products, target, "products")
    products = spark.read.parquet(os.path.join(target, "products"))

    before = _membership(prev_products).withColumnRenamed("member", "was")
    after = _membership(products).withColumnRenamed("member", "now")
    flipped = (
        delta.select(*PRODUCT_KEY).distinct()
        .join(before, PRODUCT_KEY, "left")
        .join(after, PRODUCT_KEY, "left")
        .filter(F.coalesce(C("was"), F.lit(False)) != F.coalesce(C("now"), F.lit(False)))
        .select(*PRODUCT_KEY)
    ).checkpoint(eager=True)
    affected = touched
    if not flipped.isEmpty():
        # A product appeared or vanished: every order holding it changes its basket.
        holders = model.with_product_key(cleanse.clean_lines(read_buckets(spark, current, "lines"))).join(
            flipped, PRODUCT_KEY, "left_semi"
        )
        affected = touched.unionByName(holders.select("order_id")).distinct().checkpoint(eager=True)
        basket_buckets = {r[0] for r in affected.select(bucket_of(C("order_id"), buckets)).distinct().collect()}
    else:
        basket_buckets = line_buckets

    held = read_buckets(spark, current, "lines", basket_buckets).join(affected, "order_id", "left_semi")
    fresh = stored(_basket_lines(held, products), "batch-baskets")
    prev_baskets = read_buckets(spark, manifest, "basket_lines", basket_buckets)
    stale = prev_baskets.join(affected, "order_id", "left_semi")
    _write_buckets(prev_baskets.join(affected, "order_id", "left_anti").unionByName(fresh), target, "basket_lines", buckets)
    current["basket_lines"] = _rewritten(spark, target, "basket_lines", basket_buckets, manifest["basket_lines"])

    gained = basket.pair_keys(fresh.select("order_id", "item_key").distinct())
    lost = basket.pair_keys(stale.select("order_id", "item_key").distinct()).withColumn(
        "pair_order_count", -C("pair_order_count")
    )
    _write(_sum_counts([prev_pairs, gained, lost], ["key_a", "key_b"], "pair_order_count"), target, "pairs")
    storage.write_text(spark, os.path.join(target, MANIFEST), json.dumps(current))
    storage.write_text(spark, os.path.join(target, COMMIT_MARKER), str(batch_id))


def _write(df: DataFrame, version: str, name: str) -> None:
    df.write.mode("overwrite").parquet(os.path.join(version, name))


def report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The pair report of the newest committed state (empty before the first batch)."""
    state = read_state(spark, latest_version(spark, state_dir))
    display = (
        state["products"].filter(C("n") > 0).groupBy(*PRODUCT_KEY).agg(F.min("product_name").alias("product_name"))
    )
    labelled = state["basket_lines"].join(display, PRODUCT_KEY).select(
        "order_id", "item_key", first_words("product_name").alias("label")
    )
    baskets = labelled.groupBy("order_id", "item_key").agg(F.min("label").alias("label"))
    return basket.rules_from_counts(state["pairs"], basket.item_spellings(baskets), basket.total_orders(baskets))


def start_pair_rules_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> StreamingQuery:
    """Maintain the pair report from feed files landing in ``landing_dir``.

    ``buckets`` splits the order-keyed state; a batch rewrites the buckets of the
    orders it touches, so more buckets mean less rewriting per batch on large state.
    Keep it fixed for the life of a state folder.
    """
    lines = csv_feeds.read_csv_stream(spark, landing_dir, schemas.TRANSACTION_FEED, max_files_per_trigger=max_files_per_trigger)
    writer = (
        lines.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, state_dir, buckets))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
