"""The daily load: feeds to bronze, silver and gold, each layer published all or nothing.

Layout of a warehouse folder::

    bronze/<version>/{transactions,gifts,shipping} + _COMMITTED
    silver/<version>/{transactions,gifts,shipping} + _COMMITTED
    gold/<version>/<table> + _COMMITTED
    quarantine/<version>/lines + _COMMITTED        only of loads that set orders aside

Every load writes its tables into a new version folder and adds the ``_COMMITTED``
marker last. Readers take the newest committed version, so they see either all new
tables or all old ones, and a failed or stopped load leaves the previous version as
it was. Superseded versions stay until the store's own clean-up removes them.

A gold load builds its tables from silver (merged into the previous gold when
there is one) and reads each back before the tables that refer to it are built, so
ids are computed once and plans stay short. It is committed only when every
constraint holds.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketworks import schemas
from basketworks.operators import cleanse, constraints, model, prepare
from basketworks.sources import csv_feeds, storage

FEEDS = ("transactions", "gifts", "shipping")
COMMIT_MARKER = "_COMMITTED"


def _counts(spark: SparkSession, label: str, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), f"{label} string, row_count bigint")


def write_feeds(feeds: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each feed as a CSV folder ``out_dir/<feed>``, replacing earlier output."""
    return {name: csv_feeds.write_csv(df, os.path.join(out_dir, name)) for name, df in feeds.items()}


def export_feeds(export: DataFrame, taxonomy: DataFrame) -> dict[str, DataFrame]:
    """The three feeds of a raw export: product lines, gift lines and shipping lines."""
    return {
        "transactions": prepare.transaction_feed(export, taxonomy),
        "gifts": prepare.gift_rows(export),
        "shipping": prepare.shipping_rows(export),
    }


def prepare_feeds(export: DataFrame, taxonomy: DataFrame, out_dir: str) -> DataFrame:
    """Write the export's three feeds as CSV folders; (feed, row_count) per feed."""
    counts = write_feeds(export_feeds(export, taxonomy), out_dir)
    return _counts(export.sparkSession, "feed", counts)


def _write_parquet(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(obs.get["rows"])


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A new version folder under ``root``, committed when the block ends well and removed if it fails."""
    version = os.path.join(root, f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    try:
        yield version
    except BaseException:
        storage.delete_own(spark, version)
        raise
    storage.write_text(spark, os.path.join(version, COMMIT_MARKER), "")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None."""
    committed = [v for v in storage.list_dirs(spark, root) if storage.exists(spark, os.path.join(root, v, COMMIT_MARKER))]
    return os.path.join(root, committed[-1]) if committed else None


def _write_layer(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, layer: str) -> DataFrame:
    with new_version(spark, os.path.join(warehouse, layer)) as version:
        counts = {name: _write_parquet(df, os.path.join(version, name)) for name, df in tables.items()}
    return _counts(spark, "table", counts)


def load_bronze(spark: SparkSession, feeds_dir: str, warehouse: str) -> DataFrame:
    """Typed copies of the three CSV feeds. A missing feed or malformed field keeps the old tables."""
    feeds = {name: csv_feeds.read_csv(spark, os.path.join(feeds_dir, name), schemas.FEED_SCHEMAS[name]) for name in FEEDS}
    return _write_layer(spark, feeds, warehouse, "bronze")


def read_layer(spark: SparkSession, warehouse: str, layer: str) -> dict[str, DataFrame]:
    """The three tables of a layer's current version."""
    version = current_version(spark, os.path.join(warehouse, layer))
    if version is None:
        raise FileNotFoundError(f"no committed {layer} tables in {warehouse}")
    return {name: spark.read.parquet(os.path.join(version, name)) for name in FEEDS}


def silver_tables(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "transactions": cleanse.silver_transactions(bronze["transactions"]),
        "gifts": cleanse.silver_gifts(bronze["gifts"]),
        "shipping": cleanse.silver_shipping(bronze["shipping"]),
    }


def write_silver(spark: SparkSession, bronze: dict[str, DataFrame], warehouse: str) -> DataFrame:
    return _write_layer(spark, silver_tables(bronze), warehouse, "silver")


def load_silver(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild silver from the warehouse's bronze tables."""
    return write_silver(spark, read_layer(spark, warehouse, "bronze"), warehouse)


def gold_root(warehouse: str) -> str:
    return os.path.join(warehouse, "gold")


def read_gold(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    if not storage.exists(spark, os.path.join(version, COMMIT_MARKER)):
        raise FileNotFoundError(f"no committed gold at {version}")
    return {t: spark.read.parquet(os.path.join(version, t)) for t in schemas.GOLD_TABLES}


def write_gold(
    spark: SparkSession, silver: dict[str, DataFrame], root: str, previous: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Build, check and publish a new gold version; (table, row_count) per gold table."""
    gold = model.build_gold(silver["transactions"], silver["gifts"], previous)
    counts = {}
    with new_version(spark, root) as version:
        for table in schemas.GOLD_TABLES:
            path = os.path.join(version, table)
            counts[table] = _write_parquet(gold[table], path)
            gold.replace(table, spark.read.parquet(path))
        found = constraints.constraint_violations(gold.tables()).filter(F.col("violations") > 0).collect()
        if found:
            raise constraints.GoldConstraintError([(r.table, r.check, r.violations) for r in found])
    return _counts(spark, "table", counts)


def load_gold(spark: SparkSession, warehouse: str, previous_version: str | None = None, quarantine: bool = False) -> DataFrame:
    """Gold from the warehouse's silver, merged into ``previous_version`` when given.

    With ``quarantine``, orders that would break a gold rule are set aside with their
    reasons, the others are loaded, and two more rows count what was set aside. The
    quarantine is published only if the gold is.
    """
    silver = read_layer(spark, warehouse, "silver")
    previous = read_gold(spark, previous_version) if previous_version else None
    if not quarantine:
        return write_gold(spark, silver, gold_root(warehouse), previous)
    lines = silver["transactions"]
    with new_version(spark, os.path.join(warehouse, "quarantine")) as version:
        path = os.path.join(version, "lines")
        n_lines = _write_parquet(lines.join(constraints.faulty_orders(lines), "order_id"), path)
        faulty = spark.read.parquet(path).select("order_id").distinct()
        counts = write_gold(
            spark, {**silver, "transactions": lines.join(faulty, "order_id", "left_anti")}, gold_root(warehouse), previous
        )
        set_aside = {"quarantined_orders": faulty.count(), "quarantined_lines": n_lines}
    return counts.unionByName(_counts(spark, "table", set_aside))


class StageFailed(RuntimeError):
    """A stage of the daily load failed; later stages did not run."""

    def __init__(self, stage: str, cause: BaseException):
        self.stage, self.cause = stage, cause
        super().__init__(f"daily load stopped at {stage}: {cause}")


def daily_load(
    spark: SparkSession,
    feeds_dir: str,
    warehouse: str,
    previous_version: str | None = "current",
    quarantine: bool = False,
) -> DataFrame:
    """Bronze, silver and gold in order, each only after the previous one succeeded.

    ``previous_version`` is the gold to merge into: by default the warehouse's
    newest committed gold, or None for a load from scratch. ``quarantine`` sets
    faulty orders aside (see ``load_gold``). Returns the gold row counts. The first
    failure stops the run with :class:`StageFailed`.
    """
    if previous_version == "current":
        previous_version = current_version(spark, gold_root(warehouse))
    for stage, run in (
        ("bronze", lambda: load_bronze(spark, feeds_dir, warehouse)),
        ("silver", lambda: load_silver(spark, warehouse)),
    ):
        try:
            run().collect()
        except Exception as e:
            raise StageFailed(stage, e) from e
    try:
        return load_gold(spark, warehouse, previous_version, quarantine)
    except Exception as e:
        raise StageFailed("gold", e) from e
