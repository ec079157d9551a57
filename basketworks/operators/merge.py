"""Surrogate keys and dimension merges on plain Parquet.

``assign_keys`` numbers rows densely in a total order without sorting everything
in one task: the rows are range-partitioned and sorted within each partition,
each partition is counted, and a partition's first id is the sum of the counts
before it. The range-partitioned, tagged rows are checkpointed once, so the counting and
the numbering read exactly the same partitions; without that, two evaluations
could sample different range bounds and hand out overlapping ids. Only the
partition sizes (one number per partition) reach the driver. Ids depend only on
the order, not on the bounds, so a rerun gives the same ids.

``insert_new`` and ``upsert`` merge a batch of candidate rows into a previous
dimension. Existing ids and natural keys never change; new natural keys get ids
above the previous maximum, in natural-key order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.session import ensure_checkpoint_dir, stored


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed: its output columns, natural key and id order."""

    name: str
    columns: Sequence[str]
    id_col: str | None
    natural_key: Callable[[], list[Column]]
    id_order: Callable[[], list[Column]]


def _start_after(previous: DataFrame, id_col: str) -> Column:
    """The previous maximum id as a scalar subquery (0 for an empty dimension)."""
    return F.coalesce(previous.agg(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")


def assign_keys(rows: DataFrame, order_by: list[Column], id_col: str, start: Column | int = 0) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` start+1, start+2, ... in ``order_by`` order.

    ``order_by`` should be a total order for the ids to be repeatable run to run.
    The rows are range-partitioned, sorted within partitions and checkpointed;
    the size of each partition (one number per partition, never the data) gives
    the partition's first id, so the result is a narrow projection of the
    checkpoint that any number of later joins can reuse without recomputation.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_rows(rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by), id_col, start)


def number_rows(rows: DataFrame, id_col: str, start: Column | int = 0) -> DataFrame:
    """Add ``id_col`` numbering ``rows`` start+1, start+2, ... as they stand, without moving any."""
    ensure_checkpoint_dir(rows.sparkSession)
    tagged = rows.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}).checkpoint(eager=True)
    sizes = dict(tagged.groupBy("_part").agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]), F.col("_part") + 1)
    start_col = F.lit(start) if isinstance(start, int) else start
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.withColumn(id_col, (start_col + offset + position + F.lit(1)).cast("bigint")).drop("_part", "_mono")


def _keyed(df: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, list[str]]:
    names = [f"_nk{i}" for i in range(len(spec.natural_key()))]
    return df.withColumns(dict(zip(names, spec.natural_key()))), names


def insert_new(previous: DataFrame, candidates: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Insert-only merge: candidates whose natural key is new are appended with fresh ids."""
    prev_keyed, names = _keyed(previous, spec)
    cand_keyed, _ = _keyed(candidates, spec)
    new = cand_keyed.join(prev_keyed.select(*names), names, "left_anti").drop(*names)
    cols = [c for c in spec.columns if c != spec.id_col]
    new = new.select(*cols)
    if spec.id_col is not None:
        new = assign_keys(new, spec.id_order(), spec.id_col, _start_after(previous, spec.id_col))
    return previous.select(*spec.columns).unionByName(new.select(*spec.columns))


def _unchanged(prev_col: str, new_col: str, kind: str) -> Column:
    fill = F.lit("") if kind == "text" else F.lit(-1).cast("bigint")
    return F.coalesce(F.col(prev_col), fill) == F.coalesce(F.col(new_col), fill)


def upsert(
    previous: DataFrame | None,
    candidates: DataFrame,
    spec: DimensionSpec,
    tracked: dict[str, str],
) -> DataFrame:
    """Type-1 merge. ``tracked`` maps each overwritable column to 'text' or 'id'.

    A row whose natural key is in both sides takes all tracked values from the
    candidate when any of them changed, comparing null text as '' and null ids
    as -1 (so a move between null and blank alone is no change). Ids and the
    stored natural-key spelling never change. New keys are appended as in
    ``insert_new``; keys absent from the candidates keep their row. Without
    ``previous`` every candidate is new.

    One full join finds both updates and new rows. Where new rows need ids, it is
    stored before they are told apart.
    """
    cols = [c for c in spec.columns if c != spec.id_col]
    if previous is None:
        new = candidates.select(*cols)
        return (new if spec.id_col is None else assign_keys(new, spec.id_order(), spec.id_col)).select(*spec.columns)
    prev_keyed, names = _keyed(previous.select(*spec.columns), spec)
    cand_keyed, _ = _keyed(candidates.select(*cols), spec)
    incoming = cand_keyed.select(*names, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_seen"))
    joined = prev_keyed.withColumn("_stored", F.lit(True)).join(incoming, names, "full")
    same = F.lit(True)
    for c, kind in tracked.items():
        same = same & _unchanged(c, f"_new_{c}", kind)
    is_new = F.col("_stored").isNull()
    take_new = is_new | (F.coalesce(F.col("_seen"), F.lit(False)) & ~same)
    values = [F.when(take_new if c in tracked else is_new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    if spec.id_col is None:
        return joined.select(*values).select(*spec.columns)
    merged = stored(joined.select(spec.id_col, *values, is_new.alias("_is_new")), spec.name)
    new = assign_keys(merged.where("_is_new").select(*cols), spec.id_order(), spec.id_col, _start_after(previous, spec.id_col))
    return merged.where("NOT _is_new").select(*spec.columns).unionByName(new.select(*spec.columns))
