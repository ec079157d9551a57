"""Token sequences in training order, as shards of a fixed number of sequences.

Documents are joined end to end, each followed by an end mark, and cut into sequences of equal
length. A keyed permutation gives every sequence its slot in the training order. Slot s stands in
shard s // stride at row s % stride, so a training run reads shards one after the other, and one
that stopped at a slot finds its place again by division.

The ids are those of a SentencePiece model with fewer than 65,535 pieces, two bytes each. The id
65,535, which no piece has, marks the end of a document. On their way through Spark ids are
compressed, and so are the shards, since they would take more room than the texts otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from basketworks.llm import sentencepiece_codec
from basketworks.llm.batches import BATCH_BYTES
from basketworks.llm.permutation import permute
from basketworks.llm.sentencepiece_codec import SentencePieceCodec
from basketworks.session import run_folder, stored

END = 65_535
ID = np.dtype("<u2")
LENGTH = 1_024
STRIDE = 8_192
ORDER_KEY = 77
ROWS_AT_ONCE = 2_048


def codec_of(model: bytes) -> SentencePieceCodec:
    """The model's codec, if two bytes hold its ids."""
    codec = sentencepiece_codec.codec_of(model)
    if len(codec.pieces) > END:
        raise ValueError(f"the model has {len(codec.pieces)} pieces; two bytes hold {END} and the end mark")
    return codec


def texts_of(ids: np.ndarray, model: bytes) -> list[str]:
    """The texts that an unbroken run of ids stands for; a part after the last end mark is dropped."""
    ends = np.flatnonzero(ids == END)
    return codec_of(model).decode([ids[a:b].tolist() for a, b in zip(np.r_[0, ends + 1], ends)])


def token_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, packed, size): every text's ids and an end mark, compressed, and their bytes before."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pack = codec_of(model), zstandard.ZstdCompressor().compress
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                flat, ends, _ = codec.encode_flat([t or "" for t in part["text"].to_pylist()])
                ids = np.split(flat.astype(ID), ends[:-1]) if len(ends) else []
                packed = [pack(np.append(own, ID.type(END)).tobytes()) for own in ids]
                size = (np.diff(ends, prepend=0) + 1) * ID.itemsize
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(packed, pa.binary()), pa.array(size)], ["doc_id", "packed", "size"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, StructType([rows.schema["doc_id"], StructField("packed", BinaryType()), StructField("size", LongType())]))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        tokens = pa.array([unpack(p) for p in batch["tokens"].to_pylist()], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("tokens"), "tokens", tokens)


def in_training_order(
    docs: DataFrame, model: bytes, length: int = LENGTH, stride: int = STRIDE, key: int = ORDER_KEY, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """One row per sequence: slot, shard, offset, sequence and tokens, sorted within shards.

    ``tokens`` has ``length`` ids. ``sequence`` numbers the sequences before shuffling, in
    which order they spell out the documents batch by batch; only a batch's last one is filled up
    with end marks. Null texts count as empty and leave an end mark. Partition i holds the slots
    of shard i, so writing by shard gives one file each. The order depends on the documents and the
    parameters only, not on the cluster. An empty table gives no sequences.
    """
    encoded = stored(token_ids(docs, model), "token-ids")
    batches = max(1, -(-(encoded.agg(F.sum("size")).first()[0] or 0) // batch_bytes))
    rows = encoded.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    volume = dict(rows.groupBy("batch").agg(F.sum("size")).collect())
    width = length * ID.itemsize
    sizes = [-(-volume.get(b, 0) // width) for b in range(batches)]
    first, total = list(accumulate(sizes, initial=0)), sum(sizes)

    def cut(number: tuple, table: pa.Table) -> pa.Table:
        in_order = table.sort_by([("doc_id", "ascending"), ("packed", "ascending")])["packed"].to_pylist()
        stream = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, in_order)), ID)
        padded = np.full(-(-len(stream) // length) * length, END, ID)
        padded[: len(stream)] = stream
        sequence = first[number[0].as_py()] + np.arange(len(padded) // length)
        pack = zstandard.ZstdCompressor().compress
        tokens = pa.array([pack(ids.tobytes()) for ids in padded.reshape(-1, length)], pa.binary())
        return pa.table({"slot": permute(sequence, total, key), "sequence": sequence, "tokens": tokens})

    cut_up = rows.groupBy("batch").applyInArrow(cut, "slot bigint, sequence bigint, tokens binary")
    placed = cut_up.select(
        "slot", F.floor(F.col("slot") / stride).cast("int").alias("shard"), (F.col("slot") % stride).cast("int").alias("offset"), "sequence", "tokens"
    )
    in_shards = placed.repartitionById(max(1, -(-total // stride)), F.col("shard")).sortWithinPartitions("offset")
    return in_shards.mapInArrow(_unpack, placed.schema)


def write_shards(ordered: DataFrame, path: str) -> None:
    """Write the result of :func:`in_training_order` with one folder per shard."""
    ordered.write.option("compression", "zstd").partitionBy("shard").parquet(path)


def written_shards(ordered: DataFrame) -> DataFrame:
    """The same rows, read back from shards in a new folder under the shared one."""
    path = run_folder(ordered.sparkSession, "training-shards")
    write_shards(ordered, path)
    return ordered.sparkSession.read.schema(ordered.schema).parquet(path).select(*ordered.columns)


def read_from(shards: DataFrame, slot: int, stride: int = STRIDE) -> DataFrame:
    """Written shards from a slot on, for a run that resumes there; earlier shards aren't opened."""
    return shards.where((F.col("shard") >= slot // stride) & (F.col("slot") >= slot)).orderBy("slot")
