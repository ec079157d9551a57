"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed and rebuilt: its normaliser, the metaspace marker for spaces, the
merges or unigram scores of its pieces, and byte fallback for characters without a piece. Ids
equal those of the original library, which ``check_parity`` verifies on given texts.

No piece of a usual model crosses from a word into the next space, so each word can be encoded
on its own. A task then encodes every distinct word once per batch, on several threads where
tasks have several cores, and puts the documents together from these.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
SEPARATOR = "\0"
TOGETHER = 200


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, read where Spark can read: a local or a shared path."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _merges(pieces: list[tuple[str, float]], ids: dict[str, int]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best-scored result first."""
    joins = []
    for piece, score in pieces:
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                joins.append((-score, ids[piece], ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(joins)]


class SentencePieceCodec:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be rebuilt")
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        self.ids = {piece: i for i, (piece, _, _) in enumerate(pieces)}
        self.add_prefix = spec.add_dummy_prefix
        unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
        fallback = proto.trainer_spec.byte_fallback
        if kind == BPE:
            usable = [(p, s) for p, s, t in pieces if t in (NORMAL, USER_DEFINED)]
            backend = models.BPE(
                vocab=self.ids, merges=_merges(usable, self.ids), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback
            )
        else:
            backend = models.Unigram([(p, s) for p, s, _ in pieces], unk_id=unknown, byte_fallback=fallback)
        self.tokenizer = Tokenizer(backend)
        steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
        if spec.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
            + ([decoders.Strip(" ", 1, 0)] if self.add_prefix else [])
        )
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p, _, t in pieces if t in (NORMAL, USER_DEFINED))
        #: What each id stands for; the bytes of ASCII characters stand for these.
        self.pieces = [chr(int(p[3:5], 16)) if t == BYTE and p < "<0x80>" else p for p, _, t in pieces]

    def normalize(self, text: str) -> str:
        """The text as the model reads it, before spaces are marked."""
        return self.normalizer.normalize_str(text) if self.normalizer and text else text

    def _unit(self, text: str) -> str:
        """A text whose words can't be told apart by single spaces gets its spaces marked, as one unit."""
        plain = self.by_word and not ("  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ")
        return text if plain else text.replace(" ", SPACE)

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        """Ids of words, many to a call: a byte without a piece of its own keeps them apart."""
        marked = [SPACE + u if self.add_prefix else u for u in units]
        apart = self.ids.get("<0x00>") if SEPARATOR not in self.ids else None
        if apart is None or not self.by_word or any(SEPARATOR in u for u in units):
            return [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        lines = [SEPARATOR.join(marked[i : i + TOGETHER]) for i in range(0, len(marked), TOGETHER)]
        out: list[list[int]] = []
        for line in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = line.ids
            ends = [i for i, x in enumerate(ids) if x == apart] + [len(ids)]
            out += [ids[a:b] for a, b in zip([0] + [e + 1 for e in ends], ends)]
        return out

    def _reads_back(self, unit: str, ids: list[int]) -> bool:
        """Whether the ids stand for exactly this unit."""
        text = (SPACE if self.add_prefix else "") + unit
        return "".join([self.pieces[i] for i in ids]) == text or self.decode([ids])[0] == unit.replace(SPACE, " ")

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, where each text's ids end, and whether each text decodes to itself."""
        lists = pc.split_pattern(pa.array([self._unit(self.normalize(t)) for t in texts], pa.large_string()), " ")
        units = pc.dictionary_encode(lists.flatten())
        distinct, number = units.dictionary.to_pylist(), units.indices.to_numpy()
        encoded = [i if u else [] for u, i in zip(distinct, self._encode_units(distinct))]
        exact = np.array([not u or self._reads_back(u, i) for u, i in zip(distinct, encoded)], bool)
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(ends[-1]))
        start, size = ends[number], ends[number + 1] - ends[number]
        after = np.cumsum(size)
        flat = ids[np.arange(size.sum()) + np.repeat(start - (after - size), size)]
        last = lists.offsets.to_numpy()[1:]
        wrong = np.r_[0, np.cumsum(~exact[number])][np.r_[0, last]]
        return flat, np.r_[0, after][last], np.diff(wrong) == 0

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without start and end marks; an empty text has none."""
        flat, ends, _ = self.encode_flat(texts)
        return [part.tolist() for part in np.split(flat, ends[:-1])] if texts else []

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> SentencePieceCodec:
    """The model's codec, built once in each Python worker."""
    return SentencePieceCodec(model)


def check_parity(model: bytes, texts: list[str]) -> list[int]:
    """Positions of the texts that the original library encodes otherwise (none are expected)."""
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    return [i for i, (a, b) in enumerate(zip(SentencePieceCodec(model).encode(texts), expected)) if a != b]


def encode_documents(docs: DataFrame, model: bytes, threads: int = 1, rows_at_once: int = 1_024) -> DataFrame:
    """One row per document: doc_id, token_ids, n_tokens and round_trip.

    ``round_trip`` tells whether decoding the ids gives the normalised text back. A null text
    has null ids, no tokens and a null round_trip; an empty text has an empty list. Other
    columns are ignored. ``threads`` should be the cores a task may use (``spark.task.cpus``).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": str(threads > 1).lower(), "RAYON_NUM_THREADS": str(threads)}
        codec = codec_of(model)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                texts = part["text"].to_pylist()
                flat, ends, exact = codec.encode_flat([t or "" for t in texts])
                null = np.array([t is None for t in texts], bool)
                ids = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), flat, mask=pa.array(null))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], ids, pa.array(np.diff(np.r_[0, ends]).astype(np.int32)), pa.array(exact, mask=null)],
                    ["doc_id", "token_ids", "n_tokens", "round_trip"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, token_ids array<int>, n_tokens int, round_trip boolean")


def decode_ids(ids: Column, model: bytes) -> Column:
    """Texts of a column of id lists; null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model)
        for batch in batches:
            texts = codec.decode([[] if i is None else [int(x) for x in i] for i in batch])
            yield pd.Series([None if i is None else t for i, t in zip(batch, texts)], dtype="object")

    return decode(ids)
