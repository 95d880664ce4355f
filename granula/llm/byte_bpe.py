"""Byte-level BPE with a SentencePiece model made from a table of ranks.

The table lists byte strings in the order in which they were merged. Each becomes a piece of
a SentencePiece BPE model, its bytes written as printable characters and its score the negative
rank, so that SentencePiece merges in the same order. Texts are cut by the split pattern first, and
each pre-token is encoded for itself. Ids are decoded by the inverse mapping from pieces to bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as protobuf

from granula.llm.chunks import ChunkMemory
from granula.llm.portions import portions
from granula.llm.ranks import SPLIT_PATTERN, read_file, read_ranks


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def sentencepiece_model(words: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose ids are the ranks; the last id is the unknown piece."""
    letters = byte_characters()
    model = protobuf.ModelProto()
    for rank, word in enumerate(words):
        model.pieces.add(piece="".join(letters[b] for b in word), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=protobuf.ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    trainer.model_type = protobuf.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(words), -1, -1, -1
    plain = model.normalizer_spec
    plain.name = "identity"
    plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
    return model.SerializeToString()


class ByteCodec:
    """Encodes and decodes whole texts."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern)
        letters = byte_characters()
        self.letters = {i: c for i, c in enumerate(letters)}
        byte = {c: i for i, c in enumerate(letters)}
        self.words = [bytes(byte[c] for c in self.model.id_to_piece(i)) for i in range(self.model.get_piece_size() - 1)]
        self.chunks = ChunkMemory(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk as 32-bit integers: those of its pre-tokens in order."""
        cut = [self.split.findall(c) for c in chunks]
        mapped = [t.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters) for x in cut for t in x]
        encoded = iter(self.model.encode(mapped, num_threads=1))
        return [np.array([i for _ in x for i in next(encoded)], np.int32).tobytes() for x in cut]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; a null text counts as empty."""
        return [np.frombuffer(b"".join(parts), np.int32) for parts in self.chunks.of(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.words.__getitem__, ids.tolist()))


def _with_column(docs: DataFrame, out: str, kind: T.DataType, make: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``docs`` with the column that ``make`` gives for each portion of rows, in place of one of that name."""
    kept = docs.drop(out)
    names = kept.columns
    # Numbered columns on the way: Spark would take a dot in a name for a field of a struct.
    numbered = [f"c{i}" for i in range(len(names) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            made = make(batch.rename_columns(names))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=numbered)
    fields = [T.StructField(n, t) for n, t in zip(numbered, [*(f.dataType for f in kept.schema), kind], strict=True)]
    return kept.toDF(*numbered[:-1]).mapInArrow(run, T.StructType(fields)).toDF(*names, out)


def encode_texts(docs: DataFrame, *, ranks: str | None = None, pattern: str = SPLIT_PATTERN,
                 text_col: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with ``out``, the ids of each whole text; a column of that name is replaced.

    A null text counts as empty and gets an empty array. ``ranks`` is the file of the rank table,
    by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    codec = _shared_codec(docs, ranks, pattern)

    def encode(batch: pa.RecordBatch) -> pa.Array:
        ids = codec().encode(batch.column(text_col).to_pylist())
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))

    return _with_column(docs, out, T.ArrayType(T.IntegerType()), encode)


def decode_ids(docs: DataFrame, *, ranks: str | None = None, pattern: str = SPLIT_PATTERN,
               ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with ``out``, the bytes that the ids stand for; null ids count as none."""
    codec = _shared_codec(docs, ranks, pattern)

    def decode(batch: pa.RecordBatch) -> pa.Array:
        return pa.array([codec().decode(np.asarray(x.values if x.is_valid else [], np.int32))
                         for x in batch.column(ids_col)], pa.binary())

    return _with_column(docs, out, T.BinaryType(), decode)


_codecs: dict[tuple[str, str], ByteCodec] = {}


def _shared_codec(docs: DataFrame, ranks: str | None, pattern: str):
    """A function that gives each worker's codec, which is built once from the broadcast model."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model = sentencepiece_model(read_ranks(read_file(path)))
    key = (hashlib.sha256(model).hexdigest(), pattern)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def codec() -> ByteCodec:
        if key not in _codecs:
            _codecs[key] = ByteCodec(shared.value, pattern)
        return _codecs[key]
    return codec
