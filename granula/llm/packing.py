"""Packing of tokenized documents into training sequences: bounded-space online best fit.

Each partition packs its own documents as they come. A document goes into the open sequence
with the least free space that still takes it. Open sequences are found through a bitset with one
bit for each amount of free space. When too many are open, the fullest closes. Nothing is shuffled,
and a task holds a fixed number of open sequences however much it reads.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.llm.chunks import ChunkIds
from granula.llm.portions import portions
from granula.llm.ranks import SPLIT_PATTERN, read_file, read_ranks

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 256


class BestFit:
    """Open sequences by free space."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.open: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0
        self.opened = self.count = 0

    def _take(self, space: int) -> int:
        sequence = self.open[space].pop()
        if not self.open[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence for a piece of ``length`` tokens, and the piece's offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.opened
            self.opened += 1
        if left := space - length:
            if self.count == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.open[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.size - space


@lru_cache(maxsize=1)
def chunk_ids(table: bytes, pattern: str) -> ChunkIds:
    """The memory of a vocabulary's chunks, which a worker keeps from task to task."""
    ranks = {word: rank for rank, word in enumerate(read_ranks(table))}
    encode = tiktoken.Encoding("chunks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return ChunkIds(lambda chunks: map(encode, chunks))


def pack_documents(docs: DataFrame, *, ranks: str | None = None, pattern: str = SPLIT_PATTERN, end_token: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """One row for each piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids``.

    A document is the ids of its whole text and ``end_token``; a null text counts as empty.
    Only documents of more than ``size`` tokens are cut: all pieces but the first have ``size``
    tokens. ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence, and ``ids`` holds its ids. ``sequence_id`` is unique in the result. Rows that repeat are packed
    each for themselves. Other columns are ignored.

    ``ranks`` is the rank table of a byte-level BPE vocabulary whose pre-tokens match ``pattern``, by default
    ``byte_bpe_50k.tiktoken`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        read_file(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    end = np.uint32(end_token).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_ids(table.value, pattern)
        bins = BestFit(size, most_open)
        first_sequence = TaskContext.get().partitionId() << 40
        for batch in portions(batches, 1024):
            pieces = []
            found, sizes = chunks.of(batch.column("text"))
            found, last = found.tobytes(), 0
            for doc, own in zip(batch.column("doc_id").to_pylist(), sizes.tolist(), strict=True):
                ids = found[last:last + 4 * own] + end
                last, count = last + 4 * own, own + 1
                cuts = [0, *range(count % size or size, count + 1, size)] if count > size else [0, count]
                pieces += [(doc, n, a, b - a, ids[4 * a:4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            # Long pieces of a batch go first and leave the gaps to short ones.
            pieces.sort(key=lambda x: -x[3])
            placed = [bins.place(x[3]) for x in pieces]
            doc, piece, start, length, ids = zip(*pieces, strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                "sequence_id": pa.array([first_sequence + s for s, _ in placed], pa.int64()),
                "offset": pa.array([o for _, o in placed], pa.int64()),
                "ids": pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32),
                                                np.frombuffer(b"".join(ids), "<i4"))})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                 "sequence_id long, offset long, ids array<int>")
