"""Exact de-duplication of whole texts by Grace hashing.

Rows are dealt out by a digest of their text. Each task keeps the distinct
texts it has seen in an open-addressing table that compares complete contents.
When the table is full, rows with further texts go to spill files, one for each
value of the next digest bits, and every file is worked off in the same way with
a table of its own, so memory stays bounded however much a task reads.

Copies are first matched within each input partition. Only one row for each
distinct text and partition is shuffled with its text, so a text that makes up a
large part of all rows reaches its task once for each partition.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granula.llm.names import free_name
from granula.operators.state import materialize

#: Text bytes that one table holds before further texts are spilled.
TABLE_BYTES = 48 << 20
#: Spill files for each level of partitioning.
FANOUT = 16

#: Kept texts (an id and a digest each) that a join may broadcast.
BROADCAST_TEXTS = 500_000

_LAST = np.iinfo(np.int64).max


def single_spaced(text: Column) -> Column:
    """Text with every run of space and control characters 9 to 13 as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class ContentTable:
    """Open-addressing table of complete texts, numbering the distinct ones."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.hashes: list[int] = []
        self.texts: list[bytes] = []
        self.digests: list[bytes] = []
        self.bytes = 0

    def find(self, digest: int, text: bytes) -> tuple[int, int]:
        """Number of the text, or -1, and the slot where the search ended."""
        mask = len(self.slots) - 1
        slot = digest & mask
        while (number := self.slots[slot]) >= 0:
            if self.hashes[number] == digest and self.texts[number] == text:
                return number, slot
            slot = (slot + 1) & mask
        return -1, slot

    def add(self, digest: int, text: bytes, slot: int, whole_digest: bytes) -> int:
        number = len(self.texts)
        self.digests.append(whole_digest)
        self.slots[slot] = number
        self.hashes.append(digest)
        self.texts.append(text)
        self.bytes += len(text) + 100
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return number

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, np.int64)
        mask = len(self.slots) - 1
        for number, digest in enumerate(self.hashes):
            slot = digest & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = number


def _groups(batches: Iterator[pa.RecordBatch], limit: int, level: int, folder: str
            ) -> Iterator[tuple[ContentTable, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every row with the number of its text: one tuple for each table that was filled."""
    table = ContentTable()
    numbers, kept = [], []
    spills: dict[int, pa.ipc.RecordBatchStreamWriter] = {}
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        whole = batch.column("digest").to_pylist()
        digests = np.frombuffer(b"".join(whole), ">u8").reshape(-1, 4)[:, 0]
        number = np.full(len(texts), -1, np.int64)
        for i, (digest, text) in enumerate(zip(digests.tolist(), texts, strict=True)):
            found, slot = table.find(digest, text)
            if found < 0 and table.bytes < limit:
                found = table.add(digest, text, slot, whole[i])
            number[i] = found
        here = number >= 0
        numbers.append(number[here])
        kept.append([batch.column(c).to_numpy(zero_copy_only=False)[here] for c in ("row", "doc", "copies")])
        if not here.all():
            part = (digests >> np.uint64(60 - 4 * (level % 15))) % np.uint64(FANOUT)
            for p in np.unique(part[~here]).tolist():
                if p not in spills:
                    spills[p] = pa.ipc.new_stream(os.path.join(folder, f"{level}-{p}"), batch.schema)
                spills[p].write_batch(batch.take(pa.array(np.nonzero(~here & (part == p))[0])))
    if numbers:
        row, doc, copies = (np.concatenate(x) for x in zip(*kept, strict=True))
        yield table, np.concatenate(numbers), row, doc, copies
    del table, numbers, kept
    for p, writer in spills.items():
        writer.close()
        path = os.path.join(folder, f"{level}-{p}")
        with pa.OSFile(path) as file:
            yield from _groups(iter(pa.ipc.open_stream(file)), limit, level + 1, folder)
        os.remove(path)


def match_copies(limit: int, with_text: bool):
    """A partition function from ``(row, doc, copies, digest, text)`` to each row's leader.

    The leader of equal texts has the smallest ``(doc, row)``; ``total`` sums their
    ``copies``. ``digest`` is the text's. With ``with_text`` only the leader's row
    has it, and the text as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            for table, number, row, doc, copies in _groups(batches, limit, 0, folder):
                order = np.lexsort((row, doc, number))
                first = order[np.unique(number[order], return_index=True)[1]]
                total = np.bincount(number, copies).astype(np.int64)
                columns = {"row": row, "doc": doc, "leader": row[first][number],
                           "leader_doc": doc[first][number], "total": total[number]}
                leads = columns["leader"] == row if with_text else np.ones(len(row), bool)
                for start in range(0, len(row), 2000):
                    part = slice(start, start + 2000)
                    out = {k: pa.array(v[part]) for k, v in columns.items()}
                    shown = list(zip(number[part].tolist(), leads[part].tolist(), strict=True))
                    out["digest"] = pa.array([table.digests[n] if x else None for n, x in shown], pa.binary())
                    if with_text:
                        out["text"] = pa.array([table.texts[n] if x else None for n, x in shown], pa.binary())
                    yield pa.RecordBatch.from_pydict(out)
    return run


_MATCHED = "row long, doc long, leader long, leader_doc long, total long, digest binary"


def exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after :func:`single_spaced`. Of equal
    texts the row with the smallest id stays; of rows that share that id too, one.
    A null text counts as empty. A null id counts as larger than any other, so
    ``keep_id`` is null only where all copies lack an id. Other columns are ignored
    and an empty table gives an empty result.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(_LAST))).alias("doc"),
        F.lit(1).cast("long").alias("copies"), single_spaced(F.col(text_col)).alias("text"))
    texts = texts.select("row", "doc", "copies", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    local = materialize(texts.mapInArrow(match_copies(table_bytes, True), _MATCHED + ", text binary"),
                        "copies-by-partition")
    leaders = (local.where("text is not null")
               .select("row", "doc", F.col("total").alias("copies"), "digest", "text")
               .repartition(F.col("digest")))
    groups = leaders.mapInArrow(match_copies(table_bytes, False), _MATCHED).select(
        F.col("row").alias("of"), F.col("leader").alias("keep_row"), F.col("leader_doc").alias("keep"),
        F.col("total").alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
    known = lambda c: F.when(F.col(c) != F.lit(int(_LAST)), F.col(c))
    return (local.select("row", "doc", "leader").join(groups, F.col("leader") == F.col("of"))
            .select(known("doc").alias("doc_id"), known("keep").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    digest, kept_id, kept_digest = (free_name(docs, c) for c in ("_digest", "_kept_id", "_kept_digest"))
    groups = materialize(
        exact_copies(docs, id_col=id_col, text_col=text_col, table_bytes=table_bytes)
        .groupBy(F.col("doc_id").alias(kept_id), F.unhex("text_sha256").alias(kept_digest))
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_kept")).where("_kept"), "kept-texts")
    marked = docs.withColumn(digest, F.unhex(F.sha2(single_spaced(F.col(text_col)), 256)))
    same = F.col(digest).eqNullSafe(F.col(kept_digest)) & F.col(id_col).eqNullSafe(F.col(kept_id))

    def rows_of(kept: DataFrame) -> DataFrame:
        kept = F.broadcast(kept) if kept.count() <= BROADCAST_TEXTS else kept
        return marked.join(kept, same, "left_semi")

    out = rows_of(groups.where("_rows = 1"))
    repeated = groups.where("_rows > 1")
    if not repeated.isEmpty():
        out = out.unionByName(rows_of(repeated).dropDuplicates([id_col, digest]))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
