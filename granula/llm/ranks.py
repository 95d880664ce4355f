"""Rank tables of byte-level BPE vocabularies."""

from __future__ import annotations

import base64

#: Contractions, then letters, numbers or other signs with at most one space before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def read_ranks(table: bytes) -> list[bytes]:
    """Byte strings by rank, from lines of base 64 and rank."""
    ranked = {int(rank): base64.b64decode(word) for word, rank in map(bytes.split, table.splitlines())}
    return [ranked[i] for i in range(len(ranked))]
