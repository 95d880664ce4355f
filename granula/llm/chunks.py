"""Token ids of whole texts, put together from remembered pieces.

A byte-level BPE vocabulary never merges across the start of white space that follows
something else. Texts are cut there, and each distinct chunk is encoded once and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that a task remembers; beyond that it forgets the later half. Frequent chunks come early and stay.
REMEMBERED_CHUNKS = 300_000

#: White space (code points 28 to 31 aren't white space to the tokenizers), then what follows up to the next.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A space before more white space or the end. Without one, every space starts a chunk.
_LOOSE_SPACE = re.compile(r" (?!\S)")
#: The same for Arrow, which has no look-ahead.
_LOOSE_SPACE_ARROW = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)"


def cut(text: str) -> list[str]:
    """The chunks of ``text`` in order."""
    if _LOOSE_SPACE.search(text):
        return _CHUNK.findall(text)
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)]


class ChunkMemory(dict):
    """Result of ``encode`` for each chunk; unknown chunks are encoded together."""

    def __init__(self, encode: Callable[[list[str]], list]):
        super().__init__()
        self.encode = encode

    def of(self, texts: list[str | None]) -> list[list]:
        """The results of each text's chunks in order; a null text has none."""
        if len(self) > REMEMBERED_CHUNKS:
            for _ in range(len(self) - REMEMBERED_CHUNKS // 2):
                self.popitem()
        chunks = [cut(t or "") for t in texts]
        found = [list(map(self.get, own)) for own in chunks]
        missed = [i for i, parts in enumerate(found) if None in parts]
        fresh = list({c for i in missed for c, part in zip(chunks[i], found[i], strict=True) if part is None})
        if fresh:
            self.update(zip(fresh, self.encode(fresh), strict=True))
            for i in missed:
                found[i] = list(map(self.__getitem__, chunks[i]))
        return found


class ChunkIds:
    """Ids of each distinct chunk, remembered in one flat array of at most about ``most_bytes``.

    ``encode`` gives the ids of each of several chunks. Beyond the bound the later half is forgotten; frequent
    chunks come early and stay.
    """

    #: Bytes that a chunk takes besides its ids and characters: its entry in the dictionary, its text's header, its number.
    ENTRY_BYTES = 200

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most_bytes: int = 48 << 20):
        self.encode, self.most_bytes, self.bytes = encode, most_bytes, 0
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, chunks: list[str]) -> None:
        for chunk, ids in zip(chunks, self.encode(chunks), strict=True):
            self.numbers[chunk] = len(self.ends) - 1
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
            self.bytes += self.ENTRY_BYTES + len(chunk) + 4 * len(ids)

    def _forget(self) -> None:
        while self.numbers and self.bytes > self.most_bytes // 2:
            chunk, number = self.numbers.popitem()
            self.bytes -= self.ENTRY_BYTES + len(chunk) + 4 * (self.ends.pop() - self.ends[number])
        del self.ids[self.ends[-1]:]

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of ids. A null text has none."""
        if self.bytes > self.most_bytes:
            self._forget()
        texts = texts.fill_null("")
        # A character that no text holds marks where to cut.
        mark = next(c for c in map(chr, range(1, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        marked = pc.replace_substring(texts, " ", mark + " ")
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE_ARROW)
        if pc.any(loose).as_py():
            marked = pc.replace_with_mask(marked, loose, pa.array([mark.join(cut(t)) for t in texts.filter(loose).to_pylist()], marked.type))
        parts = pc.split_pattern(marked, mark)
        words = parts.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if fresh := [c for c in distinct if c not in self.numbers]:
            self._learn(fresh)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        before = np.cumsum(sizes) - sizes
        found = ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        return found, np.diff(np.append(before, len(found))[offsets])
