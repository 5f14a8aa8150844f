"""Cutting texts into chunks and keeping the token ids of chunks that repeat."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# The characters with Unicode's White_Space property, as the tokenizers' patterns read \s.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"

# One leading space stays with the word after it; of a longer gap, all but the last character is a chunk.
_CHUNKS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
_WORDS = re.compile("[^\\x20\\x09-\\x0D]+")

spaced_chunks = _CHUNKS.findall
words = _WORDS.findall


class ChunkIds(dict):
    """Token ids of chunks, as the bytes of unsigned 32-bit integers.

    Words repeat, so each Python worker encodes a frequent chunk once. At `limit` entries the
    store starts afresh, and chunks over `longest` characters are never stored, so memory is bounded.
    """

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = 400_000, longest: int = 60):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def of(self, chunks: Iterable[str]) -> bytes:
        return b"".join(map(self.__getitem__, chunks))


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of ids from each row's id bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
