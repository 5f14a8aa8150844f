"""Packing tokenized documents into sequences of a fixed number of tokens, over the whole corpus at once.

Sequences only depend on how many pieces there are of each length, and there are at most `capacity`
lengths. So the plan is made from that histogram, for all documents together, and is as small for a
large corpus as for a small one; every piece then finds its place by its length and its number
among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitserve.llm.bpe import byte_letters
from fitserve.llm.tokens import ChunkIds, words
from fitserve.plans.outputs import write_table
from fitserve.session import new_run_dir

# Latin letters that every normal form leaves alone and that have one lower-case letter each, and signs after them.
_LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+"
_SIGNED = re.compile(f"({_LETTERS})([.,!?;:#$%&*]+)")
_LOWER = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


@lru_cache(maxsize=2)
def _encoder(path: str, limit: int = 600_000) -> ChunkIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    merge, letters = tokenizer.model.tokenize, {b: x for x, b in byte_letters().items()}

    def encode(word: str):
        # Letters and the signs after them are always tokens of their own, and letters are put in lower case.
        parts = _SIGNED.fullmatch(word)
        if parts:
            return array("I", known.of((parts[1].lower(), parts[2])))
        if _LOWER.fullmatch(word):  # the library's merges alone; its patterns would leave such a word as it is
            return [x.id for x in merge(word if word.isascii() else word.encode().decode("latin-1").translate(letters))]
        if re.fullmatch(_LETTERS, word):
            return array("I", known[word.lower()])
        return tokenizer.encode(word, add_special_tokens=False).ids

    known = ChunkIds(encode, limit=limit)
    sample = "Ab. cd!  \u00c9t\u00e9s\n3x"
    if known.of(words(sample)) != array("I", tokenizer.encode(sample, add_special_tokens=False).ids).tobytes():
        raise ValueError(f"{path} doesn't drop white space and case, so words can't be encoded one by one")
    return known


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces to pack: each document's ids and `end_id`, cut only where they exceed `capacity`.

    Columns: doc_id, piece (from 0), start (ids before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), and `part` and `number`, which number the pieces of
    one length within a task. `vocabulary` is a file of the tokenizers library that drops white
    space. A null text counts as empty and gives one piece with `end_id` alone.
    """
    last = end_id.to_bytes(4, "little")

    def run(batches):
        encoder, part, seen = _encoder(vocabulary), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.of(words(text or "")) + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    n = len(cut) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(cut), part, int(seen[n])))
                    seen[n] += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


class Plan:
    """Where the pieces of each length go: rows of (length, first number, first sequence, offset, pieces a sequence)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.gaps: list[int] = []  # sizes of gaps in ascending order
        self.open: dict[int, list[tuple[int, int]]] = {}  # size of gap: runs of sequences (first, how many)
        self.taken = dict.fromkeys(counts, 0)
        self.left = {length: n for length, n in counts.items() if n}
        large = sorted((x for x in self.left if 3 * x > capacity), reverse=True)
        self._match(large)
        for length in sorted((x for x in self.left if 3 * x <= capacity), reverse=True):
            self._fill(length)

    def _new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _put(self, length: int, n: int, first: int, offset: int, each: int = 1) -> None:
        self.rows.append((length, self.taken[length], first, offset, each))
        self.taken[length] += n
        self.left[length] -= n

    def _gap(self, size: int, first: int, n: int) -> None:
        if size and n:
            if size not in self.open:
                insort(self.gaps, size)
            self.open.setdefault(size, []).append((first, n))

    def _match(self, large: list[int]) -> None:
        """Pieces above a third of the capacity, of which a sequence holds two at most: from the
        largest on, each is paired with the largest one left that fits beside it."""
        small_first = large[::-1]
        for length in large:
            while self.left[length]:
                k = bisect_left(small_first, min(length, self.capacity - length) + 1) - 1
                while k >= 0 and (not self.left[small_first[k]] or small_first[k] == length and self.left[length] < 2):
                    k -= 1
                if k < 0:
                    n = self.left[length]
                    first = self._new(n)
                    self._put(length, n, first, 0)
                    self._gap(self.capacity - length, first, n)
                    continue
                mate = small_first[k]
                n = self.left[length] // 2 if mate == length else min(self.left[length], self.left[mate])
                first = self._new(n)
                self._put(length, n, first, 0)
                self._put(mate, n, first, length)
                self._gap(self.capacity - length - mate, first, n)

    def _fill(self, length: int) -> None:
        """Smaller pieces, each into the tightest gap that it fits; an empty sequence is the widest gap."""
        while self.left[length]:
            k = bisect_left(self.gaps, length)
            if k == len(self.gaps):
                n = -(-self.left[length] // (self.capacity // length))
                size, first = self.capacity, self._new(n)
            else:
                size = self.gaps[k]
                first, n = self.open[size].pop()
                if not self.open[size]:
                    del self.open[size], self.gaps[k]
            each, offset, left = size // length, self.capacity - size, self.left[length]
            full = min(n, left // each)
            if full:
                self._put(length, full * each, first, offset, each)
                self._gap(size - each * length, first, full)
            if full < n:
                rest = min(self.left[length], each - 1)
                if rest:
                    self._put(length, rest, first + full, offset, rest)
                    self._gap(size - rest * length, first + full, 1)
                self._gap(size, first + full + bool(rest), n - full - bool(rest))


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that carry `length` (1 to `capacity`), `part` and `number`.

    `number` counts the pieces of a length within a `part` from 0; both leave the result. `pieces`
    is read twice, so pass a written table. Offsets of a sequence have no gaps and begin at 0. The
    driver receives one count per length.
    """
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not 0 < x <= capacity for x in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = np.array(sorted(Plan(totals, capacity).rows), np.int64).reshape(-1, 5)
    keys = (plan[:, 0] << 48) + plan[:, 1]
    kept = [c for c in pieces.columns if c not in ("part", "number", "sequence_id", "offset")]

    def place(batches):
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("number").to_numpy(zero_copy_only=False) + batch.column("_before").to_numpy(zero_copy_only=False)
            row = plan[np.searchsorted(keys, (length << 48) + number, side="right") - 1]
            k = number - row[:, 1]
            sequence, offset = row[:, 2] + k // row[:, 4], row[:, 3] + k % row[:, 4] * length
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in kept) + ", sequence_id long, offset long"
    return pieces.join(starts, ["part", "length"]).mapInArrow(place, schema)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into as few sequences of `capacity` tokens as this method finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated doc_ids
    are packed as separate documents, null texts as empty ones, and an empty table gives no rows.
    """
    pieces = token_pieces(documents, vocabulary, capacity, end_id)
    return pack(write_table(pieces, new_run_dir(documents.sparkSession, "token-pieces")), capacity)
