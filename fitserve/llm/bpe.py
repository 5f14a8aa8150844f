"""Byte-pair encoding and decoding with a token automaton.

The merges of a byte-level vocabulary are compiled, one gadget after another, into a deterministic
automaton whose arcs are tokens and whose paths are exactly the token sequences that applying the
merges in order would leave. A pre-split word has one such path, which is its encoding; decoding
puts the bytes on the arcs one after another.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitserve.llm.tokens import ChunkIds, id_lists, spaced_chunks


# How byte-level vocabularies split a text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 stands for
    itself, the other bytes follow from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transitions(dict):
    """The transitions looked up so far: for `last * size + token`, whether that arc exists."""

    def __init__(self, automaton: TokenAutomaton, limit: int = 400_000):
        super().__init__()
        self.automaton, self.size, self.limit = automaton, len(automaton.born), limit

    def __missing__(self, arc: int) -> bool:
        if len(self) >= self.limit:
            self.clear()
        last, token = divmod(arc, self.size)
        exists = self[arc] = self.automaton.allows(last, token)
        return exists


class TokenAutomaton:
    """Which token may follow which, after all merges.

    A state is the place after a token. Before any merge every letter may follow every letter. The
    gadget for the merge of `a` and `b` into `c` takes the arc `b` away from the place after `a`,
    and gives `c` an arc wherever `a` has one, ending at the place after `b` as it is at that
    moment. So a place is stored as the arcs it lost, each with the merge that took it, and a place
    reached by `c` goes on with what `b` had lost before `c` was made. The tables hold a few numbers
    per merge, and `allows` follows an arc through them.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values(), default=-1) + 1
        self.born, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.lost: list[dict[int, int]] = [{} for _ in range(size)]
        made = {a + b for a, b in merges}
        if len(made) != len(merges):
            raise ValueError("two merges make the same token")
        self.ids = {text: i for text, i in vocabulary.items() if len(text) == 1 and text not in made}
        for step, (first, second) in enumerate(merges):
            a, b = self.ids.get(first), self.ids.get(second)
            if a is None or b is None or not self.allows(a, b):
                continue  # the pair can never stand side by side, so this merge never applies
            c = self.ids[first + second] = vocabulary[first + second]
            self.born[c], self.left[c], self.right[c] = step, a, b
            self.lost[a][b] = step
        # How long the tokens are that begin with the same one, two or three letters, longest first.
        begun: dict[str, set[int]] = {}
        for text in self.ids:
            begun.setdefault(text[:3], set()).add(len(text))
        self.spans = {text: (*sorted({n for k in (3, 2, 1) for n in begun.get(text[:k], ())}, reverse=True),) for text in begun}
        self.table = Transitions(self)

    def allows(self, last: int, token: int) -> bool:
        """Whether the place after `last` has an arc `token`."""
        born, left = self.born, self.left
        before = len(born)
        while last >= 0:
            lost = self.lost[last]
            if lost:
                first, younger = token, len(born)
                while first >= 0:  # a merged token may be read where its first half may
                    step = lost.get(first)
                    if step is not None and step < before and step <= younger:
                        return False
                    younger, first = born[first], left[first]
            before, last = born[last], self.right[last]
        return True

    def encode(self, word: str) -> list[int]:
        """The tokens on the path that spells `word`.

        The longest arc is tried first. A beginning of the word has one path at most, so a place
        from which the rest can't be spelled is never entered twice.
        """
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        get, spans, table, size, n = self.ids.get, self.spans.get, self.table, len(self.born), len(word)
        path: list[int] = []
        starts: list[int] = []
        closed: set[int] = set()
        at, limit = 0, n
        while at < n:
            arcs = path[-1] * size if path else None
            begin = word[at : at + 3]
            for span in spans(begin) or spans(begin[:2]) or spans(begin[:1]) or ():
                stop = at + span
                if stop <= limit:
                    token = get(word[at:stop])
                    if token is not None and stop not in closed and (arcs is None or table[arcs + token]):
                        path.append(token)
                        starts.append(at)
                        at, limit = stop, n
                        break
            else:
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                closed.add(at)
                at, limit = starts.pop(), at - 1
                path.pop()
        return path


class ByteCodec:
    """Encodes and decodes whole texts with a byte-level BPE vocabulary file of the tokenizers library.

    Strings of special tokens inside a text become those tokens, as they do in that library by default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space"):
            raise ValueError(f"{path} is no byte-level BPE vocabulary without prefix spaces")
        if spec.get("normalizer") or model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} changes texts or marks word parts, which byte-level encoding does not")
        letters = {x: chr(b) for x, b in byte_letters().items()}

        def plain(token: str) -> str:
            return "".join(letters[x] for x in token)  # one character a byte

        special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        vocabulary = {plain(x): i for x, i in model["vocab"].items() if x not in special}
        merges = [tuple(map(plain, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.automaton = TokenAutomaton(vocabulary, merges)
        self.special = special
        labels = {i: x.encode("latin-1") for x, i in vocabulary.items()} | {i: x.encode() for x, i in special.items()}
        self.labels = [labels.get(i, b"") for i in range(max(labels) + 1)]
        self.chunks = ChunkIds(self._chunk, limit=600_000)

    def _chunk(self, chunk: str) -> list[int] | array:
        """The tokens of a chunk; if it has several words, they are looked up in the same store."""
        if not (chunk.isalpha() or chunk[0] == " " and chunk[1:].isalpha()):
            found = _WORDS(chunk)
            if len(found) > 1:
                return array("I", self.chunks.of(found))
        return self.automaton.encode(chunk.encode().decode("latin-1"))

    def encode(self, text: str) -> bytes:
        for mark, i in self.special.items():
            if mark in text:
                return i.to_bytes(4, "little").join(map(self.encode, text.split(mark)))
        return self.chunks.of(spaced_chunks(text))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> ByteCodec:
    """One codec per vocabulary and Python worker."""
    return ByteCodec(path)


def encode(texts: DataFrame, vocabulary: str, column: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Replace `column` by `ids`, the array of its token ids. Null counts as the empty text, which has none.

    With `decoded`, a column of that name holds the text that the ids spell, as `decode` would add it.
    `vocabulary` is the path of the vocabulary file, readable on every machine. Other columns stay;
    one that already has the name of an added one is replaced.
    """
    added = [T.StructField(ids, T.ArrayType(T.IntegerType())), *([T.StructField(decoded, T.StringType())] if decoded else [])]
    rest = [c for c in texts.columns if c not in (column, *(f.name for f in added))]
    schema = T.StructType([*(texts.schema[c] for c in rest), *added])

    def run(batches):
        codes = codec(vocabulary)
        for batch in batches:
            encoded = [codes.encode(x or "") for x in batch.column(column).to_pylist()]
            arrays = [*(batch.column(c) for c in rest), id_lists(encoded)]
            if decoded:
                arrays.append(pa.array([codes.decode(memoryview(x).cast("I")) for x in encoded], pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return texts.select(*rest, F.col(column)).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", column: str = "text") -> DataFrame:
    """Add `column`, the text that the arcs of `ids` spell; bytes that are no UTF-8 become U+FFFD.

    Null ids count as none and give the empty text. An existing `column` is replaced.
    """
    rest = [c for c in encoded.columns if c != column]
    schema = T.StructType([*(encoded.schema[c] for c in rest), T.StructField(column, T.StringType())])

    def run(batches):
        decoder = codec(vocabulary)
        for batch in batches:
            texts = [decoder.decode(x.as_py() or []) if not x.is_valid else decoder.decode(x.values.to_pylist()) for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())], [*rest, column])

    return encoded.select(*rest).mapInArrow(run, schema)
