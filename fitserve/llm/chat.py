"""Formatting conversations for training: typed content parts between turn marks.

A turn's content is a list of parts. A visitor writes text as text and puts a numbered placeholder
where an image, audio or document part stands, noting what it refers to and how many tokens it will
expand to. Control strings inside texts are escaped, so no text can end or open a turn.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)_\d+\|>")
_FORMATTED = (
    "conv_id long, turn long, formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<placeholder:string,type:string,uri:string,tokens:long>>, extra_tokens long"
)


def escape(text: str) -> str:
    """Put a backslash between `<` and `|`, also where there are some already, so that `unescape` can take one away."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn. Each kind of part has a method of its name.

    An image takes a token for each `patch` pixels square, audio `rate` tokens a second, and a
    document `page_tokens` a page; each takes one at least.
    """

    def __init__(self, patch: int = 28, rate: float = 12.5, page_tokens: int = 1024):
        self.patch, self.rate, self.page_tokens = patch, rate, page_tokens
        self.written: list[str] = []
        self.length = 0
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part.get("type") or "text"
        if kind not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown content part {kind!r}")
        getattr(self, kind)(part)

    def text(self, part: dict) -> None:
        text = part.get("text") or ""
        if text:
            self.texts.append((self.length, self.length + len(text)))
            self._write(text)

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("width") or 0) / self.patch) * math.ceil((part.get("height") or 0) / self.patch))

    def audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * self.rate))

    def document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        placeholder = f"<|{part['type']}_{len(self.attachments) + 1}|>"
        self.attachments.append({"placeholder": placeholder, "type": part["type"], "uri": part.get("uri"), "tokens": max(1, tokens)})
        self._write(placeholder)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, list[tuple[int, int]], list[dict]]:
    """A turn's formatted text, the spans of its texts in it, and its attachments.

    Neighbouring text parts are escaped as one text, so that no control string can arise between them.
    """
    visitor, merged = PartVisitor(), []
    for part in parts or []:
        if part is None:
            continue
        if (part.get("type") or "text") == "text" and merged and merged[-1]["type"] == "text":
            merged[-1]["text"] += part.get("text") or ""
        else:
            merged.append(part if part.get("type") not in (None, "text") else {"type": "text", "text": part.get("text") or ""})
    for part in merged:
        visitor.visit({**part, "text": escape(part["text"])} if part["type"] == "text" else part)
    name = escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")
    head = f"{START}{name}\n"
    spans = [(len(head) + a, len(head) + b) for a, b in visitor.texts]
    return f"{head}{''.join(visitor.written)}{END}\n", spans, visitor.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text; placeholders stay where attachments stood."""
    turns, at = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != at:
            break
        at = turn.end()
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], turn[1])
        texts, marks = _PLACEHOLDER.split(turn[2]), [*_PLACEHOLDER.findall(turn[2]), ""]
        turns.append((unescape(name), "".join(unescape(t) + m for t, m in zip(texts, marks))))
    if at != len(formatted):
        raise ValueError(f"no turn begins at character {at}")
    return turns


def text_part(text: Column) -> Column:
    """Plain text as a turn's content: an array with one text part."""
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"), *none))


def format_turns(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format every turn of `turns`: conv_id, turn, role and parts (an array of PART structs).

    Columns: conv_id, turn, formatted, loss (the spans of `formatted` to learn from, in characters:
    the texts of role `learn`), attachments, and extra_tokens, by which the expanded attachments
    exceed their placeholders' one token each. A conversation is its turns' texts in order of turn;
    they stay rows of their own, so no conversation is ever gathered. Null texts, parts and roles
    count as empty.
    """

    def run(batches):
        schema = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, spans, attachments = format_turn(row["role"], row["parts"])
                loss = [{"start": a, "end": b} for a, b in spans] if row["role"] == learn else []
                extra = sum(a["tokens"] - 1 for a in attachments)
                rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "formatted": text, "loss": loss, "attachments": attachments, "extra_tokens": extra})
            schema = schema or pa.schema([
                ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
                ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("attachments", pa.list_(pa.struct([("placeholder", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))),
                ("extra_tokens", pa.int64()),
            ])
            yield pa.RecordBatch.from_pylist(rows, schema)

    chosen = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(f"array<{PART}>"))
    return chosen.mapInArrow(run, _FORMATTED)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn),
    loss_chars and loss_sha256 (of the unescaped text under the loss mask), formatted_chars. Turns
    stream through the hashes in order, so even a very long conversation takes little memory. Turns
    with the same number are ordered by their formatted text.
    """

    def run(batches):
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, done = None, []

        def close():
            conv_id, n, turns, n_loss, loss, chars = current
            done.append((conv_id, n, turns.hexdigest(), n_loss, loss.hexdigest(), chars))

        def table():
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done.clear()
            return out

        for batch in batches:
            for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if current is None or current[0] != conv_id:
                    if current:
                        close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{content}\n".encode())
                for span in spans:
                    learnt = unescape(text[span["start"] : span["end"]])
                    current[3] += len(learnt)
                    current[4].update(learnt.encode())
                current[5] += len(text)
            if done:
                yield table()
        if current:
            close()
            yield table()

    ordered = formatted.select("conv_id", "turn", "formatted", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
