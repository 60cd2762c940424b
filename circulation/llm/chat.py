"""Chat turns with typed content parts, formatted for training.

A turn reads ``<|turn|>role``, a new line, its content and ``<|end|>``. Text,
image, audio and document parts are flattened in order: text stays, and each
attachment becomes a placeholder, with its reference and the number of tokens
it expands to recorded beside the turn. Loss is taken on assistant content.

Control strings inside texts get a backslash after their first character, and
those that already have some get one more, so the text can be read back exactly.

Every turn is formatted on its own, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
PART = ("struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,"
        "pages:int>")

# Strings that this template or common tokenizers treat as control tokens.
_CONTROL = r"(?=\||/?s>|/?INST\])"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class Flattener:
    """Visits the parts of one turn in order and collects what they become."""

    def __init__(self, patch_pixels: int = 28, audio_tokens_per_second: float = 25.0,
                 tokens_per_page: int = 512):
        self._patch, self._audio, self._page = patch_pixels, audio_tokens_per_second, tokens_per_page
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """Parts without a type are text; unknown types are kept as attachments."""
        kind = (part or {}).get("type") or "text"
        getattr(self, f"visit_{kind}", self.visit_other)(part or {})

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part.get("text") or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part.get(side) or 0) / self._patch) for side in ("width", "height"))
        self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part.get("seconds") or 0) * self._audio))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part.get("pages") or 0) * self._page)

    def visit_other(self, part: dict) -> None:
        self._attach("attachment", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.pieces.append(f"<|{kind}|>")
        self.attachments.append({"type": part["type"], "uri": part.get("uri"),
                                 "n_tokens": max(1, tokens)})


def text_content(text: Column) -> Column:
    """Plain text as the content of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, content)``, one row per turn.

    ``content`` is an array of parts with a ``type`` and any fields of ``PART``.
    Returns ``conv_id, turn, formatted, loss_start, loss_chars, attachments,
    expanded_tokens``; the loss span counts code points of ``formatted``.

    Defined cases: a null role or text is empty; null content has no parts;
    repeated turns are all kept; further columns are ignored.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()),
        ("loss_start", pa.int64()), ("loss_chars", pa.int64()),
        ("attachments", pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()),
                                            ("n_tokens", pa.int64())]))),
        ("expanded_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                flat = Flattener()
                for part in row["content"] or ():
                    flat.visit(part)
                # A new line would end the role, so it is written as a control string.
                role = escape(row["role"] or "").replace("\n", "<|line|>")
                content = "".join(flat.pieces)
                rows.append({
                    "conv_id": row["conv_id"], "turn": row["turn"],
                    "formatted": f"{TURN}{role}\n{content}{END}",
                    "loss_start": len(TURN) + len(role) + 1,
                    "loss_chars": len(content) if row["role"] == "assistant" else 0,
                    "attachments": flat.attachments,
                    "expanded_tokens": sum(a["n_tokens"] for a in flat.attachments)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role",
                        "content").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start long, loss_chars long, "
             "attachments array<struct<type:string,uri:string,n_tokens:long>>, "
             "expanded_tokens long")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, as they were before."""
    if not (formatted.startswith(TURN) and formatted.endswith(END)):
        raise ValueError("not a formatted turn")
    role, _, content = formatted[len(TURN):-len(END)].partition("\n")
    return unescape(role.replace("<|line|>", "\n")), unescape(content)


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_chars: int) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[loss_start:loss_start + loss_chars])
        self.loss.update(learned.encode())
        self.turns += 1
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns,
                "turns_sha256": self.all.hexdigest(), "loss_chars": self.loss_chars,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation in turn order.

    Turns stream through in order, so no conversation is held as a whole. Turns
    with the same number are ordered by their text, and those without one come
    first. Turns without a ``conv_id`` form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, start, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text, start, chars)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema=schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_chars")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
