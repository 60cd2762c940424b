"""Whole-text encoding with a tokenizer file.

Rare words dominate the cost of byte-pair encoding, and the same words recur
across documents. Where the tokenizer provably never joins text across the
start of a white-space run, each such piece is encoded once per worker and its
ids are reused; any other tokenizer encodes each text as a whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np

from circulation.llm.workers import worker_state

END_ID = 0


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The tokenizer's JSON text, to be broadcast so executors need no file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def splits_at_spaces(spec: dict) -> bool:
    """Whether white space after other text always starts a new piece.

    True for byte-level pre-tokenization with its standard pattern and nothing
    else that looks at the whole text.
    """
    pre = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and spec.get("post_processor") is None
            and spec.get("truncation") is None
            and all(token["special"] for token in spec.get("added_tokens") or [])
            and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space", True))


# A white-space run with the text up to the next one. The separators 1C-1F are
# white space to Python only, so texts that hold them are encoded as a whole.
_PIECE = re.compile(r"\s*\S+|\s+")
# Each space starts a piece of its own unless it has white space on both sides.
_SPACE_INSIDE = re.compile(r"\s (?:\s|\Z)")
# Byte-level pre-tokenization parts text into runs of letters, digits and other
# signs, each with the space before it. For ASCII without apostrophes (which part
# English contractions) and Latin letters, the same runs are found here, and each
# can go straight to the model.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN = re.compile(f"[ ]?[!-&(-~{_LATIN}]+")
_RUNS = re.compile(f"[ ]?(?:[{_LATIN}]+|[0-9]+|[^ 0-9{_LATIN}]+)")


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it prints, else the next one from U+0100 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printing]
    return {byte: 0x100 + i for i, byte in enumerate(others)}


class _Pieces(dict):
    """Ids of pieces, encoded on first use.

    Once ``limit`` are known, they become the older half of the cache, from
    which pieces that recur are taken over.
    """

    def __init__(self, encode, limit: int):
        self._encode, self._limit, self._older = encode, limit, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece)
        self[piece] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > self._limit:
            self._older = dict(self)
            self.clear()


class TextEncoder:
    """Texts to token ids, as bytes of little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str, cached_pieces: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self._by_piece = splits_at_spaces(parts)
        # Texts that name a special token are encoded as a whole.
        special = [re.escape(token["content"]) for token in parts.get("added_tokens") or []]
        self._unusual = re.compile("|".join(["[\x1c-\x1f]", *special]))
        self._model, self._letters = self._tokenizer.model, _byte_letters()
        self._space = chr(self._letters[ord(" ")])
        self._pieces = _Pieces(self._piece, cached_pieces)
        self._after_space = _Pieces(self._words, cached_pieces)

    def _whole(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids_of = self._pieces.__getitem__
        rest = piece.lstrip()
        space = piece[:len(piece) - len(rest)]
        if rest and space not in ("", " "):
            # Only a last space belongs to what follows; the white space before
            # the last character is one token run.
            last = [" " + rest] if space[-1] == " " else [space[-1], rest]
            return b"".join(map(ids_of, [space[:-1], *last] if space[1:] else last))
        if not _PLAIN.fullmatch(piece):
            return self._whole(piece)
        runs = _RUNS.findall(piece)
        if len(runs) > 1:
            return b"".join(map(ids_of, runs))
        return self._run(piece.encode().decode("latin-1").translate(self._letters))

    def _run(self, letters: str) -> bytes:
        """Ids of one run, given in the letters that stand for its bytes."""
        ids = [token.id for token in self._model.tokenize(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, text: str) -> bytes:
        """Ids of a text without spaces that follows a space."""
        if text.isascii():
            # Most are a word, or a word and one other sign, which is a run of its own.
            if text.isalpha():
                return self._run(self._space + text)
            if text[:-1].isalpha():
                return self._after_space[text[:-1]] + self._pieces[text[-1]]
        pieces = _PIECE.findall(" " + text)
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(
            map(self._pieces.__getitem__, pieces))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text; a null text counts as empty."""
        for text in texts:
            text = text or ""
            if not self._by_piece or self._unusual.search(text):
                yield self._whole(text)
                continue
            self._pieces.make_room()
            self._after_space.make_room()
            # Splitting at spaces is fast; the pattern is needed for white space only.
            first, *others = [text] if _SPACE_INSIDE.search(text) else text.split(" ")
            yield b"".join([*map(self._pieces.__getitem__, _PIECE.findall(first)),
                            *map(self._after_space.__getitem__, others)])


def encoder_of(spec: str) -> TextEncoder:
    """The worker's encoder for a tokenizer, shared by all its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = "encoder-" + hashlib.sha256(spec.encode()).hexdigest()
    return worker_state(key, lambda: TextEncoder(spec))
