"""Numeric features of text lines."""

from __future__ import annotations

import numpy as np

# Byte classes: upper-case, digit, symbol, closing punctuation, white space.
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*+<=>@[]\\^_`{|}~/",
            b".,;:!?", b" \t\r\x0b\x0c")
_TABLE = np.zeros((256, len(_CLASSES)), np.float32)
for _i, _members in enumerate(_CLASSES):
    _TABLE[list(_members), _i] = 1
FEATURES = ("length", "upper", "digits", "symbols", "closing", "spaces", "word_length",
            "distinct_words", "exclamations", "repeated")


def text_lines(text: str | None) -> list[str]:
    """Lines that hold a word, in order; a text without any has none."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()]


def line_features(lines: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per line of a text."""
    if not lines:
        return np.zeros((0, len(FEATURES)), np.float32)
    out = np.empty((len(lines), len(FEATURES)), np.float32)
    encoded = [line.encode() for line in lines]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    values = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.cumsum(sizes) - sizes
    out[:, 0] = np.log1p(sizes)
    for i in range(len(_CLASSES)):
        out[:, 1 + i] = np.add.reduceat(_TABLE[:, i][values], starts) / sizes
    seen: set[str] = set()
    for i, line in enumerate(lines):
        words = line.split()
        out[i, 6] = len(line) / len(words)
        out[i, 7] = len(set(words)) / len(words)
        out[i, 8] = line.count("!") / len(words)
        out[i, 9] = line in seen
        seen.add(line)
    return out
