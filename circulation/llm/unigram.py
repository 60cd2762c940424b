"""Token counts under a unigram vocabulary, without building tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character. Dynamic programming carries only the best score and its number of
pieces. Ties follow the tokenizers library: of equally good segmentations up to
a position, the one whose last piece starts first (is longest) stays. A
character no piece covers counts as unknown; it is spelled in bytes if the
vocabulary has byte pieces, and else a run of unknowns is one token.

Spaces belong to the word after them and no piece crosses one, so each distinct
word is segmented once per worker.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.workers import worker_state

SPACE = "▁"
_UNKNOWN_PENALTY = 10.0


def load_vocabulary(path: str) -> dict:
    """Pieces with their scores from a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    return {
        "pieces": [[model.id_to_piece(i), model.get_score(i)] for i in range(size)
                   if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))],
        "bytes": all(model.piece_to_id(f"<0x{b:02X}>") != model.unk_id() for b in range(256)),
    }


class PieceCounter:
    """Number of pieces of the best segmentation of words and texts."""

    def __init__(self, vocabulary: dict, cached_words: int = 1_000_000):
        import ahocorasick

        self._bytes = vocabulary["bytes"]
        self._automaton = ahocorasick.Automaton()
        scores = [score for _, score in vocabulary["pieces"]]
        for piece, score in vocabulary["pieces"]:
            # Pieces with a space inside or at their end never match one word.
            if SPACE not in piece[1:]:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min([0.0, *scores]) - _UNKNOWN_PENALTY
        self._counts: dict[str, int] = {}
        self._limit = cached_words

    def word(self, word: str) -> int:
        """Pieces of one word, whose first character is the space marker."""
        scores, counts, unknown = [0.0], [0], [False]
        matches = self._automaton.iter(word)
        at, match = next(matches, (-1, None))
        for end, character in enumerate(word):
            best, single = None, False
            # Matches with one end come longest first, so only a better score
            # replaces an earlier start.
            while at == end:
                length, score = match
                score += scores[end + 1 - length]
                if best is None or score > best:
                    best, count, last = score, counts[end + 1 - length] + 1, False
                single = single or length == 1
                at, match = next(matches, (-1, None))
            if not single and (best is None or self._unknown + scores[end] > best):
                best, last = self._unknown + scores[end], True
                count = counts[end] + (len(character.encode()) if self._bytes
                                       else not unknown[end])
            scores.append(best)
            counts.append(count)
            unknown.append(last)
        return counts[-1]

    def text(self, text: str | None) -> int:
        """Pieces of a whole text; 0 for null and empty ones."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        total, known = 0, self._counts
        for word in text[text[0] == " ":].split(" "):
            count = known.get(word)
            if count is None:
                count = self.word(SPACE + word)
                if len(word) <= 64:
                    if len(known) >= self._limit:
                        known.clear()
                    known[word] = count
            total += count
        return total


def count_tokens(documents: DataFrame, vocabulary: dict) -> DataFrame:
    """``doc_id, n_tokens`` of every whole text of ``documents(doc_id, text)``.

    ``vocabulary`` has ``pieces``, a list of piece and score, and ``bytes``,
    whether unknown characters are spelled in byte pieces. Null and empty texts
    have no tokens; null and repeated ids keep their rows; further columns are
    ignored.
    """
    written = json.dumps(vocabulary)
    key = "pieces-" + hashlib.sha256(written.encode()).hexdigest()
    shared = documents.sparkSession.sparkContext.broadcast(written)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_state(key, lambda: PieceCounter(json.loads(shared.value)))
        for batch in batches:
            counts = [counter.text(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_tokens long")
