"""Encode texts with a merge-type SentencePiece model, and decode them, without its encoder.

Merge-type encoding joins the best-scored pair of neighbours again and again, the leftmost first. Its result
is found here without those merges: pieces are taken from left to right, the longest first, and a piece is
accepted if merging its characters together with those of the piece before would leave the border between
them. Where no piece fits, the last one is taken back and its end is marked in a bit field as failed, so no
position is tried twice.

A sequence of pieces is the encoder's own result exactly if this holds at every border: merges on the two
sides of a border meet in the same order, whatever is merged elsewhere.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from variantgraph.llm.text import map_rows

SPACE = "▁"
MODEL = "piece_bpe_32k.model"

# What happens at one end of a piece while its characters are merged: for each merge the key that
# decides its turn, and the piece that lies at that end afterwards (None if unchanged).
Turns = list[tuple[tuple[float, int], str | None]]


class Encoder:
    """Encodes like the model's own encoder; for merge-type models without user-defined or unused pieces.

    ``words`` keeps the ids of short words, since most recur; it starts anew beyond ``most`` words.
    """

    most = 800_000

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.byte_ids = {int(self.model.id_to_piece(i)[3:5], 16): i for i in ids if self.model.is_byte(i)}
        if any(map(self.model.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        self.unknown = self.model.unk_id()
        self.ids = {
            self.model.id_to_piece(i): i
            for i in ids
            if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))
        }
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        # If no piece has a space after another character, nothing is ever merged across such a place.
        self.by_word = not any(b == SPACE != a for piece in self.ids for a, b in zip(piece, piece[1:]))
        self.turns: dict[str, tuple[Turns, Turns]] = {}
        self.borders: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self._merged(piece):
                self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.words: dict[str, tuple[int, ...]] = {}

    def _merged(self, piece: str) -> bool:
        """Merge a piece's own characters and note the turns at both ends; False if they don't give the piece."""
        parts, places = list(piece), list(range(len(piece)))
        left: Turns = []
        right: Turns = []
        while len(parts) > 1:
            pairs = [
                (-self.scores[a + b], place, i)
                for i, (a, b, place) in enumerate(zip(parts, parts[1:], places))
                if a + b in self.scores
            ]
            if not pairs:
                return False
            cost, place, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del places[i + 1]
            left.append(((cost, place), parts[0] if i == 0 else None))
            right.append(((cost, place), parts[-1] if i == len(parts) - 1 else None))
        self.turns[piece] = left, right
        return True

    def fits(self, first: str, second: str) -> bool:
        """Whether the border between two pieces outlasts the merging of their characters."""
        if (first, second) not in self.borders:
            if len(self.borders) > self.most:
                self.borders.clear()
            self.borders[first, second] = self._outlasts(first, second)
        return self.borders[first, second]

    def _outlasts(self, first: str, second: str) -> bool:
        before = self.turns[first][1] if len(first) > 1 else []
        after = self.turns[second][0] if len(second) > 1 else []
        a, b = first[-1], second[0]
        i = j = 0
        a_place = len(first) - 1
        while True:
            # Places count from the start of ``first``; equal scores go to the leftmost pair.
            turn = min(
                before[i][0] if i < len(before) else (float("inf"), 0),
                (after[j][0][0], after[j][0][1] + len(first)) if j < len(after) else (float("inf"), 0),
            )
            score = self.scores.get(a + b)
            if score is not None and (-score, a_place) < turn:
                return False
            if turn[0] == float("inf"):
                return True
            if i < len(before) and before[i][0] == turn:
                if before[i][1] is not None:
                    a = before[i][1]
                    a_place = len(first) - len(a)
                i += 1
            else:
                b = after[j][1] or b
                j += 1

    def _next_shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, apart from itself."""
        if piece not in self.shorter:
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.matches), None)
        return self.shorter[piece]

    def _pieces(self, text: str) -> list[str]:
        """The pieces of a stretch of text; a character that no piece holds stands for itself."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (back, piece) in self.matches.iter(text):
            longest[end - back] = piece  # the last match from a place is the longest
        found: list[str] = []
        failed = bytearray(len(text) // 8 + 1)
        borders, at, last, piece = self.borders, 0, None, longest[0]
        while at < len(text):
            if piece is None and longest[at] is None:  # no piece begins here, so nothing merges with it
                found.append(text[at])
                at += 1
                last, piece = None, longest[at]
                continue
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    if last is None:
                        break
                    fits = borders.get((last, piece))
                    if fits or (fits is None and self.fits(last, piece)):
                        break
                piece = self._next_shorter(piece)
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found and found[-1] in self.ids else None
            else:
                found.append(piece)
                at, last, piece = end, piece, longest[end]
        return found

    def _word_ids(self, text: str) -> tuple[int, ...]:
        pieces = self._pieces(text)
        try:
            return tuple(map(self.ids.__getitem__, pieces))
        except KeyError:  # it has characters that no piece holds
            ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids += map(self.byte_ids.__getitem__, piece.encode())
            elif not ids or ids[-1] != self.unknown:  # neighbouring unknown characters are one
                ids.append(self.unknown)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin and end."""
        text = self.model.normalize(text)
        if not text:
            return []
        if not self.by_word:
            return list(self._word_ids(text))
        # Cut before the first of each run of spaces.
        first, *others = text.split(SPACE)
        words, spaces = [first] if first else [], 1
        for word in others:
            if word:
                words.append(SPACE * spaces + word)
                spaces = 1
            else:
                spaces += 1
        if spaces > 1:
            words.append(SPACE * (spaces - 1))
        known = self.words
        if len(known) > self.most:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word_ids(word)
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, by the model's own decoder."""
        return self.model.decode(ids) if ids else ""


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, kept by each worker from task to task."""
    return Encoder(model)


def model_path(folder: str | None = None) -> str:
    """The model's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)`` for every row: the ids of its whole text, and the text that they stand for.

    ``model`` is the path of the model's file, read on the Spark driver and sent along. A null text is
    an empty one: no ids. Repeated rows each get a result; an empty table gives no rows.
    """
    return _each(docs, model, "ids array<int>, decoded string", lambda ids, text: (ids, text), id_col, text_col)


def encoding_digests(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, ids_sha256, decoded_sha256)``: what ``encode_documents`` gives, in short.

    The hashes are over the decimal ids joined by commas and over the decoded text in UTF-8.
    """

    def digests(ids: list[int], text: str) -> tuple:
        joined = ",".join(map(str, ids)).encode()
        return len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _each(docs, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests, id_col, text_col)


def _each(docs: DataFrame, model: str, columns: str, result, id_col: str, text_col: str) -> DataFrame:
    with open(model, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(documents: Iterator[tuple]) -> Iterable[tuple]:
        pieces = encoder(sent.value)
        for doc, text in documents:
            ids = pieces.encode((text or b"").decode())
            yield doc, *result(ids, pieces.decode(ids))

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return map_rows(docs.select(id_col, text_col), f"`{id_col}` {kind}, {columns}", rows)
