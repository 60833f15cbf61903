"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

The ids of a word are found without merging it: take the longest piece at its start, then the longest at the
next place, and step back to a shorter piece where two neighbours could not both come out of the merges. Such a
pair is checked by replaying the merges on both sides of its boundary. Places from which no way led to the
end are marked, so none is tried twice.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Characters of all words whose ids a worker remembers; beyond it the older half leaves.
WORD_MEMORY = 5_000_000
#: Pairs of neighbours that it remembers.
PAIR_MEMORY = 500_000
#: What the library writes for the unknown piece.
UNKNOWN = " ⁇ "

_NEVER = float("inf")

codecs.register_error("each_byte", lambda error: ("\ufffd" * (error.end - error.start), error.end))
#: What goes together where no piece has another character after a Latin letter: such letters and what stands
#: before them.
_WORD = re.compile("[^A-Za-zÀ-ɏ]*[A-Za-zÀ-ɏ]+|[^A-Za-zÀ-ɏ]+")


class PieceModel:
    """Encodes and decodes as the library does for one model file.

    The model has to be of the merge type, with its unknown characters written as bytes. Texts are cut into
    words behind Latin letters, unless some piece goes on from one to another character.
    """

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        # Better scores merge first; pieces of equal score merge from left to right.
        order = {score: n for n, score in enumerate(sorted({self.library.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {name: order[self.library.get_score(i)] for name, i in self.ids.items() if len(name) > 1}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.by_word = all(len(_WORD.findall(name)) == 1 for name in self.ids)
        leading_space = self.library.normalize("a").startswith(SPACE)
        self.spaced = {i for name, i in self.ids.items() if name[0] == SPACE and leading_space}
        self.texts = [
            "" if self.library.is_control(i) else UNKNOWN if self.library.is_unknown(i) else name.replace(SPACE, " ")
            for i, name in enumerate(names)
        ]
        for b in range(128):
            self.texts[self.bytes[b]] = chr(b)
        self.byte_of = {i: b for b, i in enumerate(self.bytes) if b >= 128}  # these only make a character together
        self._make_pieces()
        self.known: dict[str, list[int]] = {}
        self.held = 0
        self.after = lru_cache(PAIR_MEMORY)(self._after)

    def _make_pieces(self) -> None:
        """What encoding needs to know of each piece: the next shorter one that begins it, and the pieces that
        stand at its two ends while its characters are merged, with the ranks of these merges."""
        self.left: dict[str, list[tuple[str, float]]] = {}
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.shorter: dict[str, str | None] = {}
        self.reach: dict[str, int] = {}  # length of the longest piece with these two first characters
        self.matches = ahocorasick.Automaton()
        for name in sorted(self.ids, key=len):
            parts = self.merge(list(name), whole=False)
            if len(parts) > 2:
                continue  # the merges never make this piece
            first, last = parts[0], parts[-1]
            own = [] if len(name) == 1 else [(name, self.rank[name])]
            self.left[name] = [(name, 0)] if not own else self.left[first] + own
            self.right[name] = [(name, 0)] if not own else self.right[last] + own
            self.shorter[name] = next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in self.left), None)
            self.reach[name[:2]] = len(name)
            self.matches.add_word(name, name)
        self.matches.make_automaton()

    def merge(self, parts: list[str], whole: bool = True) -> list[str]:
        """Merge neighbours, best rank first; without ``whole``, never into all of them together."""
        text = "".join(parts)
        while len(parts) > (1 if whole else 2):
            best, at = min((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == _NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if not whole and len(parts) == 2 and self.rank.get(text, _NEVER) == _NEVER:
            return [text]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces leaves these two pieces."""
        ends, starts = self.right.get(left), self.left.get(right)
        if ends is None or starts is None:
            return True  # a character outside the vocabulary merges with nothing
        rank = self.rank
        i = j = 0
        while True:
            across = rank.get(ends[i][0] + starts[j][0], _NEVER)
            before = ends[i + 1][1] if i + 1 < len(ends) else _NEVER
            after = starts[j + 1][1] if j + 1 < len(starts) else _NEVER
            if across < before and across <= after and across != _NEVER:
                return False
            if before == after == _NEVER:
                return True
            if before <= after:
                i += 1
            else:
                j += 1

    def _longest(self, word: str, at: int) -> str:
        """The longest piece at a place that the greedy matches skip, else the character there."""
        for end in range(at + self.reach.get(word[at : at + 2], 1), at, -1):
            if word[at:end] in self.left:
                return word[at:end]
        return word[at]

    def _after(self, left: str, piece: str | None) -> str | None:
        """``piece``, or else the longest piece that begins it, such that it fits behind ``left``."""
        while piece is not None and not self.fits(left, piece):
            piece = self.shorter.get(piece)
        return piece

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``, and its characters outside the vocabulary."""
        size = len(word)
        found = {end + 1 - len(piece): piece for end, piece in self.matches.iter_long(word)}
        dead = bytearray(size + 1)
        out = [""]
        at, piece = 0, found.get(0, word[0])
        while at < size:
            while piece is not None and dead[at + len(piece)]:
                piece = self.after(out[-1], self.shorter.get(piece))
            if piece is None:  # nothing at this place leads on from the piece before
                dead[at] = 1
                last = out.pop()
                at -= len(last)
                piece = self.after(out[-1], self.shorter.get(last))
                continue
            out.append(piece)
            at += len(piece)
            if at < size:
                piece = self.after(piece, found.get(at) or self._longest(word, at))
        return out[1:]

    def _learn(self, word: str) -> None:
        parts = self.split(word)
        try:
            ids = list(map(self.ids.__getitem__, parts))
        except KeyError:
            ids = [i for part in parts for i in ([self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()])]
        self.known[word] = ids
        self.held += len(word)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; a null or empty text has none."""
        clean = self.library.normalize(text or "")
        words = _WORD.findall(clean) if self.by_word else [clean] if clean else []
        if self.held > WORD_MEMORY:
            for word in list(islice(self.known, len(self.known) // 2 + 1)):
                del self.known[word]
            self.held = sum(map(len, self.known))
        for word in set(words).difference(self.known):
            self._learn(word)
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``. Each byte that is not part of a UTF-8 character becomes a replacement character."""
        if self.byte_of.keys().isdisjoint(ids):
            text = "".join(map(self.texts.__getitem__, ids))
        else:
            parts: list[str] = []
            held = bytearray()
            for i in ids:
                if i in self.byte_of:
                    held.append(self.byte_of[i])
                    continue
                parts += [held.decode("utf-8", "each_byte"), self.texts[i]]
                held.clear()
            text = "".join(parts) + held.decode("utf-8", "each_byte")
        first = next((i for i in ids if self.texts[i]), None)
        return text[1:] if first in self.spaced else text  # encoding put this space there


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The process's model for ``path``; its memory of words outlives a task."""
    return PieceModel(path)


def encode_pieces(text: Column, path: str) -> Column:
    """The ids of each whole text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(path)
        found = [np.array(model.encode(t.as_py()), np.int32) for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.array([], np.int32)])))

    return encode(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text that each array of ids stands for; null stays null."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        model = piece_model(path)
        return pa.array([model.decode(a.as_py()) if a.is_valid else None for a in arrays], pa.string())

    return decode(ids)
