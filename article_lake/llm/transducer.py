"""Byte-pair encoding as a stream: ids leave as soon as no later text can change them.

Merges are applied in list order, so a change further right reaches back only through merges of rising
rank. ``lookahead`` follows these chains through the merge list and gives the most symbols that text to
come can still affect. Everything before them is final, and the encoder forgets it. Decoding keeps at
most the bytes of one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import regex

#: Distinct words whose ids an encoder remembers; beyond it the memory starts afresh.
WORD_MEMORY = 300_000
#: Longer runs without a space are encoded piece by piece.
LONG_WORD = 2_000

#: Rank of symbols that never merge, behind every real one.
NO_MERGE = (1 << 62, -1)

_JOINABLE = regex.compile(r"[\p{NFC_QC=Yes}&&\p{ccc=0}]", regex.V1)  # never composed with what stands before
_SPACE = r"\p{White_Space}"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: the byte's own
    character if visible in Latin-1, else the next free one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols before the end of the text seen so far that later text can still change.

    A merge reaches back over its left part, and over as much again as an earlier merge can move the
    boundary at the start of its right part: one whose left part begins that right part.
    """
    begins: dict[str, tuple[str, ...]] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        inner = max((reach.get(part, 0) for part in begins.get(right, (right,))), default=0)
        reach[left] = max(reach.get(left, 0), len(left.removesuffix("</w>")) + inner)
        begins[left + right] = tuple(dict.fromkeys((left + right, *begins.get(left, (left,)), *begins.get(left + right, ()))))
    return max(reach.values(), default=0) + 1


class Transducer:
    """Encodes and decodes with a byte-pair vocabulary whose words end in a suffix.

    The file's normaliser has to be composition (NFC), white space to a space and lower case, and its
    splitter has to drop white space.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.lookahead = lookahead(merges)
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        letters = byte_letters()
        self.inner = [vocab[c] for c in letters]
        self.sizes = {i: len(t.removesuffix(self.suffix)) for t, i in vocab.items()}
        self.last = [vocab[c + self.suffix] for c in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", _SPACE)
        self.words = regex.compile(splitter)
        self.names = {i: t.encode() for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word's symbols: always the earliest in the list, at its leftmost place."""
        find, symbols = self.merges.get, list(symbols)
        steps = [find(pair, NO_MERGE) for pair in zip(symbols, symbols[1:])]
        while steps:
            best = min(steps)
            if best is NO_MERGE:
                break
            at = steps.index(best)
            symbols[at : at + 2] = [best[1]]
            del steps[at]
            if at:
                steps[at - 1] = find((symbols[at - 1], best[1]), NO_MERGE)
            if at < len(steps):
                steps[at] = find((best[1], symbols[at + 1]), NO_MERGE)
        return symbols

    def encoder(self) -> Encoder:
        return Encoder(self)

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text; a null text has none."""
        stream = Encoder(self)
        return stream.feed(text or "") + stream.finish()

    def decode(self, ids: list[int]) -> bytes:
        """The text of ``ids`` in UTF-8: without a decoder in the file, token names joined by spaces."""
        return b" ".join(map(self.names.__getitem__, ids))

    def decode_stream(self, ids: Iterator[int]) -> Iterator[str]:
        """``decode`` id by id; a character appears once its last byte has come."""
        stream = Decoder(self)
        for i in ids:
            yield stream.feed([i])
        yield stream.finish()


class Decoder:
    """Ids on their way back to text: ``feed`` any number of them, then ``finish``. Each returns the
    characters that are complete, so all that is kept is the start of one character."""

    def __init__(self, model: Transducer):
        self.names = model.names
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.between = b""

    def feed(self, ids: list[int]) -> str:
        if not ids:
            return ""
        data = self.between + b" ".join(map(self.names.__getitem__, ids))
        self.between = b" "
        return self.state.decode(data)

    def finish(self) -> str:
        return self.state.decode(b"", final=True)


class Encoder:
    """One text on its way: ``feed`` pieces of any size, then ``finish``; each returns final ids."""

    def __init__(self, model: Transducer):
        self.model = model
        self.rest = ""  # the run without a space that the text ends in so far
        self.text = ""  # of a long run: normalised text whose words aren't sure yet
        self.open: list[int] = []  # of a long word: bytes whose ids aren't final yet
        self.kind = ""  # what goes on in that word: a pattern, or nothing

    def feed(self, piece: str) -> list[int]:
        runs = (self.rest + piece).replace("\n", " ").split(" ")
        self.rest = runs.pop()
        out: list[int] = []
        if runs and self._running():
            out += self._long(runs.pop(0), True)
        known = self.model.known
        for run in runs:
            ids = known.get(run)
            out += self._run(run) if ids is None else ids
        if len(self.rest) > LONG_WORD:
            ids, self.rest = self._part(self.rest)
            out += ids
        return out

    def finish(self) -> list[int]:
        run, self.rest = self.rest, ""
        return self._long(run, True) if self._running() else list(self._run(run))

    def _running(self) -> bool:
        return bool(self.text or self.open or self.kind)

    def _run(self, run: str) -> tuple[int, ...] | list[int]:
        """The ids of a whole run without spaces."""
        if len(run) > LONG_WORD:
            out: list[int] = []
            rest = ""
            for at in range(0, len(run), LONG_WORD):
                ids, rest = self._part(rest + run[at : at + LONG_WORD])
                out += ids
            return out + self._long(rest, True)
        known = self.model.known
        if run not in known:
            if len(known) >= WORD_MEMORY:
                known.clear()
            known[run] = tuple(self._long(run, True))
        return known[run]

    def _part(self, run: str) -> tuple[list[int], str]:
        """Final ids of an open run, and its end that a special token or a composed character may claim."""
        cut = len(run) - max(map(len, self.model.special), default=1)
        while cut > 0 and not _JOINABLE.match(run[cut]):
            cut -= 1
        for found in self.model.cut_special.finditer(run):
            if found.start() < cut < found.end():
                cut = found.start()
        return (self._long(run[:cut], False), run[cut:]) if cut > 0 else ([], run)

    def _long(self, part: str, ends: bool) -> list[int]:
        """The final ids of a part of a run; ``ends``: a space or the end of the text follows."""
        out: list[int] = []
        at = 0
        for found in self.model.cut_special.finditer(part):
            out += self._words(part[at : found.start()], True)
            out.append(self.model.special[found[0]])
            at = found.end()
        return out + self._words(part[at:], ends)

    def _words(self, part: str, ends: bool) -> list[int]:
        text = self.text + unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        self.text = ""
        out: list[int] = []
        at = 0
        if self.kind:
            found = regex.match(self.kind, text)
            self.open += found[0].encode()
            at = found.end()
            if at == len(text) and not ends:
                return self._stable()
            out += self._close()
        for found in self.model.words.finditer(text, at):
            if not ends and found.end() > len(text) - 3:  # a contraction may need three characters
                if len(text) - found.start() <= 3:
                    self.text = text[found.start() :]
                    return out
                if found.end() == len(text):
                    letter = regex.match(r"\p{L}", found[0])
                    self.kind = r"\p{L}*" if letter else rf"[^{_SPACE}\p{{L}}\p{{N}}]*"
                    self.open += found[0].encode()
                    return out + self._stable()
            self.open += found[0].encode()
            out += self._close()
        return out

    def _stable(self) -> list[int]:
        """Ids of the open word that end before the lookahead; their bytes are forgotten."""
        sure = len(self.open) - self.model.lookahead
        if sure <= 0:
            return []
        out: list[int] = []
        end = 0
        for i in self.model.merge([self.model.inner[b] for b in self.open]):
            end += self.model.sizes[i]
            if end > sure:
                end -= self.model.sizes[i]
                break
            out.append(i)
        self.open = self.open[end:]
        return out

    def _close(self) -> list[int]:
        self.kind = ""
        if not self.open:
            return []
        symbols = [self.model.inner[b] for b in self.open[:-1]] + [self.model.last[self.open[-1]]]
        self.open = []
        return self.model.merge(symbols)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The process's transducer for ``path``; its memory of words outlives a task."""
    return Transducer(path)
