"""Encoding many texts with a ``tokenizers`` file, each distinct word once and many words per library call."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np

#: Distinct words whose ids a worker keeps. Beyond half of it, the words not met since the last such turn go.
WORD_MEMORY = 800_000
#: Runs of marks behind words whose ids a worker keeps.
ENDING_MEMORY = 10_000
#: Words that go to the library as one text.
JOINED_WORDS = 500
#: Characters of text looked up together, which bounds the words held at once.
GROUP_CHARS = 2_000_000
#: Letters that are one letter in lower case too, so that marks behind them stay apart.
LATIN = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)


def default_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes whole texts exactly as the library does, but looks repeated words up.

    Words can be encoded apart where the tokenizer never joins text across them: always at a space or
    newline if white space is dropped, and before a single space or newline between visible characters
    if words carry their leading space. Texts with other white space, and tokenizers of other kinds, go
    to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        splitter = settings.get("pre_tokenizer") or {}
        steps = splitter.get("pretokenizers", [splitter])
        first = steps[0]
        self.drops_space = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
        self.leads_space = first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
        self.known: dict[str, bytes | None] = {}
        self.earlier: dict[str, bytes | None] = {}
        self.endings: dict[str, bytes] = {}
        names = self.library.get_vocab(with_added_tokens=False)
        suffix = getattr(self.library.model, "end_of_word_suffix", None)
        #: For each id, whether it ends a word, or begins one with a space or newline (the bytes' letters).
        self.edge = np.zeros(self.library.get_vocab_size() + 1, bool)
        self.edge[[i for name, i in names.items() if (name.endswith(suffix) if suffix else name[0] in "\u0120\u010a")]] = True
        self.suffix = suffix
        self.added = [token["content"] for token in settings.get("added_tokens") or []]
        apart = all(not set(string.punctuation).isdisjoint(token) for token in self.added)
        #: Marks that can be cut off the end of a word: neither an apostrophe nor part of an added token.
        self.marks = "".join(set(string.punctuation).difference("'", *self.added)) if apart else ""
        self.lowers = '"Lowercase"' in json.dumps(settings.get("normalizer"))
        self.newline = self._ids(["\n"])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _joined_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words that hold one edge each, encoded as running text and cut at the edges."""
        groups = [words[i : i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        between = " " if self.drops_space else ""
        out = []
        for group, found in zip(groups, self.library.encode_batch_fast([between.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(self.edge[ids])
            if len(edges) != len(group):  # a letter that lower case turns into several, for one
                out += self._ids(group)
                continue
            cuts = (4 * np.r_[0, edges + 1] if self.drops_space else 4 * np.r_[edges, len(ids)]).tolist()
            data = ids.tobytes()
            out += [data[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def _lowered(self, text: str) -> str:
        """``text`` with A-Z in lower case where that changes no ids, so that fewer words are distinct."""
        lower = text.lower() if text.isascii() else text.encode().lower().decode()
        return text if any(token.lower() in lower for token in self.added) else lower

    def _learn_marked(self, words: list[str]) -> None:
        """Words of letters, with or without marks behind them, take the ids of the letters, then those of the marks."""
        plain, marked, others = set(), [], set()
        for word in words:
            stem = word.rstrip(self.marks) if self.marks else word
            if not stem.isalpha() or not self.suffix:
                others.add(word)
            elif len(stem) == len(word):
                plain.add(word)
            elif stem[-1] in LATIN:
                marked.append((word, stem, word[len(stem) :]))
            else:
                others.add(word)
        for _, stem, marks in marked:
            if stem not in self.known:
                if stem in self.earlier:
                    self.known[stem] = self.earlier[stem]
                else:
                    plain.add(stem)
            if marks not in self.known:
                others.add(marks)
        for some, ids in ((list(plain), self._joined_ids), (list(others), self._ids)):
            self.known.update(zip(some, ids(some)))
        for word, stem, marks in marked:
            self.known[word] = self.known[stem] + self.known[marks]

    def _learn(self, words: list[str]) -> None:
        if self.drops_space:
            self._learn_marked(words)
            return
        plain, marked = set(), []
        for word in words:
            stem = word.rstrip(self.marks) if self.marks else word
            if len(stem) < len(word) and stem[-1:] in LATIN and stem.isalpha():
                # Marks behind letters are split off, so the letters are encoded once whatever follows them.
                marked.append((word, stem, word[len(stem) :]))
                if stem not in self.known:
                    if stem in self.earlier:
                        self.known[stem] = self.earlier[stem]
                    else:
                        plain.add(stem)
                continue
            body = word[1:] if word[:1] == "\n" else word
            if not body or body[0].isspace() or body[-1].isspace():
                self.known[word] = None  # runs of white space are not cut
            else:
                plain.add(word)
        some = list(plain)
        self.known.update(zip(some, self._joined_ids([w if w[0] == "\n" else " " + w for w in some])))
        if len(self.endings) > ENDING_MEMORY:
            self.endings = {}
        some = list({marks for _, _, marks in marked} - self.endings.keys())
        self.endings.update(zip(some, self._ids(some)))
        for word, stem, marks in marked:
            self.known[word] = self.known[stem] + self.endings[marks]

    def _group(self, texts: list[str]) -> list[bytes]:
        if self.drops_space:
            words = [(self._lowered(text) if self.lowers else text).replace("\n", " ").split(" ") for text in texts]
        else:  # a newline in front stands for the start of the text; its id is cut off again
            words = [("\n" + text.replace("\n", " \n")).split(" ") for text in texts]
        if len(self.known) > WORD_MEMORY // 2:
            self.known, self.earlier = {}, self.known
        new = set().union(*words) - self.known.keys()
        met = new & self.earlier.keys()
        self.known.update((word, self.earlier[word]) for word in met)
        self._learn(list(new - met))
        skip = 0 if self.drops_space else len(self.newline)
        out = []
        for text, parts in zip(texts, words):
            try:
                out.append(b"".join(map(self.known.__getitem__, parts))[skip:])
            except TypeError:
                out.extend(self._ids([text]))
        return out

    def encode(self, texts: list[str | None]):
        """Yield each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[str]) -> list[bytes]:
        if not group:
            return []
        return self._group(group) if self.drops_space or self.leads_space else self._ids(group)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for ``path``; its memory of words outlives a task."""
    return WordTokenizer(path)
