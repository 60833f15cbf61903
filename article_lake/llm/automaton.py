"""Many byte patterns as one deterministic automaton, and the leftmost longest matches of each.

The patterns are turned round and joined into one automaton. One pass over a text from its end to its
start then marks every byte at which a match of any rule begins; a small automaton per rule runs
forward from the marks that count and finds the longest match there. Each byte is read once, plus once
for each match that holds it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from re import _constants as op
from re import _parser

import numpy as np


@dataclass(frozen=True)
class Rule:
    """A pattern over UTF-8 bytes: literals, classes, groups, alternatives and repeats.

    A match counts if ``group`` (0: all of it) holds at least ``least`` bytes. One that doesn't is
    dropped, and the search goes on behind it. ``tail`` is what may follow a match and then belongs to it;
    it has to match the empty text too, so that it has no say in where matches begin.
    """

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    tail: str = ""


class _Graph:
    """States with steps on byte sets and free steps, from one or more patterns."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree, start: int, fold: bool = False) -> int:
        """Lay a parsed pattern from ``start`` on; returns the state behind it."""
        for kind, value in reversed(list(tree)) if self.backwards else tree:
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[start].append(first := self.state())
                    self.free[self.add(branch, first, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most is op.MAXREPEAT:
                    self.free[start].append(loop := self.state())
                    self.free[self.add(body, loop, fold)].append(loop)
                    start = self.state()
                    self.free[loop].append(start)
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[start].append(end)
                        start = self.add(body, start, fold)
                    self.free[start].append(end)
                    start = end
            else:
                self.steps[start] = (self.bytes(kind, value, fold), end := self.state())
                start = end
        return start

    def bytes(self, kind, value, fold: bool) -> frozenset[int]:
        if kind is op.IN:
            negated = value[0][0] is op.NEGATE
            found = frozenset().union(*(self.bytes(*item, fold) for item in value[negated:]))
            return frozenset(range(256)) - found if negated else found
        if kind is op.NOT_LITERAL:
            return frozenset(range(256)) - self.bytes(op.LITERAL, value, fold)
        if kind is op.LITERAL:
            found = {value}
        elif kind is op.RANGE:
            found = set(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"patterns cannot hold {kind}")
        return frozenset(ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())) if fold else frozenset(found)

    def closure(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return frozenset(s for s in states if self.steps[s] or not self.free[s])


class Automaton:
    """The smallest transition table for some rules.

    ``table[state + byte class]`` is the next state. ``marks`` maps states to the rules that accept
    there; these states come last, from ``accepting`` on. With ``search``, a match may begin at any byte.
    """

    def __init__(self, rules: list[Rule], backwards: bool = False, search: bool = False):
        graph = _Graph(backwards)
        first = graph.state()
        ends = {}
        for number, rule in enumerate(rules):
            graph.free[first].append(start := graph.state())
            ends[graph.add(_parser.parse(rule.pattern.encode()), start)] = number
        sets = {step[0] for step in graph.steps if step}
        kinds: dict[tuple[bool, ...], int] = {}
        of_byte = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
        sample = [of_byte.index(k) for k in range(len(kinds))]
        start = graph.closure({first})
        numbers, todo, table = {start: 0}, [start], []
        for states in todo:  # grows while new sets of states turn up
            row = []
            for byte in sample:
                after = {s[1] for s in map(graph.steps.__getitem__, states) if s and byte in s[0]}
                after = graph.closure(after | {first} if search else after)
                if after not in numbers:
                    numbers[after] = len(todo)
                    todo.append(after)
                row.append(numbers[after])
            table.append(row)
        accepts = [tuple(sorted({ends[s] for s in states if s in ends})) for states in todo]
        self._shrink(np.array(table), accepts, bytes(of_byte))

    def _shrink(self, table: np.ndarray, accepts: list[tuple[int, ...]], of_byte: bytes) -> None:
        """Join states that no text tells apart: split by what they accept, then by where they lead."""
        outputs = sorted(set(accepts), key=lambda a: (bool(a), a))
        block = np.array([outputs.index(a) for a in accepts])
        while True:
            _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer  # rows are sorted by the old block first, so accepting states stay last
        _, one = np.unique(block, return_index=True)
        width = table.shape[1]
        self.classes = of_byte
        self.table = (block[table[one]] * width).ravel().tolist()
        self.start = int(block[0]) * width
        self.marks = {i * width: accepts[s] for i, s in enumerate(one) if accepts[s]}
        self.accepting = min(self.marks, default=len(self.table))
        #: The state that nothing leads out of, if there is one.
        self.dead = next((i * width for i in range(len(one)) if i * width not in self.marks and set(self.table[i * width : (i + 1) * width]) == {i * width}), -1)


class Scanner:
    """Finds the matches of all rules in a text."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.starts = Automaton(rules, backwards=True, search=True)
        whole = [replace(rule, pattern=rule.pattern + rule.tail) for rule in rules]
        self.ends = [Automaton([rule]) for rule in whole]
        self.exact = [re.compile(rule.pattern.encode()) for rule in whole]

    def _marks(self, data: bytes) -> list[tuple[int, int]]:
        """The bytes at which a match begins, last one first, with the state that says of which rules."""
        table, accepting, state = self.starts.table, self.starts.accepting, self.starts.start
        found = []
        for back, kind in enumerate(data.translate(self.starts.classes)[::-1]):
            state = table[state + kind]
            if state >= accepting:
                found.append((back, state))
        return found

    def _end(self, number: int, data: bytes, start: int) -> int:
        automaton = self.ends[number]
        table, state, end = automaton.table, automaton.start, start
        for at in range(start, len(data)):
            state = table[state + automaton.classes[data[at]]]
            if state >= automaton.accepting:
                end = at + 1
            elif state == automaton.dead:
                break
        return end

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in code points, in this order; leftmost, longest and not
        overlapping within a rule. A null or empty text has none."""
        data = (text or "").encode()
        free = [0] * len(self.rules)
        found = []
        for back, state in reversed(self._marks(data)):
            start = len(data) - 1 - back
            for number in self.starts.marks[state]:
                if start >= free[number]:
                    free[number] = end = self._end(number, data, start)
                    rule = self.rules[number]
                    match = self.exact[number].fullmatch(data, start, end)
                    if match and len(match[rule.group]) >= rule.least:
                        found.append((start, number, end))
        if len(data) == len(text or ""):
            return found
        chars, at, out = 0, 0, []
        for start, number, end in found:  # starts rise, so each byte is counted once
            chars, at = chars + len(data[at:start].decode()), start
            out.append((chars, number, chars + len(data[start:end].decode())))
        return out
