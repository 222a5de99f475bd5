"""Several regular expressions as one minimal deterministic automaton over bytes.

The automaton reads a text from its end to its start and tells, at every byte,
which expressions have a match that begins there. One pass therefore finds all
match starts of all expressions, without backtracking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ESCAPES = {"d": set(range(48, 58)), "w": {*range(48, 58), *range(65, 91), *range(97, 123), 95},
            "s": {32, *range(9, 14)}, "n": {10}, "t": {9}, "r": {13}}


@dataclass
class _Reader:
    """Reads an expression into nested tuples: ("set", bytes), ("cat" | "alt", parts), ("repeat", part, low, high).

    Supports literals, ``.``, classes, groups (also ``(?:`` and ``(?i:``),
    ``|``, and the repeats ``? * + {m} {m,} {m,n}``.
    """

    text: str
    at: int = 0
    fold: bool = False

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("alt", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.repeated(self.atom()))
        return ("cat", parts)

    def repeated(self, part: tuple) -> tuple:
        sign = self.peek()
        if sign and sign in "?*+":
            self.take()
            return ("repeat", part, int(sign == "+"), 1 if sign == "?" else None)
        if sign == "{":
            low, comma, high = self.text[self.at + 1:self.text.index("}", self.at)].partition(",")
            self.at = self.text.index("}", self.at) + 1
            return ("repeat", part, int(low), int(high) if high else None if comma else int(low))
        return part

    def escaped(self) -> set[int]:
        sign = self.take()
        if sign == "x":
            self.at += 2
            return {int(self.text[self.at - 2:self.at], 16)}
        return _ESCAPES.get(sign) or {ord(sign)}

    def atom(self) -> tuple:
        sign = self.take()
        if sign == "(":
            outer = self.fold
            if self.text.startswith("?", self.at):
                flags, _, _ = self.text[self.at + 1:].partition(":")
                self.fold = outer or "i" in flags
                self.at += len(flags) + 2
            inner = self.either()
            self.take()
            self.fold = outer
            return inner
        if sign == "[":
            return ("set", self.cased(self.members()))
        if sign == ".":
            return ("set", set(range(256)) - {10})
        return ("set", self.cased(self.escaped() if sign == "\\" else {ord(sign)}))

    def members(self) -> set[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self.peek() != "]":
            sign = self.take()
            first = self.escaped() if sign == "\\" else {ord(sign)}
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                first = set(range(min(first), ord(self.take()) + 1))
            found |= first
        self.take()
        return set(range(256)) - found if negated else found

    def cased(self, found: set[int]) -> set[int]:
        letters = {x ^ 32 for x in found if chr(x).isascii() and chr(x).isalpha()} if self.fold else set()
        return found | letters


class _Graph:
    """A nondeterministic automaton that reads matches backwards."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.reads: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.reads.append([])
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add ``node`` after ``start``; returns the state behind it."""
        if node[0] == "set":
            end = self.state()
            self.reads[start].append((frozenset(node[1]), end))
            return end
        if node[0] == "cat":
            for part in reversed(node[1]):
                start = self.add(part, start)
            return start
        end = self.state()
        if node[0] == "alt":
            for part in node[1]:
                self.free[self.add(part, start)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            start = self.add(part, start)
        if high is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            start = loop
        else:
            for _ in range(high - low):
                self.free[start].append(end)
                start = self.add(part, start)
        self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``moves[state + byte]`` is the next state; states are multiples of 256, those from ``accepting`` on accept.

    ``rules[state]`` lists the expressions, by position, with a match that begins at the byte just read.
    """

    moves: list[int]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """``(position, expression)`` of every match start, last position first."""
        moves, state, accepting, found = self.moves, self.start, self.accepting, []
        for back, byte in enumerate(reversed(data), 1):
            state = moves[state + byte]
            if state >= accepting:
                found += [(len(data) - back, rule) for rule in self.rules[state]]
        return found


def compile_automaton(patterns: list[str]) -> Automaton:
    """Subset construction over all ``patterns`` together, then minimisation."""
    graph = _Graph()
    root = graph.state()
    ends = {graph.add(_Reader(p).either(), root): rule for rule, p in enumerate(patterns)}
    sets = {s for reads in graph.reads for s, _ in reads}
    kinds: dict[tuple, int] = {}  # bytes that no expression tells apart share a column
    column = [kinds.setdefault(tuple(byte in s for s in sets), len(kinds)) for byte in range(256)]
    example = [column.index(k) for k in range(len(kinds))]

    first = graph.closure({root})
    number, table, todo = {first: 0}, [], [first]
    for states in todo:  # grows while it runs
        row = []
        for byte in example:
            # The root stays active: a match may end anywhere.
            after = graph.closure({root} | {end for s in states for allowed, end in graph.reads[s] if byte in allowed})
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in todo]

    # Minimise: start from classes of equal acceptance and split them until their moves agree.
    moves = np.array(table)
    labels = {a: k for k, a in enumerate(sorted(set(accepts)))}
    group = np.array([labels[a] for a in accepts])
    while True:
        split = np.unique(np.c_[group, group[moves]], axis=0, return_inverse=True)[1].reshape(-1)
        if split.max() == group.max():
            break
        group = split
    member = {g: k for k, g in enumerate(group.tolist())}
    order = {g: 256 * k for k, g in enumerate(sorted(member, key=lambda g: bool(accepts[member[g]])))}
    flat = [order[group[moves[member[g]][column[byte]]]] for g in order for byte in range(256)]
    rules = {order[g]: accepts[member[g]] for g in order if accepts[member[g]]}
    return Automaton(flat, order[group[0]], min(rules, default=256 * len(order)), rules)
