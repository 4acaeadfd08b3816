"""Byte automata: regular expressions compiled into one minimal transition table.

A pattern is a regular expression over ASCII with literals, ``.``, classes
(``[a-z]``, ``[^x]``), groups, alternatives, the counts ``? * + {m} {m,} {m,n}``,
``\\xHH`` and ``(?i:...)`` for letters in either case.
"""

from __future__ import annotations

import re

import numpy as np

EVERY_BYTE = (1 << 256) - 1
_COUNT = re.compile(r"\{(\d+)(,?)(\d*)\}")


def _bits(values) -> int:
    return sum(1 << v for v in set(values))


class _Reader:
    """Reads a pattern into nested tuples: ("set", bits), ("all", parts), ("any", parts), ("times", part, low, high)."""

    def __init__(self, pattern: str):
        self.text, self.at, self.any_case = pattern, 0, False

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def alternatives(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("any", parts)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                part = ("times", part, *self.count())
            parts.append(part)
        return ("all", parts)

    def count(self) -> tuple[int, int | None]:
        if self.peek() == "{":
            m = _COUNT.match(self.text, self.at)
            if not m:
                raise ValueError(f"bad count in {self.text!r}")
            self.at = m.end()
            low = int(m[1])
            return low, (int(m[3]) if m[3] else None) if m[2] else low
        return {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.take()]

    def atom(self) -> tuple:
        c = self.take()
        if c == "(":
            outer = self.any_case
            if self.text.startswith("?i:", self.at):
                self.at, self.any_case = self.at + 3, True
            part = self.alternatives()
            if self.peek() != ")":
                raise ValueError(f"missing ) in {self.text!r}")
            self.take()
            self.any_case = outer
            return part
        if c == "[":
            return ("set", self.members())
        return ("set", EVERY_BYTE if c == "." else self.letter(self.byte(c)))

    def byte(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def letter(self, b: int) -> int:
        return _bits(ord(x) for x in (chr(b).lower(), chr(b).upper())) if self.any_case and b < 128 else 1 << b

    def members(self) -> int:
        other = self.peek() == "^"
        if other:
            self.take()
        bits = 0
        while self.peek() != "]":
            low = high = self.byte(self.take())
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.byte(self.take())
            for b in range(low, high + 1):
                bits |= self.letter(b)
        self.take()
        return EVERY_BYTE & ~bits if other else bits


class Automaton:
    """The minimal deterministic automaton of some patterns.

    ``anywhere`` lets a match begin at any byte, ``backwards`` reads matches
    from their end. ``table[state * classes + byte_class[byte]]`` is the next
    state; state 0 is the start. ``accepts[state]`` has bit i set where a match
    of pattern i ends; these states are numbered last, from ``first_accepting``.
    """

    def __init__(self, patterns: list[str], anywhere: bool = True, backwards: bool = False):
        self._free: list[list[int]] = []
        self._moves: list[tuple[int, int] | None] = []
        start, ends = self._state(), {}
        for i, pattern in enumerate(patterns):
            reader = _Reader(pattern)
            tree = reader.alternatives()
            if reader.at < len(pattern):
                raise ValueError(f"unexpected ) in {pattern!r}")
            ends[self._add(tree, start, backwards)] = i
        sets = sorted({m[0] for m in self._moves if m})
        kinds: dict[tuple, int] = {}
        self.byte_class = np.array(
            [kinds.setdefault(tuple(s >> b & 1 for s in sets), len(kinds)) for b in range(256)], np.uint8
        )
        self.classes = len(kinds)
        table, accepts = self._subsets(start, ends, anywhere)
        self._minimise(table, accepts)

    def _state(self) -> int:
        self._free.append([])
        self._moves.append(None)
        return len(self._free) - 1

    def _add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Adds the states of ``tree`` after ``start``; the state that ends it."""
        kind = tree[0]
        if kind == "set":
            middle, end = self._state(), self._state()
            self._free[start].append(middle)
            self._moves[middle] = (tree[1], end)
            return end
        if kind == "all":
            for part in reversed(tree[1]) if backwards else tree[1]:
                start = self._add(part, start, backwards)
            return start
        if kind == "any":
            end = self._state()
            for part in tree[1]:
                first = self._state()
                self._free[start].append(first)
                self._free[self._add(part, first, backwards)].append(end)
            return end
        _, part, low, high = tree
        for _ in range(low):
            start = self._add(part, start, backwards)
        end = self._state()
        if high is None:
            loop = self._state()
            self._free[start].append(loop)
            self._free[self._add(part, loop, backwards)].append(loop)
            self._free[loop].append(end)
        else:
            self._free[start].append(end)
            for _ in range(high - low):
                start = self._add(part, start, backwards)
                self._free[start].append(end)
        return end

    def _closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self._free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)

    def _subsets(self, start: int, ends: dict[int, int], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
        one_of = [int(np.flatnonzero(self.byte_class == c)[0]) for c in range(self.classes)]
        first = self._closure([start])
        number, order, rows = {first: 0}, [first], []
        for states in order:
            row = []
            moves = [self._moves[s] for s in states if self._moves[s]]
            for b in one_of:
                to = {end for bits, end in moves if bits >> b & 1}
                after = self._closure(to | {start} if anywhere else to)
                if after not in number:
                    number[after] = len(order)
                    order.append(after)
                row.append(number[after])
            rows.append(row)
        accepts = [sum(1 << ends[s] for s in states if s in ends) for states in order]
        return np.array(rows, np.int64), np.array(accepts, np.int64)

    def _minimise(self, table: np.ndarray, accepts: np.ndarray) -> None:
        """Merges states that no continuation tells apart: blocks of equal states are split until none changes."""
        block, n = np.unique(accepts, return_inverse=True)[1], 0
        while block.max() + 1 > n:
            n = block.max() + 1
            block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        one = np.unique(block, return_index=True)[1]
        order = np.lexsort((one, accepts[one] > 0, one != one[block[0]]))
        if accepts[0]:
            raise ValueError("a pattern matches the empty text")
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        self.accepts = accepts[one][order]
        self.first_accepting = int(np.argmax(self.accepts > 0)) if self.accepts.any() else n
        self.table = place[block[table[one[order]]]].astype(np.int32).ravel()

    def resets(self) -> np.ndarray:
        """For each byte, whether every state goes back to the start on it."""
        return (self.table.reshape(-1, self.classes) == 0).all(axis=0)[self.byte_class]

    def furthest(self, data: bytes, at: int, stop: int) -> int:
        """Where the longest match from ``at`` ends, going up or down to
        ``stop``; -1 if there is none. For automata that don't begin anywhere."""
        table, classes, kinds, state, best = self._lists()
        for i in range(at, stop) if stop >= at else range(at - 1, stop - 1, -1):
            state = table[state * classes + kinds[data[i]]]
            if state >= self.first_accepting:
                best = i + 1 if stop >= at else i
            elif state == self.dead:
                break
        return best

    def accepting(self, data: bytes, state: int = 0) -> tuple[list[int], list[int]]:
        """Behind which bytes of ``data`` a match ends, when it is read from ``state``, and the states there."""
        table, classes, *_ = self._lists()
        first, at, states = self.first_accepting, [], []
        for i, kind in enumerate(data.translate(self.byte_class.tobytes()), 1):
            state = table[state * classes + kind]
            if state >= first:
                at.append(i)
                states.append(state)
        return at, states

    def _lists(self):
        if not hasattr(self, "_table"):
            self._table, self._kinds = self.table.tolist(), self.byte_class.tolist()
            own = self.table.reshape(-1, self.classes) == np.arange(len(self.accepts))[:, None]
            self.dead = next((int(s) for s in np.flatnonzero(own.all(axis=1) & (self.accepts == 0))), -1)
        return self._table, self.classes, self._kinds, 0, -1
