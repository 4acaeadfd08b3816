"""Find credentials in texts with one automaton for all rules.

The rules are compiled together into a single minimal transition table, and
every byte of a text is read once for all of them. Texts are cut after bytes
that bring every state back to the start (such as line ends), and the cuts
of a batch advance side by side as NumPy vectors, until few long ones are left,
which go on one by one. Where a match ends, a
backward automaton of its rule gives the start and a forward one the longest end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.automaton import Automaton
from revlens.llm.texts import buffer_of, slices

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """``head`` leads in, ``body`` is the secret; shorter bodies than ``least`` are no finding."""

    kind: str
    head: str
    body: str
    least: int


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", "", r"[0-9a-f]{32,}", 32),
)
#: Tokens with a prefix of their own and private key headers.
MORE_RULES = (
    Rule("prefixed", "", r"(gh[opsur]_|xox[abprs]-|sk_live_|glpat-)[A-Za-z0-9_-]+", 20),
    Rule("private_key", "", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 27),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """Finds the matches of some rules, per rule from the left and without overlap."""

    #: Cuts are at least this long where a text allows it.
    CUT = 256
    #: So few cuts are faster one by one than side by side.
    FEW = 64

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.all = Automaton([r.head + r.body for r in rules])
        self.back = [Automaton([r.head + r.body], anywhere=False, backwards=True) for r in rules]
        self.onward = [Automaton([r.head + r.body], anywhere=False) for r in rules]
        self.heads = [Automaton([r.head], anywhere=False) if r.head else None for r in rules]

    def ends(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where matches end in the joined texts, in order, and the bits of the rules that do."""
        if not len(data):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        every = self.all
        kinds, wide = every.byte_class[data], every.classes
        loose = np.flatnonzero(every.resets()[data]) + 1
        grid = np.searchsorted(loose, np.arange(self.CUT, len(data), self.CUT))
        begin = np.unique(np.concatenate([offsets[:-1], loose[grid[grid < len(loose)]]]))
        begin = begin[begin < len(data)]
        length = np.diff(np.append(begin, len(data)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        left = np.searchsorted(-length, -np.arange(length[0]), "left")  # cuts with a byte at each step
        state = np.zeros(len(begin), np.int32)
        at, found = [], []
        for i, n in enumerate(left):
            if n <= self.FEW:
                for k in range(n):
                    hit, states = every.accepting(data[begin[k] + i : begin[k] + length[k]].tobytes(), int(state[k]))
                    at.append(np.array(hit, np.int64) + begin[k] + i)
                    found.append(every.accepts[np.array(states, np.int64)])
                break
            s = every.table[state[:n] * wide + kinds[begin[:n] + i]]
            state[:n] = s
            hit = np.flatnonzero(s >= every.first_accepting)
            if len(hit):
                at.append(begin[hit] + i + 1)
                found.append(every.accepts[s[hit]])
        if not at:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at, found = np.concatenate(at), np.concatenate(found)
        order = np.argsort(at)
        return at[order], found[order]

    def matches(self, text: bytes, ends: list[int], rules: list[int]) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes, by start, of one text whose matches end at ``ends``."""
        out = []
        for r, rule in enumerate(self.rules):
            done = 0
            for end, bits in zip(ends, rules, strict=True):
                if not bits >> r & 1 or end <= done:
                    continue
                start = self.back[r].furthest(text, end, done)
                if start < 0:
                    continue
                done = self.onward[r].furthest(text, start, len(text))
                head = self.heads[r].furthest(text, start, done) if self.heads[r] else start
                if done - head >= rule.least:
                    out.append((start, r, done))
        return sorted(out)

    def findings(self, texts: pa.Array) -> list[list[dict]]:
        """The findings of every text, with offsets in code points."""
        data, offsets = buffer_of(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        at, bits = self.ends(data, offsets)
        rows = np.searchsorted(offsets, at - 1, "right") - 1
        for row in np.unique(rows):
            a, b = np.searchsorted(rows, [row, row + 1])
            first = offsets[row]
            own = data[first : offsets[row + 1]]
            points = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
            for start, r, end in self.matches(own.tobytes(), (at[a:b] - first).tolist(), bits[a:b].tolist()):
                out[row].append({"kind": self.rules[r].kind, "start": int(points[start]), "end": int(points[end])})
        return out


def secrets_in(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The findings of a text as an array of (kind, start, end), by start and
    then in the order of the rules. Offsets count code points, the end is exclusive.
    NULL and empty texts have none. Matches of one rule don't overlap; those of different rules may."""
    scanner = Scanner(rules)

    @arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([x for part in slices(texts) for x in scanner.findings(part)], kind)

    return scan(text)


def redacted(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of every finding; findings that overlap share one mark."""
    empty = F.struct(F.lit("").alias("out"), F.lit(0).alias("done"))

    def step(so_far: Column, found: Column) -> Column:
        between = F.substring(text, so_far["done"] + 1, found["start"] - so_far["done"])
        apart = F.concat(so_far["out"], between, F.lit(mark))
        out = F.when(found["start"] >= so_far["done"], apart).otherwise(so_far["out"])
        after = F.struct(out.alias("out"), found["end"].alias("done"))
        return F.when(found["end"] > so_far["done"], after).otherwise(so_far)

    def rest(so_far: Column) -> Column:
        return F.concat(so_far["out"], F.substring(text, so_far["done"] + 1, F.length(text)))

    return F.when(F.size(findings) > 0, F.aggregate(findings, empty, step, rest)).otherwise(text)


def find_secrets(documents: DataFrame, text: str = "text", findings: str = "findings") -> DataFrame:
    """``documents`` with a column ``findings``; a column of that name is replaced."""
    return documents.withColumn(findings, secrets_in(F.col(text)))
