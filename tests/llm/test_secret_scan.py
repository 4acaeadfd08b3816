"""The secret scan against plain regular expressions. All credentials here are made up for the tests."""

import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.llm.automaton import Automaton
from revlens.llm.secret_scan import BASE_RULES, RULES, Scanner, find_secrets, redacted

PLAIN = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
SCANNER, BESIDE = Scanner(RULES), Scanner(RULES)
BESIDE.FEW = 0


def plainly(text):
    found = []
    for i, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            if len(m[group]) >= least:
                found.append((m.start(), i, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scanned(texts, scanner=SCANNER):
    return [[(f["kind"], f["start"], f["end"]) for f in found] for found in scanner.findings(pa.array(texts, pa.string()))]


PARTS = st.sampled_from(
    ["token", "Secret", "api_key", "apikey", "PASSWORD", "passwd", "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2,
     "=", ":", " ", '"', "'", "\n", "é", "🙂", "abcdefgh", "x", "-", "12", ", ", "deadbeef" * 5]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=25).map("".join), max_size=6))
def test_base_rules_find_what_regular_expressions_find(texts):
    base = {r.kind for r in BASE_RULES}
    assert [[f for f in found if f[0] in base] for found in scanned(texts)] == [plainly(t) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.text("abcAB01 =\n", max_size=40))
@pytest.mark.parametrize("pattern", ["a+b", "(ab|ba)c*[01]{2,3}", "[^a]b{2}", "a(b|c)?0", "(?i:ab)=?1"])
def test_automaton_accepts_where_a_match_ends(pattern, text):
    automaton, data, state = Automaton([pattern]), text.encode(), 0
    for i, b in enumerate(data):
        state = automaton.table[state * automaton.classes + automaton.byte_class[b]]
        ends_here = any(re.fullmatch(pattern, text[j : i + 1]) for j in range(i + 1))
        assert bool(automaton.accepts[state]) == ends_here


def test_minimal_table_merges_equal_states():
    assert len(Automaton(["abx|cbx"], anywhere=False).accepts) == 5


def test_long_texts_and_cuts():
    long = "word, " * 40_000 + "token = abcdefgh1234" + "z" * 100_000 + " end"
    assert scanned([long, None, "", long]) == [plainly(long), [], [], plainly(long)]


def test_a_long_text_without_line_ends_takes_little_time():
    words = "some words without an end " * 40_000 + "token = abcdefgh1234 " + "deadbeef" * 8 + " more" * 1000
    begun = time.process_time()
    assert scanned([words, "x"]) == [plainly(words), []]
    assert time.process_time() - begun < 3  # a step in NumPy for every byte takes several times as long


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=25).map("".join), max_size=6))
def test_cuts_side_by_side_and_one_by_one_find_the_same(texts):
    assert scanned(texts, BESIDE) == scanned(texts)


def test_more_rules():
    text = "x ghp_" + "a1B2" * 9 + " y\n-----BEGIN RSA PRIVATE KEY-----"
    assert [f[0] for f in scanned([text])[0]] == ["prefixed", "private_key"]


def test_columns_and_redaction(spark):
    rows = [(1, "é token=abcdefgh1 and AKIA" + "Z" * 12, "kept"), (2, None, None), (3, "clean", "x"), (3, "clean", "x")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, findings string"))
    out = found.withColumn("clean", redacted(F.col("text"), F.col("findings"))).orderBy("doc_id").collect()
    assert [len(r.findings) for r in out] == [2, 0, 0, 0]
    assert [r.clean for r in out] == ["é [secret] and [secret]", None, "clean", "clean"]
    assert find_secrets(spark.createDataFrame([], "text string")).count() == 0
