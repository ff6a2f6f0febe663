"""Repetition measures against a plain restatement, on small rows with odd cases."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from sellerscope.llm.queries import repetition_rules
from sellerscope.llm.repetition import measure_repetition

SCHEMA = "doc_id long, text string, id long, n_words string"
PROSE = " ".join(f"word{k} über*" for k in range(150))
# Made-up texts.
TEXTS = [
    PROSE,
    PROSE + "\n" + PROSE,
    "\n".join(["the same line again and again", "another line"] * 20),
    "a b c a b c\n \n \na b c\na b c",
    "One two three one two three",
    "x " * 200_000,
    "", "  \n\t ", None,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered(found: list[str], size: int, later_only: bool) -> set[int]:
    runs = [tuple(found[k : k + size]) for k in range(len(found) - size + 1)]
    counts, seen, inside = Counter(runs), set(), set()
    for k, run in enumerate(runs):
        if run in seen or (not later_only and counts[run] > 1):
            inside.update(range(k, k + size))
        seen.add(run)
    return inside


def restated(text: str | None) -> tuple:
    found, seen, again, in_lines = words(text), set(), 0, 0
    for line in (text or "").split("\n"):
        if words(line):
            again += line in seen
            in_lines += sum(map(len, words(line))) if line in seen else 0
            seen.add(line)
    chars = sum(map(len, found))
    shares = [sum(len(found[k]) for k in covered(found, size, True)) / max(1000, chars) for size in range(5, 11)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), chars, symbols, again, len(covered(found, 3, False)), in_lines / max(1000, chars), shares


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, 1, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1], (None, "no id", 1, None)], SCHEMA)


def test_measures_match_a_plain_restatement(spark, docs):
    found = measure_repetition(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        want = restated("no id" if row.doc_id is None else TEXTS[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want[:5]
        assert row.line_share == pytest.approx(want[5]) and row.run_shares == pytest.approx(want[6])
    assert {r.doc_id for r in found if r.repetitive} == {1, 2, 5}
    assert measure_repetition(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rules_fail_short_and_repetitive_texts(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in repetition_rules(spark, str(tmp_path)).collect()}
    assert judged[0] == (False, True)
    assert judged[1] == judged[2] == judged[5] == judged[6] == judged[8] == (True, False)
