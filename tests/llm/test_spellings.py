"""Spelling variants against all pairs of words, on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from sellerscope.llm.spellings import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def restated(texts: list[str | None], min_chars: int, min_count: int) -> dict:
    lower = lambda w: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    forms, near = {}, {}
    for word, n in counts.items():
        others = [v for v in counts if one_letter_apart(word, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        near[word], forms[word] = len(others), best if best and counts[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, near[w], counts.get(forms[w])) for w, n in counts.items()}


@pytest.mark.parametrize("min_chars,min_count", [(5, 3), (1, 1)])
def test_variants_match_all_pairs(spark, min_chars, min_count):
    random = np.random.default_rng(3)
    # Words over few letters have many neighbours, runs of equal letters and long chains of forms.
    words = ["".join(random.choice(list("abÉ"), random.integers(1, 8))) for _ in range(300)]
    counts = (200 / np.arange(1, 301)).astype(int) + 1
    texts = [" ".join(random.permutation(np.repeat(words, counts))) for _ in range(2)]
    texts += ["Aaaaa-AAAAB aaaab\naaaaa'aaaaa", "", None, " 1234 ", "zz" * 50_000, texts[0]]
    rows = [(k if k else None, text, "x", 1) for k, text in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, SCHEMA), min_chars=min_chars, min_count=min_count).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == restated(texts, min_chars, min_count)
    assert len({r.word for r in found}) == len(found) > 50


def test_no_texts_give_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
