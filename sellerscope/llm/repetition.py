"""How much of a text repeats itself, from rolling hashes over its words and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.wordhash import WordHasher, mix, text_slices

#: Largest share of a text's word characters that may stand inside repeated runs of so many words.
MOST_REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines that equal an earlier line.
MOST_IN_LINES = 0.20
#: Shorter texts are measured as if they had so many word characters: one sentence said twice is no fault.
LEAST_CHARS = 1000
SYMBOLS = b"#*$%&|<>"
#: Length of the runs behind ``n_repeat_words``.
SHORT_RUN = 3


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _seen(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur earlier in their row, and which occur twice or more."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return earlier, twice


def _covered(runs: np.ndarray, size: int, words: int) -> np.ndarray:
    """Words inside any of the marked runs of ``size`` words."""
    edges = np.zeros(words + 1, np.int64)
    starts = np.flatnonzero(runs)
    edges[: len(runs)] += runs
    edges[starts + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def repeated_parts(data: np.ndarray, offsets: np.ndarray, words: WordHasher, lines: WordHasher) -> dict[str, np.ndarray]:
    """The counts and shares of each text in a run of texts, given as bytes and row offsets."""
    hashes, bounds = words(data, offsets)
    starts, ends = words.spans(data, offsets)
    counts = np.diff(bounds)
    rows = np.repeat(np.arange(len(counts)), counts)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[ends] - points[starts]
    total = np.maximum(LEAST_CHARS, _sums(chars, bounds))

    line_hashes, line_bounds = lines(data, offsets)
    line_starts, line_ends = lines.spans(data, offsets)
    held = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    line_rows = np.repeat(np.arange(len(counts)), np.diff(line_bounds))
    again = _seen(line_hashes, line_rows)[0] & (held > 0)
    found = {
        "n_words": counts,
        "word_chars": _sums(chars, bounds),
        "n_symbols": _sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), offsets),
        "n_dup_lines": _sums(again, line_bounds),
        "line_share": _sums(chars * np.repeat(again, held), bounds) / total,
    }

    factors = mix(np.arange(1, max(MOST_REPEATED) + 1, dtype=np.uint64)) | np.uint64(1)
    runs, shares = hashes * factors[0], []
    for size in range(2, max(MOST_REPEATED) + 1):
        runs = runs[: max(0, len(hashes) - size + 1)]
        runs = runs + hashes[size - 1 :] * factors[size - 1] if len(runs) else runs
        if size != SHORT_RUN and size not in MOST_REPEATED:
            continue
        whole = rows[: len(runs)] == rows[size - 1 :] if len(runs) else np.zeros(0, bool)
        # A run that crosses into the next text is no run: it gets a place of its own.
        places = np.where(whole, rows[: len(runs)], len(counts) + np.arange(len(runs)))
        earlier, twice = _seen(runs, places)
        if size == SHORT_RUN:
            found["n_repeat_words"] = _sums(_covered(twice & whole, size, len(hashes)), bounds)
        else:
            shares.append(_sums(chars * _covered(earlier & whole, size, len(hashes)), bounds) / total)
    return found | {"run_shares": np.column_stack(shares)}


def measure_repetition(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure how far each whole text repeats itself.

    Returns one row per input row: the id and

    * ``n_words`` and ``word_chars``: words between white space and their characters,
    * ``n_symbols``: characters that are more often markup than prose,
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text,
    * ``n_repeat_words``: words in runs of three that the text holds twice or more,
    * ``line_share``: share of the word characters that stand in lines equal to an earlier one,
    * ``run_shares``: for 5 to 10 words, the share that stands in runs found earlier in the text,
    * ``repetitive``: whether one of these shares is above its limit.

    Shares are of 1,000 characters at least. Case counts. Null and empty texts, and texts of
    white space, have only zeros and are not repetitive. Repeated rows are measured one by one.
    A task holds a few texts at a time and one whole text at least. Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches):
        words, lines = WordHasher(fold_case=False), WordHasher(b"\n", fold_case=False)
        limits = np.array(list(MOST_REPEATED.values()))
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                found = repeated_parts(data, offsets, words, lines)
                shares = found["run_shares"]
                repetitive = (found["line_share"] > MOST_IN_LINES) | (shares > limits).any(axis=1)
                ends = np.arange(len(shares) + 1, dtype=np.int32) * len(limits)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[first : first + len(shares)],
                        *(pa.array(found[c].astype(np.int64)) for c in counts),
                        pa.array(found["line_share"]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel())),
                        pa.array(repetitive),
                    ],
                    ["id", *counts, "line_share", "run_shares", "repetitive"],
                )

    schema = f"id {kind}, {', '.join(f'{c} long' for c in counts)}, line_share double, run_shares array<double>, repetitive boolean"
    return docs.mapInArrow(measure, schema).withColumnRenamed("id", id_col)
