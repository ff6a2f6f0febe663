"""Spelling variants in a corpus, found by sorting all rotations of its words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.wordhash import mix
from sellerscope.llm.workspace import Workspace

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Marks the end of a word inside its rotations.
END = 0x5851F42D4C957F2D
#: Two hashes of 64 bits tell rotations apart.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
BATCH_ROWS = 1 << 17
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Distinct words that a task counts before it passes its counts on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, *, text_col: str = "text", letters: str = LETTERS, min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for the words of whole texts, with A-Z in lower case, that are long and frequent enough."""

    def count(batches):
        pattern, counts = re.compile(letters), Counter()

        def counted():
            words = [w for w in counts if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pattern.findall((text or "").encode().translate(_LOWER).decode()))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rotations of marked words: those that leave out one letter, and the whole ones.

    ``letters`` holds the words one after the other, ``starts`` and ``ends`` their bounds. The
    hash of a part is a difference of running sums, so each rotation takes one step however
    long its word is.
    """
    size = len(letters) + 2
    powers, inverses = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverses[0] = 1
    powers, inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters * np.uint64(base)) * powers[:-2])])
    part = lambda first, last: (sums[last] - sums[first]) * inverses[first]
    turned = lambda start, end, before, behind: mix(
        part(behind, end) + np.uint64(END) * powers[end - behind] + part(start, before) * powers[end - behind + 1]
    )
    each = lambda values, more: np.repeat(values, ends - starts + more)
    at = np.arange(len(letters))
    cuts = np.arange(len(letters) + len(starts)) - each(np.arange(len(starts)), 1)
    return turned(each(starts, 0), each(ends, 0), at, at + 1), turned(each(starts, 1), each(ends, 1), cuts, cuts)


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rotations of marked words, and those that leave out one letter, for each word's place.

    A rotation that starts behind a letter ends with that letter; without it, it is what the
    word shares with every word that differs there, and the whole rotation of the word that
    lacks it. Of equal letters in a row only the first counts as left out (``first``), so that
    two words meet once.
    """
    for batch in batches:
        words = batch.column("word").to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        turns = [np.concatenate(_hashes(letters, starts, ends, base)).view(np.int64) for base in BASES]
        first = np.ones(len(letters), bool)
        first[1:] = letters[1:] != letters[:-1]
        first[starts] = True
        places = batch.column("place").to_numpy()
        whole = np.arange(len(turns[0])) >= len(letters)
        columns = [*turns, np.concatenate([np.repeat(places, sizes), np.repeat(places, sizes + 1)]), whole, np.append(first, np.zeros(len(whole) - len(first), bool))]
        for at in range(0, len(whole), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + BATCH_ROWS]) for c in columns], ["turn", "turn2", "place", "whole", "first"])


def near_words(words: DataFrame) -> DataFrame:
    """(place, n_near, nearest) of the words that have near words.

    ``words`` has distinct words and their places in the order of preference; near words differ
    by one inserted, deleted or replaced letter, and ``nearest`` is the first of them. Sorted
    rotations bring near words together; such a group has at most one word for each letter of
    the alphabet.
    """
    turns = words.mapInArrow(_rotations, "turn long, turn2 long, place long, whole boolean, first boolean")
    group = Window.partitionBy("turn", "turn2").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole, first, place = F.col("whole"), F.col("first"), F.col("place")
    among = lambda kind, k: F.nth_value(F.when(kind, place), k, ignoreNulls=True).over(group)
    total = lambda kind: F.sum(kind.cast("long")).over(group)
    met = turns.select(
        "place", "whole", "first",
        total(~whole).alias("replaced"), among(~whole, 1).alias("top"), among(~whole, 2).alias("second"),
        total(first).alias("longer"), among(first, 1).alias("top_longer"), among(whole, 1).alias("shorter"),
    )
    near = F.when(whole, F.col("longer")).otherwise(F.col("replaced") - 1 + (first & F.col("shorter").isNotNull()).cast("long"))
    other = F.when(F.col("top") == place, F.col("second")).otherwise(F.col("top"))
    best = F.when(whole, F.col("top_longer")).otherwise(F.least(other, F.when(first, F.col("shorter"))))
    return met.where(near > 0).groupBy("place").agg(F.sum(near).alias("n_near"), F.min(best).alias("nearest"))


def _roots(work: Workspace, forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form, by following two steps at once in each turn.

    A form is more frequent than its word, so chains end; their length is at most the
    logarithm of the largest count.
    """
    found = work.stage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = work.stage(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return found


def spelling_variants(
    docs: DataFrame, *, text_col: str = "text", letters: str = LETTERS, min_chars: int = 5, min_count: int = 3, times: float = 2
) -> DataFrame:
    """Group the words of whole texts by the more frequent spelling that each is probably meant to be.

    Words are runs of ``letters``, with A-Z in lower case, of at least ``min_chars`` characters
    and ``min_count`` occurrences in all texts. Returns one row per word:

    * ``form``: the most frequent word that differs by one inserted, deleted or replaced letter,
      if it occurs at least ``times`` as often (above 1); ties go to the first in code-point order,
    * ``root``: the end of the chain of forms, the word itself without one,
    * ``n``, ``n_near`` (words one letter away) and ``form_n``: counts of the word and of its form.

    Null, empty and white texts have no words, so without texts there are no rows; repeated
    rows count each time. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "spellings")
    counted = work.stage(count_words(docs, text_col=text_col, letters=letters, min_chars=min_chars, min_count=min_count))
    # The most frequent words get the smallest places.
    words = work.stage(counted.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()))
    others = words.select(F.col("place").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = work.stage(near_words(words.select("word", "place")))
    judged = words.join(near, "place", "left").join(others, "nearest", "left").withColumn("clear", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    judged = work.stage(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(F.col("clear"), F.col(c)).alias(c) for c in ("form", "form_n"))
    ))
    roots = _roots(work, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
