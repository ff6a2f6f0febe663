"""A text-quality classifier on random-indexing word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.wordhash import WHITE_SPACE, WordHasher, text_slices
from sellerscope.llm.workspace import Workspace

SIZE = 32
#: Frequent words, whose vectors every task holds; those of all other words are joined by word.
COMMON = 1 << 19
#: Rows from which the frequent words are chosen. The choice changes the work, not the result.
COUNTED_ROWS = 10_000
SEGMENT = 1 << 12
#: Everything but ASCII punctuation separates runs of punctuation marks.
NOT_MARKS = bytes(b for b in range(256) if b <= 0x20 or b >= 0x7F or chr(b).isalnum())
HIDDEN = 24
ROUNDS = 400


def index_vectors(words: np.ndarray) -> np.ndarray:
    """The fixed random vector of each word, of ones and minus ones, from the low half of its hash."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : SIZE // 8], axis=1)
    return bits.view(np.int8) * np.int8(2) - np.int8(1)


def _sums(vectors: np.ndarray, bounds: np.ndarray, kind: type = np.float64) -> np.ndarray:
    """Summed vectors of each row; zeros for a row without any."""
    sums = np.zeros((len(bounds) - 1, vectors.shape[1]), kind)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(vectors, bounds[filled], axis=0, dtype=kind)
    return sums


def _pool(vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean vector of each row; zeros for a row without any."""
    return _sums(vectors, bounds) / np.maximum(1, np.diff(bounds))[:, None]


def _runs(values: np.ndarray) -> np.ndarray:
    """Bounds of the runs of equal values."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]) if len(values) else np.zeros(1, int)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int64) * rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def directions(sums: np.ndarray) -> np.ndarray:
    """Ones and minus ones where a vector is large for its length, zeros elsewhere."""
    squares = sums.astype(np.float64) ** 2
    return np.sign(sums).astype(np.int8) * (4 * SIZE * squares > squares.sum(axis=1)[:, None])


def packed(vectors: np.ndarray) -> np.ndarray:
    """Each vector of ones, minus ones and zeros as one whole number."""
    return np.packbits(np.concatenate([vectors > 0, vectors < 0], axis=1), axis=1).view(np.int64).ravel()


def unpacked(numbers: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, SIZE // 4), axis=1).view(np.int8)
    return bits[:, :SIZE] - bits[:, SIZE:]


def _beside(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether two different words of one text meet before each word, and after the last.

    A word beside itself says nothing about its use, and counting it would set repetitive
    texts apart by their own words.
    """
    meet = np.zeros(len(hashes) + 1, bool)
    meet[1:-1] = hashes[1:] != hashes[:-1]
    meet[bounds] = False
    return meet


def _find(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the words among the sorted common ones, -1 for others."""
    places = np.searchsorted(common, hashes)
    places[places == len(common)] = 0
    return np.where(common[places] == hashes, places, -1)


def common_words(docs: DataFrame, most: int) -> np.ndarray:
    """Sorted hashes of the most frequent words in some of the texts, and zero."""

    def count(batches):
        hasher = WordHasher()
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                words, counts = np.unique(hasher(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    share = min(1.0, COUNTED_ROWS / max(1, docs.count()))
    counted = docs.select("text").sample(share, seed=1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = counted.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow()["word"].to_numpy()
    return np.unique(np.append(words.astype(np.int64).view(np.uint64), np.uint64(0)))


def common_contexts(docs: DataFrame, common) -> np.ndarray:
    """Directions of the sums of all words that stand beside each common word, in all texts."""

    def gather(batches):
        words, hasher = common.value, WordHasher()
        sums = np.zeros((len(words), SIZE), np.int32)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = hasher(data, offsets)
                places, vectors, meet = _find(words, hashes), index_vectors(hashes), _beside(hashes, bounds)[1:-1, None]
                around = np.zeros_like(vectors)
                around[1:] += vectors[:-1] * meet
                around[:-1] += vectors[1:] * meet
                order = np.argsort(places, kind="stable")[np.count_nonzero(places < 0) :]
                runs = _runs(places[order])
                sums[places[order][runs[:-1]]] += _sums(around[order], runs, np.int32)
        for first in range(0, len(words), SEGMENT):
            part = sums[first : first + SEGMENT]
            largest = np.abs(part).max(axis=1)
            for kind, chosen in ((np.int8, (largest > 0) & (largest < 128)), (np.int32, largest >= 128)):
                if chosen.any():
                    row = [[first], [np.flatnonzero(chosen).astype(np.int32).tobytes()], [part[chosen].astype(kind).tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int64()), *map(pa.array, row[1:])], ["first", "places", "sums"])

    def add(batches):
        total = {}
        for batch in batches:
            for first, places, sums in zip(*(c.to_pylist() for c in batch.columns)):
                places = np.frombuffer(places, np.int32)
                kind = np.int8 if len(sums) == SIZE * len(places) else np.int32
                total.setdefault(first, np.zeros((SEGMENT, SIZE), np.int64))[places] += np.frombuffer(sums, kind).reshape(-1, SIZE)
        for first, sums in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([directions(sums).tobytes()])], ["first", "vectors"])

    parts = docs.select("text").mapInArrow(gather, "first long, places binary, sums binary").repartition("first")
    found = np.zeros((-(-len(common.value) // SEGMENT) * SEGMENT, SIZE), np.int8)
    for first, vectors in parts.mapInArrow(add, "first long, vectors binary").collect():
        found[first : first + SEGMENT] = np.frombuffer(vectors, np.int8).reshape(-1, SIZE)
    return found


def _other_contexts(batches):
    """The direction of each word for each place where it stands; the rows come sorted by word."""

    def directed(rows: pa.Table) -> pa.RecordBatch:
        around = np.zeros((len(rows), SIZE), np.int8)
        for side in ("before", "after"):
            codes = rows[side].combine_chunks()
            around += index_vectors(codes.fill_null(0).to_numpy(zero_copy_only=False)) * codes.is_valid().to_numpy(zero_copy_only=False)[:, None]
        runs = _runs(rows["word"].to_numpy())
        vectors = np.repeat(packed(directions(_sums(around, runs, np.int64))), np.diff(runs))
        return pa.RecordBatch.from_arrays([rows["row"].combine_chunks(), pa.array(vectors)], ["row", "vector"])

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting else rows
        whole = int(_runs(rows["word"].to_numpy())[-2]) if len(rows) else 0
        if whole:
            yield directed(rows.slice(0, whole))
        waiting = rows.slice(whole)
    if waiting:
        yield directed(waiting)


def text_vectors(docs: DataFrame, work: Workspace, *, most_common: int = COMMON) -> DataFrame:
    """Vectors of whole texts: contexts of the words, punctuation, and how alike neighbouring words are.

    A word's context is the direction of the sum of the random vectors of all words beside it
    in all texts. ``docs`` has ``id`` and ``text``; returns ``id`` and ``vector`` for each row.
    """
    spark = docs.sparkSession
    with work.tidy():
        common = spark.sparkContext.broadcast(common_words(docs, most_common))
        contexts = spark.sparkContext.broadcast(common_contexts(docs, common))

    def measure(batches):
        words, marks = WordHasher(WHITE_SPACE), WordHasher(NOT_MARKS)
        for batch in batches:
            at = 0
            for _, data, offsets in text_slices(batch.column("text")):
                hashes, bounds = words(data, offsets)
                runs, ends = marks(data, offsets)
                same = np.zeros((len(hashes), 1), np.float32)
                same[1:, 0] = hashes[1:] == hashes[:-1]
                counts, lengths = np.diff(bounds), np.diff(offsets)
                form = np.column_stack([
                    _pool(index_vectors(runs), ends),
                    _pool(same, bounds),
                    np.linalg.norm(_pool(index_vectors(hashes), bounds), axis=1),
                    np.log1p(counts),
                    np.diff(ends) / np.maximum(1, counts),
                    np.log1p(lengths / np.maximum(1, counts)),
                ]).astype(np.float32)
                places, meet = _find(common.value, hashes), _beside(hashes, bounds)
                vectors = contexts.value[places]
                vectors[places < 0] = 0
                others = np.flatnonzero(places < 0)
                codes = hashes.astype(np.uint32).view(np.int32)
                rare = pa.StructArray.from_arrays([
                    pa.array(hashes[others].view(np.int64)),
                    pa.array(codes[others - 1], mask=~meet[others]),
                    pa.array(codes[(others + 1) % max(1, len(codes))], mask=~meet[others + 1]),
                ], ["word", "before", "after"])
                rows = slice(at, at + len(counts))
                at = rows.stop
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c)[rows] for c in ("row", "id")), pa.array(counts.astype(np.int64)), _binary(_sums(vectors, bounds, np.int32)), _binary(form),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(others, bounds).astype(np.int32)), rare),
                ], ["row", "id", "n", "sums", "form", "others"])

    def complete(batches):
        for batch in batches:
            others = batch.column("others").fill_null([])
            bounds = np.cumsum([0, *others.value_lengths().to_pylist()])
            sums = _matrix(batch.column("sums"), np.int32, SIZE) + _sums(unpacked(others.flatten().to_numpy()), bounds, np.int64)
            means = sums / np.maximum(1, batch.column("n").to_numpy())[:, None]
            vectors = np.column_stack([means.astype(np.float32), _matrix(batch.column("form"), np.float32, SIZE + 5)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), _binary(vectors)], ["id", "vector"])

    kind = docs.schema["id"].dataType.simpleString()
    measured = work.stage(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        measure, f"row long, id {kind}, n long, sums binary, form binary, others array<struct<word: long, before: int, after: int>>"
    ))
    placed = measured.select("row", F.inline("others")).repartition("word").sortWithinPartitions("word").mapInArrow(_other_contexts, "row long, vector long")
    others = work.stage(placed.groupBy("row").agg(F.collect_list("vector").alias("others")))
    # Always a sort-merge join, so that the plan is the same for every size of the corpus.
    joined = measured.drop("others").join(others.hint("merge"), "row", "left").drop("row")
    vectors = work.stage(joined.mapInArrow(complete, f"id {kind}, vector binary"))
    work.discard(measured, others)
    return vectors


class Network:
    """Two layers trained with Adam; a temperature fitted on rows kept aside calibrates the probabilities."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        rows = self._scaled(inputs)
        aside = random.random(len(rows)) < 0.15
        if len(set(labels[aside])) < 2 or len(set(labels[~aside])) < 2:
            aside[:] = False
        x, y = rows[~aside], labels[~aside].astype(float)
        self.weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, ROUNDS + 1):
            part = random.integers(0, len(x), min(len(x), 2048))
            hidden = np.tanh(x[part] @ self.weights[0] + self.weights[1])
            error = (self._probability(hidden @ self.weights[2] + self.weights[3]) - y[part]) / len(part)
            back = error[:, None] * self.weights[2] * (1 - hidden**2)
            slopes = [x[part].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                self.weights[k] = self.weights[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if aside.any():
            logits, truth = self._logits(rows[aside]), labels[aside].astype(bool)
            loss = lambda t: -np.log(np.clip(np.where(truth, self._probability(logits / t), 1 - self._probability(logits / t)), 1e-12, 1)).mean()
            self.temperature = float(min(np.geomspace(0.2, 10, 60), key=loss))

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.scale, -8, 8)

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh(rows @ self.weights[0] + self.weights[1]) @ self.weights[2] + self.weights[3]

    @staticmethod
    def _probability(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self._probability(self._logits(self._scaled(inputs)) / self.temperature)


def held_out(id_col: str) -> F.Column:
    """Whether a document is kept out of training: every fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_training_rows: int = 20_000
) -> DataFrame:
    """Score whole texts from 0 to 1; the higher, the likelier the label 1.

    Returns one row per input row: the id, ``held_out`` and ``score``. Word vectors come from
    all texts. The network learns from at most about ``most_training_rows`` labelled documents,
    chosen by their ids' hashes, never from those held out, and sees nothing but the text. Null
    and empty texts are scored like any other. Without labels of both kinds every score is the
    share of label 1, or one half. Rows without an id are scored but never learnt from. Other
    columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    vectors = text_vectors(docs, Workspace(docs.sparkSession, "quality"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null").where(~held_out("id"))
    share = min(1.0, most_training_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    learnt = vectors.join(F.broadcast(known), "id").select("label", "vector").collect()
    truth = np.array([r[0] for r in learnt])
    network = None
    if len(set(truth)) == 2:
        order = np.argsort([r[1] for r in learnt], kind="stable")
        network = Network(np.array([np.frombuffer(learnt[k][1], np.float32) for k in order], float), truth[order])
    constant = float(truth.mean()) if len(truth) else 0.5

    def score(batches):
        for batch in batches:
            rows = _matrix(batch.column("vector"), np.float32, 2 * SIZE + 5)
            scores = network(rows) if network else np.full(len(rows), constant)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(scores)], [id_col, "held_out", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    return vectors.select("id", held_out("id").alias("held_out"), "vector").mapInArrow(score, f"`{id_col}` {kind}, held_out boolean, score double")
