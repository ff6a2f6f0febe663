"""Hard negatives against a full ranking of all rows, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerscope.llm import negatives
from sellerscope.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int, anchor int"


def ranked(ids, labels, vectors, anchors):
    scores = np.floor(256 * vectors.astype("f4").astype(float)) @ np.floor(256 * vectors.astype("f4").astype(float)).T
    rows = []
    for a in np.flatnonzero(anchors):
        order = np.lexsort((ids, -scores[a]))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            hard = [k for k in order if labels[k] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, k] <= 90 * scores[a, p]]
            rows += [(ids[a], ids[p], n + 1, ids[k], scores[a, p], scores[a, k]) for n, k in enumerate(hard[:10])]
    return sorted(tuple(int(x) for x in row) for row in rows)


@pytest.mark.parametrize("values", [1 << 20, 600])
def test_negatives_match_a_full_ranking(spark, monkeypatch, values):
    # Small blocks make every anchor meet its rows in many pairs of blocks.
    monkeypatch.setattr(negatives, "BLOCK_VALUES", values)
    monkeypatch.setattr(negatives, "ANCHOR_VALUES", values // 8)
    random = np.random.default_rng(2)
    ids, labels = random.permutation(400), random.choice([0, 0, 0, 1, 2, 3], 400)
    vectors = random.normal(size=(400, 12)) * np.geomspace(1, 0.02, 12)
    vectors[50:80] = vectors[0]
    labels[-1], ids[-1] = 9, 1000
    rows = [(int(i), int(label), v.tolist(), "x", 1, 2) for i, label, v in zip(ids, labels, vectors)]
    odd = [None, [], [1.0, None], [float("nan")] * 12, [float("inf")] * 12]
    rows += [(2000 + 10 * k, 0, v, None, None, None) for k, v in enumerate(odd)] + [(3000, None, [1.0] * 12, None, 1, 1), (None, 0, [1.0] * 12, None, 1, 1), rows[0]]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = ranked(ids, labels, vectors, ids % 10 == 0)
    assert sorted(tuple(r) for r in found) == want and len(want) > 500


def test_nothing_to_compare(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, 1, [1.0], "x", 1, 1), (2, 2, [1.0], "x", 1, 1)], SCHEMA)
    assert hard_negatives(alone, F.lit(True)).collect() == []
