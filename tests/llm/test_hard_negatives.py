"""Hard negatives against a plain search over all rows."""

from collections import Counter

import numpy as np
import pytest

from gridspark.llm import hard_negatives as module
from gridspark.llm.hard_negatives import PartialIndex, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, width string, row_block int"


def expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    rows = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, label, v in rows]
    found = set()
    for anchor, own, query in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(query @ v), i, label) for i, label, v in rows if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == own][:5]:
            near = [(i, -s) for s, i, label in scored
                    if label != own and 80 * -best <= 100 * -s <= 100 * -best][:5]
            found |= {(anchor, positive, rank, i, -best, s) for rank, (i, s) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [4096, 16])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(module, "ROW_BLOCK", block)
    monkeypatch.setattr(module, "ANCHOR_BLOCK", max(block // 4, 4))
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 12))
    rows = [(i, i % 3, (centres[i % 4] + 0.3 * draw.normal(size=12)).tolist()) for i in range(240)]
    rows += [(1000 + i, (i + 1) % 3, rows[i][2]) for i in range(0, 60, 2)]      # ties across labels
    rows += [(5000, 9, [0.0] * 12), (5001, 9, [-1.0] * 12), (5002, 9, [1.0] * 12)]
    odd = [(6000, None, [1.0] * 12), (None, 1, [1.0] * 12), (6001, 1, None), (6002, 1, []),
           (6003, 1, [float("nan")] * 12), (6004, 1, [None] * 12), (6005, 1, [float("inf")] * 12),
           (6006, 1, [5.0] * 3), rows[7], rows[7]]
    frame = spark.createDataFrame([(*r, "w", 1) for r in rows + odd], SCHEMA)
    anchors = {i for i, _, _ in rows if i % 5 == 0}
    ids = spark.createDataFrame([(i,) for i in [*anchors, 5, 777777]] + [(None,)], "vec_id long")
    result = hard_negatives(frame, ids)
    assert Counter(map(tuple, result.collect())) == Counter(expected(rows, anchors))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, empty).isEmpty()


def test_index_leaves_out_covered_dimensions():
    rows = np.array([[9.0, 0, 1], [8, 1, 0], [0, 2, 1]])
    index = PartialIndex(rows, longest=10, lowest=30)
    assert (index.columns[1:] == 0).all()
    queries = np.array([[3.0, 1, 2], [0, 9, 1]])
    bounds = index.bounds(queries, np.array([20.0, 30.0]))
    truth = queries @ rows.T
    reached = truth >= [[20], [30]]
    assert (bounds >= truth)[reached].all()
