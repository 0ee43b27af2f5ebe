"""Hard negatives against scoring every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from salarium.llm import hard_negatives
from salarium.llm.hard_negatives import mine_hard_negatives, segment_summaries

SCHEMA = "vec_id long, embedding array<double>, label int, score string, slot int"


def brute_force(rows, is_anchor):
    whole = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole.setdefault((vec_id, label, tuple(math.floor(256 * x) for x in vector)))
    found = set()
    for anchor, label, vector in whole:
        if not is_anchor(anchor):
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), vec_id, lab) for vec_id, lab, other in whole if vec_id != anchor
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)}
    return found


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 12)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 10))
    rows = [(i, (centres[i % 6] + draw.normal(size=10) * 0.8).tolist(), int(draw.integers(4)), "x", 1) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 4, "x", 1) for i in range(40)]  # copies of one vector: ties
    rows += rows[:5] + rows[20:25]  # repeated rows
    rows += [(None, [1.0] * 10, 1, "x", 1), (2000, None, 1, "x", 1), (2010, [1.0] * 10, None, "x", 1)]
    rows += [(2020, [math.nan] * 10, 1, "x", 1), (2030, [None] * 10, 1, "x", 1), (2040, [math.inf] * 10, 1, "x", 1)]
    rows += [(2050, [0.5, 0.5], 1, "x", 1), (2060, [], 2, "x", 1), (2070, [0.0] * 10, 77, "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 200 and len(got) == len({tuple(row) for row in got})
    assert {tuple(row) for row in got} == brute_force(rows, lambda vec_id: vec_id % 10 == 0)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_segment_bounds_hold():
    a, b = np.random.default_rng(1).integers(-300, 300, (2, 50, 37)).astype(float)
    exact = a @ b.T
    widths = []
    for segments in (1, 4, 16, 37):
        (mean, deviation), (mean2, deviation2) = segment_summaries(a, segments), segment_summaries(b, segments)
        middle, spread = mean @ mean2.T, deviation @ deviation2.T
        assert (abs(exact - middle) <= spread + 1e-6).all()
        widths.append(spread.mean())
    assert widths == sorted(widths, reverse=True)
