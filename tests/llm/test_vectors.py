"""Vector search and hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from gambit.llm import hard_negatives, nearest_neighbours

ROWS = "id long, vector array<float>, label int, shard string, rank int, payload string"
NAN, INF = float("nan"), float("inf")


def table(spark, vectors, labels, odd=True):
    """Rows with clashing column names; the odd ones take no part, the repeated one counts once."""
    rows = [(i, [float(x) for x in v], int(label), "x", 1, "y") for i, (v, label) in enumerate(zip(vectors, labels))]
    if odd:
        last = [1.0] * len(vectors[0])
        bad = [None, [], last[1:], [NAN, *last[1:]], [-INF, *last[1:]], [None, *last[1:]]]
        rows += [(10_000 + 100 * i, v, 1, "x", 1, "y") for i, v in enumerate(bad)] + [(None, last, 1, None, None, None), rows[7]]
    return spark.createDataFrame(rows, ROWS)


def grouped(rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of different lengths around ten directions, a third of them one and the same."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 10, rows)
    vectors = (rng.normal(size=(10, 16))[labels] + 0.4 * rng.normal(size=(rows, 16))) * rng.uniform(0.1, 3, (rows, 1))
    vectors[rng.random(rows) < 0.33] = vectors[3]
    return vectors.astype(np.float32), labels


def test_nearest_finds_nine_of_ten_with_exact_scores_and_ties(spark, scratch_dir):
    vectors, labels = grouped(4000, 1)
    vectors[50] = 0
    df = table(spark, vectors, labels)
    index = nearest_neighbours.build_index(df, "id", "vector", 5, scratch_dir)
    assert index.count() > 1
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours.nearest(index, df.where("id % 50 = 0"), "id", "vector", 5).collect()}
    exact = vectors.astype(np.float64)
    lengths = np.linalg.norm(exact, axis=1)
    right = total = 0
    for q in range(0, 4000, 50):
        if q == 50:  # a vector of zeros has no direction
            continue
        with np.errstate(invalid="ignore"):
            cosines = exact @ exact[q] / lengths / lengths[q]
        others = [i for i in range(4000) if i not in (q, 50)]
        best = sorted(others, key=lambda i: (-round(cosines[i], 12), i))[:5]
        for rank, i in enumerate(best, 1):
            found, score = got.pop((q, rank))
            assert score == pytest.approx(cosines[found], abs=1e-12)
            right, total = right + (found == i), total + 1
    assert not got and right >= 0.9 * total


def test_few_or_no_vectors(spark, scratch_dir):
    few = table(spark, np.eye(3, dtype=np.float32), [0, 1, 2], odd=False)
    for n, want in ((3, 2), (1, 0), (0, 0)):
        rows = few.where(f"id < {n}")
        index = nearest_neighbours.build_index(rows, "id", "vector", 5, f"{scratch_dir}/graphs-{n}")
        assert nearest_neighbours.nearest(index, rows.where("id = 0"), "id", "vector", 5).count() == want
        assert hard_negatives.mine_negatives(rows, "id = 0", f"{scratch_dir}/negatives-{n}").count() == 0


def negatives_by_brute_force(vectors, labels, every):
    codes = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    for a in range(0, len(codes), every):
        scores = codes @ codes[a]
        order = np.lexsort((np.arange(len(codes)), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            yield from ((a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:5], 1))


def test_negatives_equal_brute_force(spark, scratch_dir):
    vectors, labels = grouped(3000, 2)
    vectors[100] = 0.001  # all components become zero
    got = hard_negatives.mine_negatives(table(spark, vectors, labels), "id % 100 = 0", scratch_dir)
    want = set(negatives_by_brute_force(vectors, labels, 100))
    assert len(want) > 100 and {tuple(r) for r in got.collect()} == want


def test_bounds_hold_and_pass_over_distant_windows():
    vectors, labels = grouped(3000, 3)
    codes = hard_negatives.quantised(vectors)
    references = codes[:16] / np.linalg.norm(codes[:16], axis=1, keepdims=True)
    angles = hard_negatives.angles(codes, references)
    order = np.lexsort((angles.min(1), angles.argmin(1), labels))
    windows = hard_negatives.Windows(order, labels[order], codes[order], angles[order])
    low, high = windows.bounds(codes[:50], angles[:50])
    scores = hard_negatives.scores(codes[:50], codes[order])
    assert (np.minimum.reduceat(scores, windows.starts, axis=1) >= low).all() and (np.maximum.reduceat(scores, windows.starts, axis=1) <= high).all()
    own = (codes[:50] ** 2).sum(1)
    assert (high < 0.8 * own[:, None]).mean() > 0.2


def test_large_components_score_exactly():
    left, right = np.full((1, 2), 2.0**30), np.array([[2.0**30, 1.0]])
    assert hard_negatives.scores(left, right)[0, 0] == 2**60 + 2**30
    with pytest.raises(OverflowError):
        hard_negatives.scores(left * 2.0**10, right)
