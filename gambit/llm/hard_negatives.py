"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are integer inner products of vectors quantised to 1/256. The nearest rows
of an anchor's own label are its positives; a hard negative of a positive scores
between a least share of the positive's score and that score.

Every row is stored with its angles to common reference directions. The angle
between two vectors is at least the difference and at most the sum of their
angles to any direction, so for a window of rows with similar angles the cosines
lie in an interval. Times the lengths, rounded outwards, this bounds the scores,
and only windows whose bounds overlap the wanted range are scored. Nothing is
missed; how much is passed over depends on how far the vectors lie in groups.
"""

from __future__ import annotations

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.llm.vector_shards import matrix, search_shards, shard_count, usable
from gambit.plans.workspace import written

STEPS, REFERENCES, WINDOW_ROWS = 256, 16, 256
#: Angles are stored in single precision, which is exact to less than this.
ANGLE_ERROR = 1e-5
NONE, MOST = np.int64(-(2**63)), np.int64(2**63 - 1)
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def quantised(vectors: np.ndarray) -> np.ndarray:
    """Whole-numbered components as doubles."""
    return np.floor(vectors * STEPS)


def angles(codes: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference direction; a right angle for a row of zeros."""
    lengths = np.linalg.norm(codes, axis=1, keepdims=True)
    return np.arccos(np.clip(codes @ references.T / np.maximum(lengths, 1), -1, 1)).astype(np.float32)


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products. Sums of doubles are exact up to 2**53, integers up to 2**63."""
    most = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if most < 2**53:
        return (left @ right.T).astype(np.int64)
    if most < 2**63:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError("scores do not fit into 64 bits")


class Windows:
    """Rows of a shard in windows of one label and similar angles, with bounds for their scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, angles: np.ndarray):
        self.ids, self.codes = ids, codes
        new = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        ends = np.r_[new[1:], len(labels)]
        self.starts = np.concatenate([np.arange(a, b, WINDOW_ROWS) for a, b in zip(new, ends)])
        self.ends = np.r_[self.starts[1:], len(labels)]
        self.labels = labels[self.starts]
        lengths = np.linalg.norm(codes, axis=1)
        self.shortest, self.longest = (f.reduceat(lengths, self.starts) for f in (np.minimum, np.maximum))
        self.least, self.most = (f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum))

    def bounds(self, codes: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that a row of each window can have with each anchor."""
        apart, together = np.zeros((len(codes), len(self.starts))), np.full((len(codes), len(self.starts)), np.pi)
        for k in range(angles.shape[1]):
            angle = angles[:, k, None].astype(np.float64)
            apart = np.maximum(apart, np.maximum(self.least[:, k] - angle, angle - self.most[:, k]) - ANGLE_ERROR)
            together = np.minimum(together, angle + self.most[:, k] + ANGLE_ERROR)
        length = np.linalg.norm(codes, axis=1)[:, None]
        low, high = np.cos(together), np.cos(apart)
        slack = 1 + 1e-9 * length * self.longest
        return (
            length * low * np.where(low > 0, self.shortest, self.longest) - slack,
            length * high * np.where(high > 0, self.longest, self.shortest) + slack,
        )

    def best(self, anchors: np.ndarray, codes: np.ndarray, angles: np.ndarray, labelled: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and range of scores, the ``count`` best rows in the range: ids and scores, best first.

        ``labelled`` says which windows have a fitting label. Ties go to the
        smaller id, and a score of ``NONE`` means that there is no such row.
        """
        shape = (*lows.shape, count)
        best_ids, best = np.full(shape, MOST), np.full(shape, NONE)
        least, most = self.bounds(codes, angles)
        overlap = labelled & (most >= lows.min(1)[:, None]) & (least <= highs.max(1)[:, None])
        for w in np.flatnonzero(overlap.any(0)):
            rows = np.flatnonzero(overlap[:, w] & (most[:, w] >= best[:, :, -1].min(1)))
            if not len(rows):
                continue
            here = slice(self.starts[w], self.ends[w])
            found, ids = scores(codes[rows], self.codes[here]), self.ids[here]
            for k in range(lows.shape[1]):
                fits = (found >= lows[rows, k, None]) & (found <= highs[rows, k, None]) & (found >= best[rows, k, -1:]) & (ids != anchors[rows, None])
                some = fits.any(1)
                at = rows[some]
                all_scores = np.concatenate([best[at, k], np.where(fits[some], found[some], NONE)], 1)
                all_ids = np.concatenate([best_ids[at, k], np.broadcast_to(ids, (len(at), len(ids)))], 1)
                order = np.lexsort((all_ids, ~all_scores))[:, :count]  # ~x falls as x rises, without overflow
                best[at, k], best_ids[at, k] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        return best_ids, best


def _search(references: np.ndarray, same_label: bool, least_percent: int, count: int) -> Callable:
    """Search of a shard for positives (``same_label``) or for the negatives of given positives."""

    def search(windows: Windows, batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
        codes = quantised(matrix(batch["vector"], np.float64))
        positives = [[{"id": None, "score": None}]] * len(batch) if same_label else batch["positives"].to_pylist()
        width = max(map(len, positives))
        lows, highs = np.full((len(batch), width), MOST), np.full((len(batch), width), NONE)  # an empty range
        for row, of_row in enumerate(positives):
            for k, positive in enumerate(of_row):
                high = positive["score"]
                lows[row, k], highs[row, k] = (NONE + 1, MOST) if same_label else (-(-high * least_percent // 100), high)
        fitting = (labels[:, None] == windows.labels) == same_label
        ids, found = windows.best(anchors, codes, angles(codes, references), fitting, lows, highs, count)
        row, k, place = np.nonzero(found != NONE)
        chosen = [positives[i][j] for i, j in zip(row, k)]
        columns = [anchors[row], [p["id"] for p in chosen], [p["score"] for p in chosen], ids[row, k, place], found[row, k, place]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return search


def _load(payload: bytes) -> Windows:
    with np.load(BytesIO(payload)) as data:
        return Windows(data["ids"], data["labels"], data["codes"].astype(np.float64), data["angles"])


def mine_negatives(rows: DataFrame, is_anchor: str, path: str, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Hard negatives of the rows ``(id, label, vector)`` for which the SQL condition ``is_anchor`` holds.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``:
    for each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score at least ``least_percent``
    of the positive's score and at most as much. Ties go to the smaller id.

    Rows with a null, or whose vector is not finite or not of the most common
    length, take no part; repeated rows count once. Shards and positives are
    written below ``path``.
    """
    fit, count = usable(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector"), F.col("id").isNotNull() & F.col("label").isNotNull())
    fit = fit.distinct()
    chosen = fit.orderBy(F.xxhash64("id"), "id").limit(REFERENCES).select("vector").collect()
    directions = quantised(np.array([r.vector for r in chosen] or [[]], np.float64))
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1)

    def build(group: pa.Table) -> pa.Table:
        codes = quantised(matrix(group["vector"].combine_chunks(), np.float64))
        ids, labels, to = group["id"].to_numpy(), group["label"].to_numpy(), angles(codes, directions)
        nearest = to.argmin(1)
        order = np.lexsort((ids, to.min(1), nearest, labels))
        small = np.abs(codes).max() < 2**31
        data = BytesIO()
        np.savez(data, ids=ids[order], labels=labels[order], codes=codes[order].astype(np.int32 if small else np.float64), angles=to[order])
        return pa.table({"shard": group["shard"][:1].cast(pa.int32()), "payload": pa.array([data.getvalue()], pa.binary())})

    dealt = fit.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shard_count(count))).cast("int"))
    shards = written(dealt.groupBy("shard").applyInArrow(build, "shard int, payload binary"), f"{path}/shards")
    anchors = fit.where(is_anchor)

    def ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)

    near = ranked(search_shards(shards, anchors, _load, _search(directions, True, 0, positives), FOUND), positives, "anchor_id")
    of_anchor = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    known = written(anchors.join(of_anchor, "id"), f"{path}/positives")
    found = search_shards(shards, known, _load, _search(directions, False, least_percent, negatives), FOUND)
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
