"""Nearest vectors by cosine, searched in one small-world graph per shard.

The rows are dealt over shards by the hash of their id, and a task links the
vectors of a shard into a hierarchical navigable small world. Its nodes stand in
a random order, and layer ``l`` holds the first ``n / 16**l`` of them, so a graph
is stored as one flat array of neighbours. A search descends the layers to a
near node, then walks the lowest layer, always keeping the best nodes seen.
Walks of many queries advance together in numpy.

``build_index`` writes the shards; ``nearest`` searches all of them and merges
their results. The graphs only choose candidates: scores are cosines in double
precision on the vectors as given, and ties go to the smaller id. The graphs may
miss a neighbour; the tests measure how many are found.
"""

from __future__ import annotations

from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gambit.llm.vector_shards import matrix, search_shards, shard_count, usable
from gambit.plans.workspace import written

LAYER_RATIO, DEGREE, UPPER_DEGREE = 16, 32, 16
#: Best nodes that a walk keeps, while linking and while searching, and those it visits at a time.
LINK_WIDTH, SEARCH_WIDTH, VISITED_TOGETHER = 48, 128, 4


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def top(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of each row, best first."""
    if scores.shape[1] > count:
        part = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        ids, scores = np.take_along_axis(ids, part, 1), np.take_along_axis(scores, part, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class SmallWorld:
    """Layers of linked unit vectors; a missing link is -1."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray | None = None):
        self.vectors = vectors
        self.sizes = [len(vectors)]
        while self.sizes[-1] > LAYER_RATIO:
            self.sizes.append(self.sizes[-1] // LAYER_RATIO)
        self.layers: list[np.ndarray] = [np.zeros((0, DEGREE), np.int32)] * len(self.sizes)
        at = 0
        for layer in reversed(range(len(self.sizes))):
            shape = self.sizes[layer], UPPER_DEGREE if layer else DEGREE
            if neighbours is None:
                self.layers[layer] = np.full(shape, -1, np.int32)
                self._link(layer)
            else:
                self.layers[layer] = neighbours[at : at + shape[0] * shape[1]].reshape(shape)
                at += shape[0] * shape[1]

    @property
    def neighbours(self) -> np.ndarray:
        """The links of all layers, highest first, in one array."""
        return np.concatenate([layer.ravel() for layer in reversed(self.layers)])

    def entries(self, queries: np.ndarray, above: int) -> np.ndarray:
        """A node near each query, found in the layers above ``above``."""
        at = np.zeros(len(queries), np.int64)
        for layer in range(len(self.sizes) - 1, above, -1):
            at = self.walk(layer, queries, at, 8)[0][:, 0]
        return at

    def walk(self, layer: int, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nodes nearest to each query with their cosines, best first; -1 fills up."""
        links, rows = self.layers[layer], np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for missing links
        seen[:, -1] = seen[rows, entries] = True
        ids = np.full((len(queries), width), -1)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        ids[:, 0], scores[:, 0] = entries, np.einsum("qd,qd->q", self.vectors[entries], queries)
        fresh = ids >= 0
        while len(rows):
            best = np.argsort(np.where(fresh[rows], -scores[rows], np.inf), axis=1, kind="stable")[:, :VISITED_TOGETHER]
            going = fresh[rows[:, None], best]
            nodes = np.where(going, ids[rows[:, None], best], -1)
            fresh[rows[:, None], best] = False
            near = np.where((nodes >= 0)[:, :, None], links[nodes], -1).reshape(len(rows), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            found = np.einsum("qnd,qd->qn", self.vectors[near], queries[rows], optimize=True)
            found[near < 0] = -np.inf
            all_ids, all_scores = np.concatenate([ids[rows], near], 1), np.concatenate([scores[rows], found], 1)
            all_fresh = np.concatenate([fresh[rows], near >= 0], 1)
            kept = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
            ids[rows], scores[rows], fresh[rows] = (np.take_along_axis(x, kept, 1) for x in (all_ids, all_scores, all_fresh))
            rows = rows[fresh[rows].any(1)]
        return top(ids, scores, width)

    def _link(self, layer: int) -> None:
        """Insert the nodes of a layer in growing groups, each linked to earlier nodes and to the group."""
        links, size = self.layers[layer], self.sizes[layer]
        most = max(64, min(1024, 2**26 // size))
        start = 0
        while start < size:
            end = min(size, start + max(64, min(start, most)))
            new = self.vectors[start:end]
            among = new @ new.T
            np.fill_diagonal(among, -np.inf)
            ids, scores = top(np.broadcast_to(np.arange(start, end), among.shape), among, LINK_WIDTH)
            if start:
                entries = self.entries(new, layer)
                old_ids, old_scores = self.walk(layer, new, np.where(entries < start, entries, 0), LINK_WIDTH)
                ids, scores = np.concatenate([ids, old_ids], 1), np.concatenate([scores, old_scores], 1)
            ids, scores = top(np.where(scores > -np.inf, ids, -1), scores, LINK_WIDTH)
            links[start:end] = self._spread(ids, scores, links.shape[1])
            self._link_back(links, start, end)
            start = end

    def _link_back(self, links: np.ndarray, start: int, end: int) -> None:
        """Offer the new nodes as neighbours to those they chose."""
        sources, targets = np.repeat(np.arange(start, end), links.shape[1]), links[start:end].ravel()
        there = targets >= 0
        sources, targets = sources[there], targets[there]
        scores = np.einsum("nd,nd->n", self.vectors[sources], self.vectors[targets])
        order = np.lexsort((-scores, targets))
        sources, targets, scores = sources[order], targets[order], scores[order]
        first = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]])[: len(targets)]
        place = np.arange(len(targets)) - np.repeat(first, np.diff(np.r_[first, len(targets)]))
        near = place < links.shape[1]
        nodes = targets[first]
        offered = np.full((len(nodes), links.shape[1]), -1)
        offered[np.searchsorted(nodes, targets[near]), place[near]] = sources[near]
        for at in range(0, len(nodes), 1024):
            these = nodes[at : at + 1024]
            ids = np.concatenate([links[these], offered[at : at + 1024]], 1)
            scores = np.einsum("qnd,qd->qn", self.vectors[ids], self.vectors[these], optimize=True)
            scores[ids < 0] = -np.inf
            links[these] = self._spread(*top(ids, scores, ids.shape[1]), links.shape[1])

    def _spread(self, ids: np.ndarray, scores: np.ndarray, degree: int) -> np.ndarray:
        """Choose neighbours in different directions, then the nearest of the others.

        A candidate is passed over if a chosen one is nearer to it than the node is.
        """
        ids = ids.copy()
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = self.vectors[ids]
        among = near @ near.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            chosen[:, k] = (ids[:, k] >= 0) & ~((among[:, k, :k] > scores[:, k, None]) & chosen[:, :k]).any(1)
        order = np.argsort(np.where(ids < 0, 2, ~chosen), axis=1, kind="stable")[:, :degree]
        picked = np.take_along_axis(ids, order, 1)
        return np.pad(picked, ((0, 0), (0, degree - picked.shape[1])), constant_values=-1)


def _vectors(rows: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    named = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return usable(named, F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))


def build_index(rows: DataFrame, key: str, vector: str, neighbours: int, path: str) -> DataFrame:
    """Write the graphs of ``rows`` to ``path``, and return them read back.

    Rows without an id or with a vector that is null, zero, not finite or not of
    the most common length take no part. Equal vectors are one node with the
    smallest ids, as many as a search for ``neighbours`` can return. A row that
    repeats id and vector counts once.
    """
    fit, count = _vectors(rows, key, vector)
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = fit.distinct().withColumn("copy", smallest).where(F.col("copy") <= neighbours + 1)
    nodes = copies.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))

    def build(group: pa.Table) -> pa.Table:
        held = group["ids"].to_pylist()
        order = np.argsort([ids[0] for ids in held], kind="stable")[np.random.default_rng(0).permutation(len(held))]
        copies = np.array([len(held[i]) for i in order])
        ids = np.array([held[i] + [0] * (neighbours + 1 - len(held[i])) for i in order])
        kind = np.float32 if pa.types.is_float32(group["vector"].type.value_type) else np.float64
        vectors = matrix(group["vector"].combine_chunks(), kind)[order]
        data = BytesIO()
        np.savez(data, ids=ids, copies=copies, vectors=vectors, neighbours=SmallWorld(unit(vectors)).neighbours)
        return pa.table({"shard": group["shard"][:1].cast(pa.int32()), "payload": pa.array([data.getvalue()], pa.binary())})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shard_count(count))).cast("int"))
    return written(dealt.groupBy("shard").applyInArrow(build, "shard int, payload binary"), path)


def nearest(index: DataFrame, queries: DataFrame, key: str, vector: str, neighbours: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of the vectors nearest to each query, which is not its own neighbour.

    ``neighbours`` must not exceed that of the index. Queries are subject to the
    same conditions as the rows of the index.
    """

    def load(payload: bytes) -> tuple:
        with np.load(BytesIO(payload)) as data:
            vectors = data["vectors"]
            return SmallWorld(unit(vectors), data["neighbours"]), vectors, data["ids"], data["copies"]

    def search(loaded: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        world, vectors, ids, copies = loaded
        own, wanted = batch["id"].to_numpy(), matrix(batch["vector"], np.float64)
        directions = unit(wanted)
        nodes, _ = world.walk(0, directions, world.entries(directions, 0), SEARCH_WIDTH)
        near = vectors[nodes].astype(np.float64)
        lengths = np.sqrt(np.einsum("qnd,qnd->qn", near, near) * np.einsum("qd,qd->q", wanted, wanted)[:, None])
        scores = np.where(nodes < 0, -np.inf, np.einsum("qnd,qd->qn", near, wanted) / lengths)
        best = np.lexsort((ids[nodes, 0], -scores))[:, : neighbours + 1]
        nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
        there = (nodes >= 0)[:, :, None] & (np.arange(ids.shape[1]) < copies[nodes][:, :, None]) & (ids[nodes] != own[:, None, None])
        query, node, copy = np.nonzero(there)
        return pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(ids[nodes[query, node], copy]), pa.array(scores[query, node])], names=["query_id", "vec_id", "score"])

    fit, _ = _vectors(queries, key, vector)
    found = search_shards(index, fit.distinct(), load, search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
