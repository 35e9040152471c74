"""Groups of near-duplicate documents by MinHash bands and odd sketches.

Each document's set of five-word shingles gives 512 MinHash samples. Groups of
four of the first 128 are bands: documents that agree on a band are candidates,
which misses a pair at the threshold once in 200,000. All samples are folded into an
odd sketch, a bitmap in which each sample flips one bit. The number of bits that
differ between two sketches tells how many samples differ, and so sorts out
candidates far below the threshold. A second sketch, of the whole set, bounds how
many shingles differ. The rest are confirmed on their full sets.

Documents with equal sets are one class, so copies never meet in pairs. In a
band, classes are first compared with its smallest one only. What is left are
bands whose classes lie in different components; there, the classes outside the
band's most frequent component are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from gambit.llm.bpe import in_runs
from gambit.operators.components import connected
from gambit.llm.shingles import mixed, shingle_sets
from gambit.plans.workspace import run_dir, written

#: MinHash samples in all, those of the bands, and how many make a band.
SAMPLES, BANDED, BAND = 512, 128, 4
SKETCH_BITS = 2048
#: Two sketches of sets with similarity 0.75 differ in 227 bits, give or take 17.
MOST_FLIPS = 305
#: Classes of a band that are compared with as many others at once.
BLOCK = 256
_FACTORS = np.random.default_rng(7).integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
SIGNATURE = "doc_id long, n_shingles long, set_key long, set_sum long, bands array<long>, sketch array<long>, set_sketch array<long>"


def _long_lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.reshape(-1).view(np.int64)))


def odd_sketches(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A bitmap for each run of ``counts`` values, in which every value flips one bit."""
    cells = np.repeat(np.arange(len(counts)), counts) * SKETCH_BITS + (values % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(cells, minlength=len(counts) * SKETCH_BITS).reshape(-1, SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and keys, band keys and odd sketch of each text; no arrays for empty sets."""
    for batch in batches:
        start = 0
        for run in in_runs(batch["text"], 1_000_000):
            hashes, counts = shingle_sets(run.to_pylist())
            full = np.flatnonzero(counts)
            begins = (np.cumsum(counts) - counts)[full]
            samples = np.empty((len(full), SAMPLES), np.uint64)
            key, total = np.zeros((2, len(run)), np.uint64)
            if len(full):
                halves = (hashes >> np.uint64(32)).astype(np.uint32)
                ordered = np.empty_like(halves)
                for i, factor in enumerate(_FACTORS):
                    np.multiply(halves, factor, out=ordered)
                    samples[:, i] = np.minimum.reduceat(ordered, begins)
                key[full] = np.bitwise_xor.reduceat(hashes, begins)
                total[full] = np.add.reduceat(mixed(hashes + np.uint64(1)), begins)
            spread = mixed(samples + np.arange(SAMPLES, dtype=np.uint64))
            bands = np.zeros((len(full), BANDED // BAND), np.uint64)
            for i in range(BAND):
                bands = mixed(bands + spread[:, i:BANDED:BAND] + np.uint64(i))
            of_samples = odd_sketches(spread.ravel(), np.full(len(full), SAMPLES))
            of_sets = odd_sketches(hashes, counts[full])
            of_full = np.full(len(run), -1)
            of_full[full] = np.arange(len(full))
            take = pa.array(of_full, pa.int64(), mask=of_full < 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start : start + len(run)].cast(pa.int64()), pa.array(counts), pa.array(key.view(np.int64)), pa.array(total.view(np.int64)), _long_lists(bands).take(take), _long_lists(of_samples).take(take), _long_lists(of_sets).take(take)],
                names=["doc_id", "n_shingles", "set_key", "set_sum", "bands", "sketch", "set_sketch"],
            )
            start += len(run)


@F.arrow_udf(BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the full shingle sets of two texts have similarity 0.75 or more.

    Each different text of a batch is cut into shingles once.
    """
    texts = pa.concat_arrays([left.cast(pa.large_string()), right.cast(pa.large_string())]).dictionary_encode()
    sets: list[np.ndarray] = []
    for run in in_runs(texts.dictionary, 1_000_000):
        hashes, counts = shingle_sets(run.to_pylist())
        sets += np.split(hashes, np.cumsum(counts)[:-1])
    of = texts.indices.to_numpy()
    out = np.zeros(len(left), bool)
    for i, (a, b) in enumerate(zip(of[: len(left)], of[len(left) :])):
        common = np.intersect1d(sets[a], sets[b], assume_unique=True).size
        out[i] = common and 100 * common >= 75 * (sets[a].size + sets[b].size - common)
    return pa.array(out)


def _members(rows: pa.ListScalar) -> dict[str, np.ndarray]:
    """Columns of a block; lists become matrices."""
    block = rows.values
    columns = dict(zip([f.name for f in block.type], block.flatten()))
    return {n: c.flatten().to_numpy().reshape(len(block), -1) if pa.types.is_list(c.type) else c.to_numpy() for n, c in columns.items()}


def _likely_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of two blocks of a band whose components differ and whose sizes and sketches allow a link.

    A pair comes only from the first band that it shares.
    """
    for batch in batches:
        for band, main, left, right in zip(*(batch[c] for c in ("band", "main", "left", "right"))):
            a, b = _members(left), _members(right)
            n_a, n_b = a["n_shingles"][:, None], b["n_shingles"]
            once = (b["root"] == main.as_py()) | (a["doc_id"][:, None] > b["doc_id"])
            fits = (a["root"][:, None] != b["root"]) & once & (100 * np.minimum(n_a, n_b) >= 75 * np.maximum(n_a, n_b))
            flips = np.zeros(fits.shape, np.int32)
            for of_a, of_b in zip(a["sketch"].T, b["sketch"].T):
                flips += np.bitwise_count((of_a[:, None] ^ of_b).view(np.uint64))
            i, j = np.nonzero(fits & (flips <= MOST_FLIPS))
            # Of sets with similarity 0.75, a seventh of all elements at most are in one only, and each flips one bit at most.
            apart = np.bitwise_count((a["set_sketch"][i] ^ b["set_sketch"][j]).view(np.uint64)).sum(1, dtype=np.int64)
            near = 7 * apart <= a["n_shingles"][i] + b["n_shingles"][j]
            i, j = i[near], j[near]
            shared = a["bands"][i] == b["bands"][j]
            first = a["bands"][i, shared.argmax(1)] == band.as_py() if len(i) else np.zeros(0, bool)
            x, y = a["doc_id"][i[first]], b["doc_id"][j[first]]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], names=["a", "b"])


def _across_components(open_rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Likely pairs ``(a, b)`` of bands whose classes lie in several components.

    Classes outside the band's ``main`` component meet all others, in blocks of
    about ``BLOCK`` classes, so a large band is spread over many tasks.
    """
    sizes = open_rows.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = open_rows.join(sizes, "band").join(classes.select("doc_id", "n_shingles", "bands", "sketch", "set_sketch"), "doc_id")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    block = F.collect_list(F.struct("doc_id", "root", "n_shingles", "bands", "sketch", "set_sketch"))
    left = rows.where("root <> main").groupBy("band", "main", "block").agg(block.alias("left")).drop("block")
    right = rows.groupBy("band", "block").agg(block.alias("right")).drop("block")
    return left.join(right, "band").mapInArrow(_likely_in_blocks, "a long, b long")


def _confirmed(likely: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    spark = likely.sparkSession
    likely = written(likely, run_dir(spark, "near-pairs"))
    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    with_texts = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return written(with_texts.where(similar("text_a", "text_b")).select("a", "b"), run_dir(spark, "near-links"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Reads ``doc_id`` and ``text`` only. ``component_id`` is the smallest id reachable
    over links, the row's own included, and only the row with that id is kept.
    Documents without words, and rows without an id, are linked with nothing and
    kept. Rows that repeat an id share its component. Empty tables give empty results.
    """
    spark = documents.sparkSession
    signed = written(documents.select("doc_id", "text").mapInArrow(signatures, SIGNATURE), run_dir(spark, "near-signatures"))
    set_key = ["set_key", "set_sum", "n_shingles"]
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*set_key).agg(F.min("doc_id").alias("class_id"))
    sets = written(sets, run_dir(spark, "near-classes"))
    classes = signed.join(sets.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    placed = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    members = written(placed.join(shared.select("band", "first"), "band"), run_dir(spark, "near-bands"))

    a, b = (classes.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab")
    flips = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, n) -> s + n)")
    sizes = 100 * F.least("n_a", "n_b") >= 75 * F.greatest("n_a", "n_b")

    def linked(pairs: DataFrame) -> DataFrame:
        return _confirmed(pairs.join(a, "a").join(b, "b").where(sizes & (flips <= MOST_FLIPS)).select("a", "b"), documents)

    def rooted(roots: DataFrame) -> DataFrame:
        found = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        return found.select("band", "doc_id", "first", F.coalesce("root", "doc_id").alias("root"))

    # One pair for each class joins most of a group; then the firsts of other bands are met only where still apart.
    met = members.where("doc_id <> first").groupBy(F.col("doc_id").alias("a")).agg(F.min("first").alias("b"))
    links = linked(met)
    placed = written(rooted(connected(links)), run_dir(spark, "near-roots"))
    firsts = placed.where("doc_id = first").select("band", F.col("root").alias("first_root"))
    apart = placed.join(firsts, "band").where("root <> first_root").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    apart = written(apart.distinct().join(met, ["a", "b"], "left_anti"), run_dir(spark, "near-apart"))
    links = links.union(linked(apart))

    placed = rooted(connected(links)).drop("first")
    per_root = placed.groupBy("band", "root").count()
    split = per_root.groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n")).where("n > 1")
    open_rows = written(placed.join(split.select("band", "main"), "band"), run_dir(spark, "near-open"))
    rest = _across_components(open_rows, classes).join(met.union(apart), ["a", "b"], "left_anti")
    roots = connected(links.union(_confirmed(rest, documents)))

    by_set = sets.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    by_set = by_set.select(*set_key, F.coalesce("root", "class_id").alias("component_id"))
    out = signed.select("doc_id", *set_key).join(by_set, set_key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
