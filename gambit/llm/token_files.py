"""Token ids of documents in fixed-width bit-packed blocks.

An id takes as many bits as the largest id of the vocabulary needs. Documents
stand in ascending id order over numbered shards; a block holds consecutive
documents, each starting at a byte boundary, with the token count of each, so
any document can be unpacked alone and a block at once with numpy. Blocks are
rows of a Parquet table, which any storage that Spark knows can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gambit.llm.bpe import WordBpe, in_runs

BLOCK_TOKENS = 1 << 20
#: A control character that is a word of its own, and how many chunks one library call joins with it.
MARK, JOINED = "\x01", 20_000
#: Characters of the texts that are encoded together; bounds the memory of a task.
RUN_CHARS = 4_000_000
PACKED = "shard int, doc_id long, n_tokens long, packed binary"
BLOCK = "shard int, start long, bits int, doc_ids array<long>, counts array<long>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` wrote."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    return (flags.reshape(count, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32)


class LibraryEncoder(WordBpe):
    """Batches of texts whose different chunks the ``tokenizers`` library encodes."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text. Words end at punctuation anyway; cut off before it, fewer chunks differ."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        return super().encode(pc.replace_substring_regex(texts, r"([A-Za-z])([.,])(\s)", r"\1 \2\3"))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many chunks are one call's text, each followed by a word that none of them holds."""
        if any(MARK in c for c in chunks):
            ids = [e.ids for e in self.library.encode_batch_fast(chunks, add_special_tokens=False)]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((i for e in ids for i in e), np.int32, counts.sum()), counts
        ids = np.concatenate([self._joined(chunks[i : i + JOINED]) for i in range(0, len(chunks), JOINED)])
        ends = np.flatnonzero(ids == self.final[ord(MARK)])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _joined(self, chunks: list[str]) -> np.ndarray:
        text = f" {MARK} ".join([*chunks, ""])
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> LibraryEncoder:
    """The encoder, built once in each Python worker."""
    return LibraryEncoder(definition)


def write_token_blocks(documents: DataFrame, definition: str, end_id: int, path: str, shards: int) -> None:
    """Encode ``text`` and write the blocks of all documents to ``path``.

    ``end_id`` closes every document. Null texts count as empty, rows without a
    ``doc_id`` come first, rows that repeat an id stand one after the other.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    bits = int(WordBpe(definition).size - 1).bit_length()
    bounds = sorted(set(documents.approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.2 / shards) if shards > 1 else []))
    shard = F.lit(0)
    if bounds:
        limits = F.array(*[F.lit(int(b)) for b in bounds])
        shard = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(limits, lambda b: b < F.col("doc_id"))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = library_encoder(shared.value)
        for batch in batches:
            start = 0
            for run in in_runs(batch["text"], RUN_CHARS):
                lists = model.encode(run)
                flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                packed = [pack(np.append(flat[a:b], end_id), bits) for a, b in zip(ends[:-1], ends[1:])]
                columns = [batch[c][start : start + len(run)] for c in ("shard", "doc_id")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(ends) + 1, pa.int64()), pa.array(packed, pa.binary())], names=["shard", "doc_id", "n_tokens", "packed"])
                start += len(run)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, held = 0, []

        def block() -> pa.RecordBatch:
            shard, ids, counts, packed = zip(*held)
            return pa.RecordBatch.from_pylist(
                [{"shard": shard[0], "start": start, "bits": bits, "doc_ids": ids, "counts": counts, "payload": b"".join(packed)}],
                schema=pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("payload", pa.binary())]),
            )

        tokens = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                tokens += row[2]
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    start, tokens, held = start + tokens, 0, []
        if held:
            yield block()

    rows = documents.select(shard.cast("int").alias("shard"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = rows.mapInArrow(encode, PACKED)
    ordered = packed.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids, ids_crc32)`` of every document in the blocks at ``path``.

    ``start`` counts the ids of all documents before it. The checksum covers the
    ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["counts"])
                sizes = (counts * block["bits"] + 7) // 8
                ends = np.cumsum(sizes)
                ids = [unpack(block["payload"][e - s : e], n, block["bits"]) for e, s, n in zip(ends, sizes, counts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["shard"]] * len(ids), pa.int32()),
                        pa.array(block["doc_ids"], pa.int64()),
                        pa.array(block["start"] + np.cumsum(counts) - counts),
                        pa.array(counts, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(np.concatenate(ids).view(np.int32))),
                        pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                    ],
                    names=["shard", "doc_id", "at", "n_tokens", "ids", "ids_crc32"],
                )

    stored = spark.read.schema(BLOCK).parquet(path)
    totals = stored.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).collect()
    before, bases = 0, []
    for shard, n in sorted(totals):
        bases.append((shard, before))
        before += n
    base = F.broadcast(spark.createDataFrame(bases, "shard int, base long"))  # a row for each shard
    found = stored.mapInArrow(documents, "shard int, doc_id long, at long, n_tokens long, ids array<int>, ids_crc32 long")
    return found.join(base, "shard").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids", "ids_crc32")
