"""Byte-pair encoding and decoding of text columns in batched numpy merge rounds.

The vocabulary file is a ``tokenizers`` JSON whose words end in a marker
(``</w>``) and whose split pattern never crosses white space. Encoding a text
is therefore encoding its white-space separated chunks, and each different chunk
of a batch is looked at once:

* chunks that a worker has encoded before come from a table of bounded size;
* the words of the others lie in one flat array of byte symbols;
* every round looks up the ranks of adjacent pairs by binary search over the
  sorted pair keys, takes the lowest rank of each word, and merges it;
* words without a known pair left leave the array; the ids of every text are
  then gathered from those of its chunks.

``round_trip(documents, definition)`` encodes and decodes whole tables in one
pass. Column functions: ``encoder(spark, definition)(text)`` gives the token ids and
``decoder(spark, definition)(ids)`` the text that the library's ``decode``
gives. Null texts encode to no ids, null ids decode to an empty text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

NO_RANK = np.int32(2**31 - 1)
#: Size in bytes of the texts that are encoded together; bounds the flat arrays.
BATCH_CHARS = 2_000_000
#: Ids of encoded chunks that a worker remembers before it starts anew.
KNOWN_IDS = 3_000_000

_SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")


def read_definition(spark: SparkSession, path: str) -> str:
    """Text of a vocabulary file in any storage that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    shifted = {b: 256 + i for i, b in enumerate(others)}
    return [chr(shifted.get(b, b)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not model.get("end_of_word_suffix") or len(steps) != 2 or spec["decoder"] is not None:
            raise ValueError("the vocabulary must have word ends, a split pattern and no decoder")
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        self.words_and_ends = regex.compile(steps[0]["pattern"]["Regex"] + "|\n")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        self.line_end = self.final[ord("\n")]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        self.product = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys = left * self.size + right
        self.rank_of = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank_of]
        # In a trained vocabulary a merge uses only symbols of earlier merges, so
        # all places of a word's best pair can be merged in the same round.
        made = np.full(self.size, -1)
        np.maximum.at(made, self.product, np.arange(len(pairs)))
        self.ordered = bool((np.maximum(made[left], made[right]) < np.arange(len(pairs))).all())
        self._forget()
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NO_RANK`` where the pair never merges."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of[at], NO_RANK)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        raw = np.frombuffer(b"".join(data), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(data)), lengths)
        last = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self.final[raw[last]]
        rank = np.full(len(symbols), NO_RANK)
        rank[:-1] = np.where(word[:-1] == word[1:], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_RANK
            if over.any():
                done_symbols.append(symbols[over])
                done_words.append(word[over])
                going = ~over
                symbols, word, rank, best = symbols[going], word[going], rank[going], best[going]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            if self.ordered:  # of overlapping pairs (x x x), every second one merges
                first = np.r_[True, np.diff(hits) != 1]
                run = hits[first][np.cumsum(first) - 1]
                hits = hits[(hits - run) % 2 == 0]
            else:
                hits = hits[np.r_[True, word[hits[1:]] != word[hits[:-1]]]]
            symbols[hits] = self.product[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            merged = hits - np.arange(len(hits))
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            rank[changed] = NO_RANK
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        if not done_symbols:
            return np.zeros(0, np.int32), lengths
        words_of = np.concatenate(done_words)
        return np.concatenate(done_symbols)[np.argsort(words_of, kind="stable")], np.bincount(words_of, minlength=len(data))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks without white space one after the other, and how many each has."""
        if self.special_parts is not None and any(map(self.special_parts.search, chunks)):
            return self._encode_with_special(chunks)
        text = "\n".join([*chunks, ""])
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
        ids, _ = self.encode_words(self.words_and_ends.findall(text.lower()))
        ends = np.flatnonzero(ids == self.line_end)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _encode_with_special(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same where special tokens may stand in a chunk; their text becomes one id."""
        pieces = [self.special_parts.split(c) for c in chunks]
        plain = [p if p not in self.special else "" for c in pieces for p in c]
        special = np.array([self.special.get(p, -1) for c in pieces for p in c], np.int32)
        saved, self.special_parts = self.special_parts, None
        try:
            ids, counts = self.encode_chunks(plain)
        finally:
            self.special_parts = saved
        at = np.flatnonzero(special >= 0)
        ids = np.insert(ids, np.cumsum(counts)[at], special[at])
        sizes = np.array([len(c) for c in pieces])
        return ids, np.add.reduceat(counts + (special >= 0), np.cumsum(sizes) - sizes)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _places(self, chunks: list[str]) -> np.ndarray:
        """Where the chunks stand among the known ones; new ones are encoded first."""
        if len(self.known_ids) > KNOWN_IDS:
            self._forget()
        new = [c for c in chunks if c not in self.known]
        if new:
            ids, counts = self.encode_chunks(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.known_ids, self.known_counts = np.concatenate([self.known_ids, ids]), np.concatenate([self.known_counts, counts])
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; chunks met before are not encoded again."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():  # no white space to the library
            split = pa.array([_SPACE.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        if not len(chunks):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        of = self._places(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())[chunks.indices.to_numpy()]
        ids, counts = self.known_ids, self.known_counts
        starts = np.cumsum(counts) - counts
        sizes = counts[of]
        ends = np.cumsum(sizes)
        flat = ids[np.repeat(starts[of] - (ends - sizes), sizes) + np.arange(ends[-1])]
        bounds = np.r_[0, ends][split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined as the library joins those of a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def loaded(definition: str) -> WordBpe:
    """The vocabulary, built once in each Python worker."""
    return WordBpe(definition)


def in_runs(texts: pa.Array, chars: int = BATCH_CHARS) -> Iterator[pa.Array]:
    """The texts in runs of about ``chars`` characters; a longer text comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        reached = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, reached + chars, "right")))
        yield texts[start:end]
        start = end


def encoder(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """Column function from a text to its token ids."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = loaded(shared.value)
        for column in texts:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(model.encode, in_runs(column))])

    return encode


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Every row of ``documents`` with the token ids of its ``text``, ``ids``, in place of the text.

    Unlike the column function, it hands rows on in runs of bounded size, and Spark
    keeps no texts until their ids come back.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    others = documents.drop("text")
    columns = others.columns

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(shared.value)
        for batch in batches:
            start = 0
            for texts in in_runs(batch["text"]):
                kept = batch.slice(start, len(texts)).select(columns)
                yield pa.RecordBatch.from_arrays([*kept.columns, model.encode(texts)], names=[*kept.schema.names, "ids"])
                start += len(texts)

    return documents.mapInArrow(convert, StructType([*others.schema, StructField("ids", ArrayType(IntegerType()))]))


def decoder(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """Column function from token ids to the decoded text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = loaded(shared.value)
        for column in lists:
            values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            yield pa.array([model.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return decode


def round_trip(documents: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row of ``documents``, which has ``doc_id`` and ``text``.

    One Python worker does both, and hands its rows on in runs of bounded size.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = loaded(shared.value)
        for batch in batches:
            start = 0
            for texts in in_runs(batch["text"]):
                lists = model.encode(texts)
                flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
                decoded = pa.array([model.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(texts)), lists, decoded], names=["doc_id", "ids", "decoded"])
                start += len(texts)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(convert, "doc_id long, ids array<int>, decoded string")
