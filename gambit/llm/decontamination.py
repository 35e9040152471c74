"""Find training documents that hold test items, edited copies included.

An edit lowers the alignment score of a copy and breaks at most two pairs of
neighbouring words, so every copy that scores enough still holds a known number
of the item's word pairs, close to one diagonal. Where a document holds that many,
the item is aligned with the words around them (Smith-Waterman). Of each item, the
pairs that most items share are left out, and the number is lowered by as many.
Test items are taken in blocks of bounded size; each block is held against all
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gambit.llm import licences

#: Items with fewer words are not looked for: ordinary texts are full of them.
LEAST_WORDS = 3
#: Scripts written without spaces: Thai to Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
#: Alignment score of a leak; an exact copy of the item has 1.
LEAK = 0.6
#: Characters of test items that are held at once.
BLOCK_CHARS = 20_000_000
LEAKS = StructType().add("doc_id", "long").add("item_id", "long").add("score", "double").add("first_word", "long").add("last_word", "long")


def words_of(text: str) -> list[bytes]:
    """Words of a text; in scripts without spaces, every character is one."""
    return licences.words_of(text if text.isascii() else _UNSPACED.sub(r" \1 ", text))


class ItemIndex:
    """Word pairs of test items, and how many of them a copy scoring ``least`` must hold.

    A copy loses at most ``(1 - least) * n`` of the score of ``n`` words. An inserted
    word costs 0.5 and breaks one pair; a missing or replaced one costs 1.5 and breaks
    two. Items so short that no pair need be left are known by their single words.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], least: float):
        self.items, self.least = items, least
        self.known = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
        grams, needed = [], []
        for _, words in items:
            left = len(words) - 1 - self.inserted(len(words))
            pairs, singles = self.gram_places(words)
            grams.append(pairs if left > 0 else singles)
            needed.append(left if left > 0 else max(1, math.ceil(least * len(words) - 1e-9)))
        shared = Counter(key for keys, _ in grams for key in set(keys.tolist()))
        found = []
        for number, (keys, at) in enumerate(grams):
            left_out = needed[number] // 3
            needed[number] -= left_out
            rarest = sorted(zip(keys.tolist(), at.tolist()), key=lambda k: (shared[k[0]], k[1]))
            found += [(key, number, place) for key, place in rarest[: len(rarest) - left_out]]
        postings = np.array(sorted(found), np.int64).reshape(-1, 3)
        self.keys, self.first, self.count = np.unique(postings[:, 0], return_index=True, return_counts=True)
        self.number, self.offset = postings[:, 1].copy(), postings[:, 2].copy()
        self.needed = np.array(needed, np.int64)
        self.drift = np.array([self.inserted(len(words)) + 1 for _, words in items], np.int64)
        self.longest = max((len(words) for _, words in items), default=0) + 1
        self.has_singles = bool((self.keys % (len(self.known) + 1) == len(self.known)).any())

    def inserted(self, n_words: int) -> int:
        """Most words that can be inserted into a copy of ``n_words``."""
        return math.floor(2 * (1 - self.least) * n_words + 1e-9)

    def gram_places(self, words: list[bytes]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Keys and places of the pairs of known words, and those of the single ones."""
        size = len(self.known)
        ids = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        at, both = np.flatnonzero(ids >= 0), np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        return (ids[both] * (size + 1) + ids[both + 1], both), (ids[at] * (size + 1) + size, at)

    def windows(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(number, begin, end)``: item and range of ``words`` for every place that may hold a copy."""
        (keys, at), singles = self.gram_places(words)
        if self.has_singles:
            keys, at = np.concatenate([keys, singles[0]]), np.concatenate([at, singles[1]])
        if not len(keys) or not len(self.keys):
            return
        entry = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[entry] == keys
        entry, at = entry[hit], at[hit]
        count = self.count[entry]
        row = np.repeat(self.first[entry] - np.cumsum(count) + count, count) + np.arange(count.sum())
        number, offset = self.number[row], self.offset[row]
        enough = np.bincount(number, minlength=len(self.items))[number] >= self.needed[number]
        number, offset, at = number[enough], offset[enough], np.repeat(at, count)[enough]
        if not len(number):
            return
        # All words of a copy lie on diagonals that differ by less than the drift, so in two neighbouring bands.
        band = (at - offset) // self.drift[number] + self.longest
        bands = len(words) + self.longest + 2
        places = np.concatenate([number * bands + band, number * bands + band - 1]) * self.longest + np.tile(offset, 2)
        found, n = np.unique(np.unique(places) // self.longest, return_counts=True)
        for place in found[n >= self.needed[found // bands]].tolist():
            number, begin = place // bands, (place % bands - self.longest) * int(self.drift[place // bands])
            yield number, max(begin, 0), begin + 2 * int(self.drift[number]) + len(self.items[number][1])


def align(item: list[bytes], text: list[bytes]) -> tuple[float, int, int]:
    """Smith-Waterman score as a share of the item's length, and the aligned range of ``text``.

    A match counts 1; a replaced, inserted or missing word costs 0.5.
    """
    numbers = {w: i for i, w in enumerate(dict.fromkeys(item))}
    of_text = np.array([numbers.get(w, -1) for w in text])
    row, begin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    steps, best = 0.5 * np.arange(len(text) + 1), (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(of_text == numbers[word], 1.0, -0.5)
        new, start = np.maximum(row - 0.5, 0.0), begin.copy()
        better = diagonal > new[1:]
        new[1:][better], start[1:][better] = diagonal[better], begin[:-1][better]
        # Inserted words: the best earlier cell of this row, less its distance.
        lifted = new + steps
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), np.arange(len(lifted)), 0))
        row, begin = new[source] - steps + steps[source], start[source]
        begin = np.where(row <= 0, np.arange(len(row)), begin)
        row = np.maximum(row, 0.0)
        end = int(row.argmax())
        if row[end] > best[0]:
            best = float(row[end]), int(begin[end]), end
    return best[0] / max(len(item), 1), best[1], best[2]


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The test items in blocks of about ``BLOCK_CHARS`` characters."""
    rows, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        words = words_of(row["text"])
        if len(words) >= LEAST_WORDS:
            rows.append((row["item_id"], words))
            size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def find_leaks(documents: DataFrame, items: DataFrame, least: float = LEAK) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for each document and item it holds.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    items. An item that stands in a document several times gives its best place.
    Null texts and items below three words (characters, in scripts without spaces)
    are never found; rows that repeat are reported once.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    out = spark.createDataFrame([], LEAKS)
    for block in _blocks(items):
        shared = spark.sparkContext.broadcast(ItemIndex(block, least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    words = words_of(text.as_py())
                    best: dict[int, tuple[float, int, int]] = {}
                    for number, begin, end in index.windows(words):
                        item, near = index.items[number][1], words[begin:end]
                        present = set(near)
                        if sum(w in present for w in item) < least * len(item) - 1e-9:
                            continue
                        score, a, b = align(item, near)
                        if score >= least:
                            best[number] = max(best.get(number, (0.0, 0, 0)), (score, begin + a, begin + b - 1))
                    rows += [(doc_id.as_py(), index.items[number][0], *found) for number, found in best.items()]
                columns = list(zip(*rows)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=LEAKS.names)

        out = out.union(texts.mapInArrow(search, LEAKS))
    return out.distinct()
