"""Language identification with a bit-sliced Bloom filter of letter trigrams.

Every cell of the filter is a bit mask over the languages. The cells that a
trigram hashes to, combined with AND, name all languages that commonly use it,
in one lookup. Over a text, the trigrams of each language are counted, the
count expected from false positives is taken off, and the highest count wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.llm.bpe import in_runs
from gambit.llm.shingles import mixed

#: Documents of each language that the filter is learned from, about.
SAMPLE = 4000
#: Share of a language's sampled documents that a trigram must occur in.
COMMON = 0.05
CELLS, HASHES = 1 << 17, 3
UNDETERMINED = "und"
_LETTERS: list[np.ndarray] = []


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all trigrams around a letter, and the text each belongs to."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    padded = [f"  {(t or '').lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _LETTERS[0][codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    grams = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, padded), np.int64, len(padded)))
    return mixed(grams[letter[1:-1]]), text[1:-1][letter[1:-1]]


class LanguageFilter:
    """Masks of the languages over the cells, in rows of 64 languages."""

    def __init__(self, common: dict[str, np.ndarray]):
        self.languages = sorted(common)
        self.masks = np.zeros((-(-len(self.languages) // 64), CELLS), np.uint64)
        for i, language in enumerate(self.languages):
            self.masks[i // 64, self.cells(common[language]).ravel()] |= np.uint64(1 << i % 64)
        self.false_share = np.array([self.of(i, self.masks[i // 64]).mean() ** HASHES for i in range(len(self.languages))])

    @staticmethod
    def of(i: int, masks: np.ndarray) -> np.ndarray:
        """Which of ``masks``, a row that covers language ``i``, have its bit."""
        return (masks >> np.uint64(i % 64)) & np.uint64(1) == 1

    @staticmethod
    def cells(grams: np.ndarray) -> np.ndarray:
        return np.stack([(grams >> np.uint64(17 * i)) % np.uint64(CELLS) for i in range(HASHES)]).astype(np.int64)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text, and the share of its trigrams that the language has."""
        grams, text = trigrams(texts)
        total = np.bincount(text, minlength=len(texts))
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cells = self.cells(grams)
        found = [row[cells[0]] & row[cells[1]] & row[cells[2]] for row in self.masks]
        counts = np.stack([np.bincount(text[self.of(i, found[i // 64])], minlength=len(texts)) for i in range(len(self.languages))], 1)
        shares = np.clip((counts / np.maximum(total, 1)[:, None] - self.false_share) / (1 - self.false_share), 0, 1)
        best = shares.argmax(1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, total)]
        return names, np.where(total > 0, shares.max(1), 0.0)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    About ``sample`` documents of each language are used, chosen by a hash of
    the text.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter({})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))]), F.col("lang"))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for run in in_runs(batch["text"], 4_000_000):
                hashes, text = trigrams(run.to_pylist())
                languages = np.array(batch["lang"][start : start + len(run)].to_pylist())
                start += len(run)
                for language in np.unique(languages):
                    own = np.isin(text, np.flatnonzero(languages == language))
                    pairs = np.unique(np.stack([hashes[own].view(np.int64), text[own]]), axis=1)
                    values, n = np.unique(pairs[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(values)), pa.array(values), pa.array(n)], names=["lang", "gram", "n"])

    counted = chosen.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    least = F.element_at(F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, COMMON * min(n, sample))]), F.col("lang"))
    common: dict[str, list[int]] = {language: [] for language in sizes}
    for row in counted.where(F.col("n") >= least).collect():  # some thousand for each language
        common[row["lang"]].append(row["gram"])
    return LanguageFilter({k: np.array(v, np.int64).view(np.uint64) for k, v in common.items()})


def language_column(documents: DataFrame, model: LanguageFilter) -> Callable[[Column], Column]:
    """Column function from a text to ``struct(lang, score)``; null and letterless texts are ``und``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.predict(run.to_pylist()) for run in in_runs(column, 4_000_000)]
            names = pa.array([n for f in found for n in f[0]], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate([np.zeros(0), *(f[1] for f in found)]))], names=["lang", "score"])

    return predict
