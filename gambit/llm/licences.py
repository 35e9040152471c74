"""Licence scan with a positional index of rare words.

Each licence notice is known by its rarest words over the scanned documents and
the places where they stand in the notice. A document's places of those words
vote for a notice at a relative position; where enough agree, the notice's
mandatory phrase must follow as well. A short phrase is a notice of which every
word must agree, so all of its places are found.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.llm.bpe import in_runs

#: Phrases whose every place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices and headings of the common licences: label, text, mandatory phrase. The phrase tells versions and variants apart.
NOTICES = [
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED", "fee is hereby granted the software is provided"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu affero general public license as published by the free software foundation either version 3 of"),
    ("agpl-3.0", "GNU Affero General Public License Version 3, 19 November 2007", "gnu affero general public license version 3"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("apache-2.0", "Apache License Version 2.0, January 2004", "apache license version 2 0"),
    ("bsd-2-clause", "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY", "with the distribution this software is provided by"),
    ("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products derived from this software"),
    ("bsl-1.0", "Boost Software License - Version 1.0 - August 17th, 2003", "boost software license version 1 0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 International", "creative commons attribution noncommercial 4 0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International", "creative commons attribution sharealike 4 0"),
    ("cc0-1.0", "CC0 1.0 Universal", "cc0 1 0 universal"),
    ("epl-2.0", "Eclipse Public License - v 2.0", "eclipse public license v 2 0"),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", "gnu general public license as published by the free software foundation either version 2 of"),
    ("gpl-2.0", "GNU General Public License Version 2, June 1991", "gnu general public license version 2"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "gnu general public license version 2"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu general public license as published by the free software foundation either version 3 of"),
    ("gpl-3.0", "GNU General Public License Version 3, 29 June 2007", "gnu general public license version 3"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", "fee is hereby granted provided that the above copyright notice"),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "gnu lesser general public license as published by the free software foundation either version 2 1 of"),
    ("lgpl-2.1", "GNU Lesser General Public License Version 2.1, February 1999", "gnu lesser general public license version 2 1"),
    ("lgpl-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License", "gnu lesser general public license as published by the free software foundation either version 3 of"),
    ("lgpl-3.0", "GNU Lesser General Public License Version 3, 29 June 2007", "gnu lesser general public license version 3"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "Mozilla Public License Version 2.0", "mozilla public license version 2 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable", "in no event will the authors be held liable"),
]
#: Source files often name their licence by its label only.
NOTICES += [(label, f"SPDX-License-Identifier: {label}", f"spdx license identifier {label}") for label in sorted({n[0] for n in NOTICES})]
#: Rarest words of a notice that are looked up, and how many of them must agree.
RARE_WORDS, AGREEING = 5, 0.6
_TO_SPACE = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of ASCII letters and digits or other characters from U+0080, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_SPACE).split()


class LicenceIndex:
    """Postings of the rarest words of every notice; ``found_in`` are their document counts."""

    def __init__(self, found_in: dict[bytes, int]):
        self.notices = [(label, words_of(p), words_of(p), True) for p, label in PHRASES.items()]
        self.notices += [(label, words_of(text), words_of(key), False) for label, text, key in NOTICES]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for n, (_, words, _, whole) in enumerate(self.notices):
            # A word that no document has can't lead to one.
            rarest = sorted(range(len(words)), key=lambda i: (words[i] not in found_in, found_in.get(words[i], 0), i))
            used = rarest if whole else rarest[:RARE_WORDS]
            self.needed.append(len(used) if whole else max(2, round(AGREEING * len(used))))
            for i in used:
                self.postings[words[i]].append((n, i))

    def scan(self, text: str | None) -> dict:
        """Counts, places and labels of one text."""
        words = words_of(text)
        votes: Counter = Counter()
        for at, word in enumerate(words):
            if word in self.postings:
                votes.update((n, at - i) for n, i in self.postings[word])
        places, base, labels, score = [], set(), set(), 0.0
        for (n, start), agreeing in votes.items():
            label, notice, key, whole = self.notices[n]
            if agreeing < self.needed[n]:
                continue
            near = words[max(start, 0) : start + len(notice) + len(key)]
            if not any(near[i : i + len(key)] == key for i in range(len(near) - len(key) + 1)):
                continue
            labels.add(label)
            score = max(score, 1.0 if whole else agreeing / min(RARE_WORDS, len(notice)))
            if whole:
                base.add(label)
                places.append(start)
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": min(score, 1.0),
        }


def licence_word_counts(documents: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs."""
    wanted = {w for _, words, _, _ in LicenceIndex({}).notices for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for run in in_runs(batch["text"], 4_000_000):
                for text in run.to_pylist():
                    found.update(wanted.intersection(words_of(text)))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    rows = documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return {bytes(word): n for word, n in rows}  # as many as the notices have words


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence phrases and labels of every row of ``documents``.

    Reads ``doc_id`` and ``text`` only; a null text counts as empty. Without a
    phrase the places are null, without a label the strings are empty.
    """
    index = documents.sparkSession.sparkContext.broadcast(LicenceIndex(licence_word_counts(documents)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])
        for batch in batches:
            rows = [{"doc_id": i.as_py()} | index.value.scan(t.as_py()) for i, t in zip(batch["doc_id"], batch["text"])]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
