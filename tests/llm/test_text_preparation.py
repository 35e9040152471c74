"""The text preparation operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gambit.llm import (
    bpe,
    decontamination,
    host_reputation,
    language_id,
    licences,
    near_duplicates,
    perspectives,
    quality,
    sharding,
    token_files,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
COLUMNS = "doc_id long, text string, lang string, source string, shard string, kept int"


def made_up_text(rng: random.Random, words: int) -> str:
    """Invented words; only the shape of the text matters."""
    return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Ordinary texts with copies, edited copies, nulls, a repeated row, and columns with clashing names."""
    rng = random.Random(3)
    rows = []
    for i in range(160):
        text = made_up_text(rng, rng.choice([3, 30, 120]))
        rows.append((i, text, "en", "a", "x", 5))
    for i in range(160, 220):
        words = rows[i - 160][1].split()
        if i % 2 and len(words) > 100:
            words[rng.randrange(len(words))] = "edited"
        rows.append((i, " \n".join(words).upper(), None, None, None, None))
    long_text = made_up_text(rng, 30_000)
    rows += [(220, None, None, None, None, None), (221, "", "en", "a", "x", 1), (222, long_text, "en", "a", "x", 1), (None, "no id", None, None, None, None), rows[5]]
    return spark.createDataFrame(rows, COLUMNS)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_encoding_equals_the_library():
    model, library = bpe.WordBpe(open(VOCABULARY).read()), Tokenizer.from_file(VOCABULARY)
    rng = random.Random(1)
    letters = "aabcdefgh'st ΣσςİÉé́\t\n\x1c\x85\xa0ßẞ12٣#$字漢😀"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["ab" * 5000, "x<|endoftext|>y <|startoftext|>", "", None]
    ids = model.encode(pa.array(texts)).to_pylist()
    assert ids == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [model.decode(np.array(i, int)) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in ids]


def test_joined_chunks_encode_like_single_texts():
    """Marks, special tokens and punctuation in odd places; also in the later part of a column."""
    with open(VOCABULARY) as f:
        model = token_files.LibraryEncoder(f.read())
    texts = ["Ab, CD. x,\ty.", None, "a\x1cb, c", "e, \u0301a", "it's, we'LL. 1,2, b1. ", "\u3000x,", "<|endoftext|>, hi. ", "a\x01b, c"]
    for part in (texts[:6], texts):
        found = model.encode(pa.array(["before, it", *part])[1:]).to_pylist()
        assert found == [model.library.encode(t or "", add_special_tokens=False).ids for t in part]


def test_token_blocks_round_trip(spark, documents, scratch_dir):
    library = Tokenizer.from_file(VOCABULARY)
    token_files.write_token_blocks(documents, bpe.read_definition(spark, VOCABULARY), 2, f"{scratch_dir}/blocks", 3)
    found = sorted(token_files.read_token_blocks(spark, f"{scratch_dir}/blocks").collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in documents.collect()))
    start = 0
    for row, (_, doc_id, text) in zip(found, texts, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id or 0, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("bits", [5, 8, 13, 16, 17, 32])
def test_packing_keeps_every_id(bits):
    ids = np.random.default_rng(0).integers(0, 2**bits, 1001).astype(np.int64)
    assert (token_files.unpack(token_files.pack(ids, bits), len(ids), bits) == ids).all()


def test_near_duplicates_equal_brute_force(documents):
    texts = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in range(3):
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], root[row.doc_id] == row.doc_id)


def test_shards_are_full_and_gapless(documents):
    rows = sharding.assign_shards(documents.select("doc_id", "shard"), "doc_id", 7).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert len(rows) == documents.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_windows_and_outliers(spark, documents):
    for row in quality.judge_quality(documents).collect():
        assert row.kept == (row.n_words >= 20)
    eight = "one two three four five six seven eight"
    odd = [(1, f"{eight} x {eight} " + made_up_text(random.Random(1), 60), None, None)]
    row = quality.judge_quality(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string")).first()
    assert row.n_repeat_words == 16 and not row.base_failed


def test_outliers_of_rare_languages_are_rejected(spark):
    """Made-up texts; in each language, also one of a single document, one text is full of symbols."""
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, 80), ("aa", "bb")[i % 3 == 0], "a") for i in range(90)]
    rows += [(100 + i, made_up_text(rng, 80).replace("a", "#$"), lang, "a") for i, lang in enumerate(["aa", "bb", "cc"])]
    rows += [(200, made_up_text(rng, 80), "dd", "a")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {100, 101, 102}


def test_leaks_are_found_in_edited_copies(spark, documents):
    rng = random.Random(9)
    item = made_up_text(rng, 40).split()
    edited = [w for i, w in enumerate(item) if i % 13] + ["more"]
    texts = [(1, made_up_text(rng, 50) + " " + " ".join(edited) + " " + made_up_text(rng, 50)), (2, made_up_text(rng, 200)), (3, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]
    assert 45 <= found[0].first_word <= 55


@pytest.mark.parametrize("n_words", [3, 5, 12, 40])
def test_every_copy_that_scores_enough_is_found(spark, n_words):
    """Words replaced or inserted all over the made-up item, so that few or no runs of three are left."""
    rng = random.Random(n_words)
    item, filler = made_up_text(rng, n_words).split(), made_up_text(rng, 60).split()
    copies = [
        [w if i % 5 else "replaced" for i, w in enumerate(item, 1)],
        [x for i, w in enumerate(item, 1) for x in ([w] if i % 2 else [w, "inserted"])],
        [x for i, w in enumerate(item, 1) for x in ([w] if i % 5 == 0 else [w, "inserted"])],
    ]
    texts = [(i, " ".join(filler[:33] + copy + filler[33:])) for i, copy in enumerate(copies)]
    due = {i for i, text in texts if decontamination.align(licences.words_of(" ".join(item)), licences.words_of(text))[0] >= decontamination.LEAK}
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {0, 1} <= due and {r.doc_id for r in found} == due


def test_items_without_spaces_are_found(spark):
    item = "春天来了花园里的花都开了孩子们在草地上玩耍"  # made-up test question
    texts = [(1, f"今天{item.replace('花园', '公园')}很好"), (2, "孩子们在草地上"), (3, "some text")]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.first_word) for r in found.collect()] == [(1, 2)]


def test_a_hundred_languages(spark):
    """Made-up languages with words of their own."""
    rng = random.Random(6)
    words = {f"l{i:03}": [made_up_text(rng, 1) + made_up_text(rng, 1) + "xyz"[i % 3] for _ in range(5)] for i in range(100)}
    model = language_id.learn_languages(spark.createDataFrame([(" ".join(rng.choices(w, k=20)), k) for k, w in words.items() for _ in range(20)], "text string, lang string"))
    names, _ = model.predict([" ".join(rng.choices(w, k=20)) for w in words.values()])
    assert names == list(words)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"aa": ["kala", "mano", "tiro"], "bb": ["brugt", "schef", "pfand"]}  # two made-up languages
    rows = [(" ".join(rng.choices(words[k], k=12)), k) for k in words for _ in range(50)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    names, scores = model.predict(["mano kala kala", "PFAND schef", None, "12 ?"])
    assert names == ["aa", "bb", "und", "und"] and scores[0] > 0.9 and scores[2] == 0


def test_licence_phrases_and_notices(spark):
    rows = [(1, "x MIT License, the mit-license"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "license of mit")]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 4, "mit")
    assert found[2].labels == "cc-by-nc-4.0" and found[3].n_words == 0 and found[4].labels == ""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or", "gpl,gpl-3.0"),
        ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "gpl,lgpl-2.1"),
        ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007", "agpl-3.0,gpl"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and", "isc"),
        ("in the documentation and/or other\n   materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE AUTHOR", "bsd-2-clause"),
        ("materials provided with the distribution.\n3. Neither the name of Ann nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\nTHIS SOFTWARE IS PROVIDED BY", "bsd-3-clause"),
        ("// SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        ("He is free to copy the license of the general.", ""),
    ],
)
def test_notices_tell_licences_apart(text, labels):
    for found_in in ({}, {w: 1 + i % 7 for i, w in enumerate(licences.words_of(text))}):
        assert licences.LicenceIndex(found_in).scan(f"before it {text} after it")["labels"] == labels


def rendered(turns, size, context):
    """Plain version for dialogues whose turns all have a number."""
    out = {}
    for conv in {t[0] for t in turns}:
        said = sorted({(n, role or "unknown", text or "") for c, n, role, text in turns if c == conv})
        systems = [t for t in said if t[1] == "system"]
        first = [t for t in systems if t[0] // size == systems[0][0] // size]
        for part in {t[0] // size for t in said}:
            own = [t for t in said if t[0] // size == part]
            shown = [t for t in said if part * size - context <= t[0] < part * size] + own
            shown = [t for t in first if t[0] < part * size - context] + shown
            for speaker in {t[1] for t in own} - {"system"}:
                text, trained = "", []
                for turn in shown:
                    text += {"system": "<|system|>\n", speaker: "<|assistant|>\n"}.get(turn[1], f"<|user name={turn[1]}|>\n")
                    if turn[1] == speaker and turn in own:
                        trained.append((len(text), len(text) + len(turn[2]) + 8))
                    text += turn[2] + "<|end|>\n"
                out[conv, speaker, part] = (len(shown), text, trained)
    return out


def test_parts_of_long_dialogues_have_instructions_and_context(spark):
    """Made-up dialogues with many speakers, ties, gaps, a repeated turn and clashing columns."""
    rng = random.Random(2)
    turns = [(c, rng.randrange(60), rng.choice(["ann", "bob", "system", None, f"s{i}"]), rng.choice([None, "", "😀 hi", made_up_text(rng, 5)])) for c in range(6) for i in range(40)]
    turns += [turns[0], (9, 0, "system", "Be kind."), (9, 1, "ann", "Hi"), (9, 2, "bob", "Hello"), *[(9, i, "ann", "more") for i in range(3, 40)]]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, part int, alone string")
    found = {(r.conv_id, r.perspective, r.part): (r.n_turns, r.text, [tuple(s) for s in r.trained]) for r in perspectives.rotate_perspectives(table, 8, 3).collect()}
    assert found == rendered(turns, 8, 3)
    assert found[9, "ann", 4][1].startswith("<|system|>\nBe kind.") and (9, "bob", 4) not in found


def test_turns_without_a_place_stand_alone(spark):
    turns = [(1, 0, "system", "Be kind."), (1, None, "ann", "a"), (1, None, "bob", "b"), (None, 5, "ann", "c"), (None, 6, "ann", "d")]  # made-up turns
    schema = "conv_id long, turn long, role string, text string"
    found = perspectives.rotate_perspectives(spark.createDataFrame(turns, schema)).collect()
    assert sorted((r.conv_id or 0, r.perspective, r.part, r.n_turns, len(r.trained)) for r in found) == [(0, "ann", None, 1, 1)] * 2 + [(1, "ann", None, 2, 1), (1, "bob", None, 2, 1)]
    assert perspectives.rotate_perspectives(spark.createDataFrame([], schema)).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (None, None, None, "lost")]  # made-up turns
    found = {(r.conv_id, r.perspective): r for r in perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    ann = found[1, "ann"]
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi<|end|>\n", "Bye<|end|>\n"]
    assert "<|user name=bob|>" in ann.text


def test_reputation_of_unseen_hosts_comes_from_their_domain(spark):
    labelled = [(f"http://a{i % 3}.bad.org/{i}", True) for i in range(60)] + [(f"http://b{i % 3}.good.org/{i}", False) for i in range(60)]
    pages = [(1, "HTTP://New.BAD.org?x"), (2, "http://new.good.org/en/1#a"), (3, None), (4, "x"), (5, "http://a0.bad.org/free/1")]
    found = {
        r.page_id: r
        for r in host_reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labelled, "url string, bad boolean"), {"bad.org/free/": "allow"}).collect()
    }
    assert [found[i].verdict for i in (1, 2, 5)] == ["block", "allow", "allow"]
    assert (found[1].host, found[1].path, found[2].path, found[3].host, found[4].host) == ("new.bad.org", "", "/en/1", "", "")


def test_registered_domains(spark, scratch_dir):
    with open(f"{scratch_dir}/suffixes.txt", "w") as f:
        f.write("// made up for the test\n\ngithub.io\n*.ck\n!www.ck\n")
    rules = host_reputation.read_suffixes(spark, f"{scratch_dir}/suffixes.txt")
    want = {
        "new.spam.com.cn": ("com.cn", "spam.com.cn"), "a.b.github.io": ("github.io", "b.github.io"), "x.y.z.ck": ("z.ck", "y.z.ck"),
        "a.www.ck": ("ck", "www.ck"), "m.site.org": ("org", "site.org"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *host_reputation.domain_levels(hosts.host, rules)).collect()} == want


def test_new_hosts_of_a_bad_domain_are_blocked_under_any_suffix(spark):
    """Made-up labels; the pages have a null, a repeated row and clashing columns."""
    labelled = [(f"http://h{i % 3}.spam.com.cn/{i}", True) for i in range(30)] + [(f"http://h{i % 9}.good{i % 5}.com.cn/{i}", False) for i in range(90)]
    pages = [(1, "http://new.spam.com.cn/", "h", "s"), (2, "http://new.good1.com.cn/" + "x" * 50_000, None, None), (3, None, "h", "s"), (1, "http://new.spam.com.cn/", "h", "s")]
    table = spark.createDataFrame(pages, "page_id long, url string, host string, suffix string")
    labels = spark.createDataFrame(labelled, "url string, bad boolean")
    found = host_reputation.filter_urls(table, labels, {}).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (1, "block"), (2, "allow"), (3, "allow")]
    assert host_reputation.filter_urls(table.limit(0), labels.limit(0), {}).count() == 0
    assert {r.verdict for r in host_reputation.filter_urls(table, labels.limit(0), {}).collect()} == {"allow"}


def test_empty_tables_give_empty_results(spark, documents, scratch_dir):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert sharding.assign_shards(none, "doc_id", 4).count() == 0
    assert licences.scan_licences(none).count() == 0
    assert decontamination.find_leaks(none, none.select(documents.doc_id.alias("item_id"), "text")).count() == 0
    assert language_id.learn_languages(none).predict(["a"])[0] == ["und"]
    token_files.write_token_blocks(none, bpe.read_definition(spark, VOCABULARY), 2, f"{scratch_dir}/none", 3)
    assert token_files.read_token_blocks(spark, f"{scratch_dir}/none").count() == 0


def test_round_trip_of_a_table_equals_the_library(spark, documents):
    with open(VOCABULARY) as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    got = sorted((str(r.doc_id), list(r.ids), r.decoded) for r in bpe.round_trip(documents, definition).collect())
    ids = [(str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids) for r in documents.select("doc_id", "text").collect()]
    assert got == sorted((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids)
    column = documents.select(bpe.encoder(spark, definition)("text").alias("ids")).select(bpe.decoder(spark, definition)("ids").alias("d"))
    assert sorted(r.d for r in column.collect()) == sorted(d for _, _, d in got)


def test_encoded_documents_keep_their_columns_and_wait_for_no_texts(spark, documents):
    with open(VOCABULARY) as f:
        definition = f.read()
    got = bpe.encode_documents(documents.select("text", "doc_id"), definition)
    assert got.columns == ["doc_id", "ids"] and "ArrowEvalPython" not in got._jdf.queryExecution().executedPlan().toString()
    column = documents.select("doc_id", bpe.encoder(spark, definition)("text").alias("ids"))
    assert sorted(map(str, got.collect())) == sorted(map(str, column.collect()))
