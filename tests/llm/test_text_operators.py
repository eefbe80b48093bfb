"""Text operators against plain computations on small tables made up for the tests."""

import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window, functions as F
from tokenizers import Tokenizer

from starmart.llm import (decontamination, embedding_dedup, license_scan, near_duplicates, piece_encoding,
                          quality_ranking, repeated_passages, secret_scan, token_files)
from starmart.llm.components import connected_components
from starmart.llm.id_coder import decode_ids, encode_ids

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")

RNG = np.random.default_rng(1)
WORDS = ["".join(RNG.choice(list("abcdeéß"), 5)) for _ in range(400)]
PROSE = [" ".join(RNG.choice(WORDS, 60)) for _ in range(12)]
# Invented rows: copies, a near copy, nulls, empty and white texts, one word, a very long text.
TEXTS = [*PROSE, PROSE[0], PROSE[0].upper(), PROSE[1] + " end", None, "", " \n\t", "one", "one", "x" * 50_000, "a b " * 9_000,
         PROSE[2] + "\n" + PROSE[3]]


def documents(spark, texts=TEXTS):
    """Rows with further columns whose names operators use themselves."""
    rows = [(i, t, "key", 1, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component int, n string")


def lower(text):
    return (text or "").translate({k: k + 32 for k in range(65, 91)})


def groups(n, links):
    """The smallest reachable number of each of ``n`` nodes."""
    of = list(range(n))
    for _ in range(n):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (3, 1), (5, 5), *((k, k + 1) for k in range(20, 50))]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert found == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8} | dict.fromkeys(range(20, 51), 20)
    assert len(rows) == len(found)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    sets = []
    for text in TEXTS:
        w = re.findall("[^\x20\x09-\x0d]+", lower(text))
        sets.append({tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = near_duplicates.near_duplicates(documents(spark), 4).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == list(map(len, sets))
    assert [r.component_id for r in rows] == groups(len(sets), links)
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_benchmark_windows(spark):
    items = [("1", PROSE[2]), ("2", "one"), (None, PROSE[3]), ("4", None), ("5", "--")]
    found = decontamination.contamination(documents(spark), spark.createDataFrame(items, "item_id string, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    last = rows[len(TEXTS) - 1]
    assert (last.n_words, last.n_hit) == (120, 120) and {(m.item_id, m.words) for m in last.matches} == {("1", 60), (None, 60)}
    assert [i for i, r in sorted(rows.items()) if r.contaminated] == [2, 3, TEXTS.index("one"), TEXTS.index("one") + 1, len(TEXTS) - 1]
    assert rows[TEXTS.index(None)].n_words == 0


def test_embeddings(spark):
    base = RNG.normal(size=(6, 16))
    vectors = [*(base + RNG.normal(size=(6, 16)) * 0.02), *base, *base * 3]
    rows = [(i, [float(x) for x in v], 1 + (i % 6) // 3) for i, v in enumerate(vectors)]
    rows += [(50, None, 1), (51, [0.0] * 16, 1), (52, [float("nan")] * 16, 1), (53, rows[0][1], None), (54, [None] * 16, 1), (55, [1.0], 1)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all((found[i].n_links, found[i].component_id) == (2, i % 6) for i in range(18))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(50, 56))


def test_secret_index_loses_no_match(spark):
    # Invented credentials.
    texts = ['Password = "abcdef12"', "api_key:short", "APIKEY=x1y2z3w4", "AKIA" + "A1" * 10, "0123456789abcdef" * 2, "-----BEGIN RSA PRIVATE KEY-----",
             "token token=tokentoken", "pass word=abcdefgh", None, "", "é secret: ghp_" + "a" * 40, "AKI", "xoxb-1234567890-abc"]
    found = secret_scan.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        plain = [(m.start(), k, m.end()) for k, r in enumerate(secret_scan.RULES) for m in re.finditer(r.pattern, text or "")
                 if len(m[r.group]) >= r.least]
        assert [(s.start, s.kind, s.end) for s in row.secrets] == [(a, secret_scan.RULES[k].kind, b) for a, k, b in sorted(plain)]
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(documents(spark, texts)).collect()}
    assert masked[0] == '[secret]"' and masked[8] is None and masked[7] == texts[7]


def test_repeated_passages(spark):
    passage = " ".join(WORDS[:30]) + ". " + " ".join(WORDS[30:60]) + "."
    loud = "".join(c.upper() if c.isascii() else c for c in passage)
    texts = ["Start here. " + passage, "Other words. " + loud + " Tail.", "Other words.", None, "", passage + "\n" + passage]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][p.start : p.end] for p in r.passages] for r in rows[:3]] == [[], [loud[:-1]], []]
    assert [sum(p.words for p in r.passages) for r in rows] == [0, 60, 0, 0, 0, 120]


def test_repeats_are_removed_and_pieces_keep_their_place(spark):
    texts = ["é One line here.\nTwo lines 😀 here.", "New line.\nOne line here. Two lines 😀 here! End", None, "", "New line.\nNew line."]
    docs = documents(spark, texts).withColumn("kept", F.lit(1))
    rows = repeated_passages.remove_repeats(docs, repeated_passages.repeated_passages(docs)).orderBy("doc_id").collect()
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert rows[0].text == texts[0] and rows[2].text is None and rows[3].text == "" and rows[0].key == "key"
    for row, text in zip(rows, texts):
        gone = {i for r in found[row.doc_id].repeats for i in range(r.start, r.end)}
        assert (row.text or "") == "".join(c for i, c in enumerate(text or "") if i not in gone)
        assert all(row.text[p.at : p.at + p.end - p.start] == text[p.start : p.end] for p in row.kept)
    assert sum("Two lines 😀 here" in (r.text or "") for r in rows) == 1 and sum((r.text or "").count("New line") for r in rows) == 1


def test_short_repeats_are_reported_apart_from_long_passages(spark):
    long = " ".join(WORDS[:30]) + "."
    texts = ["Read more here.\n" + long, "New words.\nread more HERE!\nOther words.\nRead more here.", long + "\nLast line."]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    found = [[(texts[r.doc_id][s.start : s.end], s.words, s.long) for s in r.repeats] for r in rows]
    assert found == [[], [("read more HERE", 3, False), ("Read more here", 3, False)], [(long[:-1], 30, True)]]
    assert [len(r.passages) for r in rows] == [0, 0, 1]


def test_repeats_in_scripts_without_spaces(spark):
    # Invented strings of letters, not sentences.
    rng = np.random.default_rng(2)
    chinese = ["".join(chr(c) for c in rng.integers(0x4E00, 0x9F00, 50)) for _ in range(3)]
    thai = "".join(chr(c) for c in rng.integers(0x0E01, 0x0E2E, 90))
    texts = [f"{chinese[0]}。{chinese[1]}！{chinese[2]}？", f"「{chinese[0]}。」{chinese[1]}。", f"{chinese[2]}。à", thai, "é\n" + thai]
    rows = repeated_passages.repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[texts[r.doc_id][s.start : s.end] for s in r.repeats] for r in rows] == [[], chinese[:2], chinese[2:], [], [thai]]
    assert [[texts[r.doc_id][s.start : s.end] for s in r.passages] for r in rows] == [[], [texts[1][1:-1]], [], [], [thai]]


def test_licences(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/y.py", "Licensed under the Apache License, Version 2.0.\ncode"),
             ("a/b/z.py", None), ("c/w.py", "driving licence"), ("top.py", ""), (None, "All rights reserved.")]
    found = {r.path: (r.license, r.origin) for r in license_scan.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.py"] == found["a/b/z.py"] == ("MIT", "a/LICENSE") and found["a/b/y.py"] == ("Apache-2.0", "a/b/y.py")
    assert found["c/w.py"] == found["top.py"] == (None, None) and len(found) == len(files)


def test_licence_tags_outrank_other_statements(spark):
    files = {"a/LICENSE": "Licensed under the 3-Clause BSD License.", "a/x.py": "# SPDX-License-Identifier: MIT\ncode", "a/y.c": "int y;",
             "a/z.c": "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */", "a/r.rs": "// spdx-license-identifier: (MIT OR Apache-2.0)",
             "a/g.c": "// SPDX-License-Identifier: LGPL-2.1+\n// Released under the MIT License.", "a/e.c": "SPDX-License-Identifier:"}
    found = {r.path: r.license for r in license_scan.file_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {"a/LICENSE": "BSD-3-Clause", "a/x.py": "MIT", "a/y.c": "BSD-3-Clause", "a/z.c": "GPL-2.0 WITH Classpath-exception-2.0",
                     "a/r.rs": "MIT OR Apache-2.0", "a/g.c": "LGPL-2.1", "a/e.c": "BSD-3-Clause"}


def test_whole_licence_texts_outrank_their_lines(spark):
    texts = {k: (Path(license_scan.__file__).parent / "license_texts" / f"{k}.txt").read_text() for k in ("GPL-2.0", "BSD-3-Clause")}
    header = """/*
 * Copyright (C) 2001 Someone
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
 */
int main() { return 0; }
"""
    files = {"a/COPYING": texts["GPL-2.0"], "b/LICENSE": "Copyright (c) 2001, Someone\nAll rights reserved.\n\n" + texts["BSD-3-Clause"],
             "c/two.c": header.replace("{}", "2"), "c/three.c": header.replace("{}", "3"), "a/x.c": "int x;"}
    found = {r.path: r.license for r in license_scan.file_licenses(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert found == {"a/COPYING": "GPL-2.0", "a/x.c": "GPL-2.0", "b/LICENSE": "BSD-3-Clause", "c/two.c": "GPL-2.0", "c/three.c": "GPL-3.0"}


def test_quality_learns_on_other_documents(spark):
    junk = [" ".join([w] * 12) + "!! ***" for w in WORDS[:60]]
    good = [" ".join(RNG.choice(WORDS, 40)) for _ in range(60)]
    docs = documents(spark, [*junk, *good, None, ""])
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(0, 120, 2)] + [(999, 1), (1, None)], "doc_id long, quality int")
    ranking = quality_ranking.learn_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_ranking.score_quality(docs, ranking).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i >= 60) for i in range(1, 120, 2)]) > 0.95
    assert len(scores) == 122 and all(0 <= s <= 1 for s in scores.values())
    neutral = quality_ranking.learn_quality(docs, labels.where("quality = 1"))
    assert {round(r.score, 6) for r in quality_ranking.score_quality(docs, neutral).collect()} == {0.7}
    unlearned = quality_ranking.learn_quality(docs, labels.limit(0))
    assert {round(r.score, 6) for r in quality_ranking.score_quality(docs, unlearned).collect()} == {0.7}
    assert quality_ranking.keep_good(docs.limit(0), quality_ranking.learn_quality(docs.limit(0), labels)).count() == 0


def test_quality_learns_from_every_label(spark):
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id")))
    prose = F.concat_ws(" ", *[F.element_at(F.array(*map(F.lit, WORDS[:40])), (F.col("doc_id") % (k + 29) + 1).cast("int")) for k in range(9)])
    docs = spark.range(20_050).withColumnRenamed("id", "doc_id").withColumn("bad", place > 20_000).select(
        "doc_id", "bad", F.when(F.col("bad"), F.lit("*** " * 9)).otherwise(prose).alias("text"))
    ranking = quality_ranking.learn_quality(docs, docs.select("doc_id", F.when(F.col("bad"), 0).otherwise(1).alias("quality")))
    wrong = quality_ranking.score_quality(docs, ranking).join(docs, "doc_id").where((F.col("score") < 0.7) != F.col("bad"))
    assert wrong.count() == 0


@pytest.mark.parametrize("ids", [[], [0], [5] * 5000, list(range(3000)), [524287, 0] * 3000, RNG.integers(0, 50_000, 4097)])
def test_id_coder_round_trip(ids):
    record = encode_ids(np.array(ids, np.int64))
    assert decode_ids(record).tolist() == list(ids)


def test_id_coder_finds_damage():
    record = bytearray(encode_ids(RNG.integers(0, 50_000, 5000)))
    record[-3000] ^= 1
    with pytest.raises(ValueError):
        decode_ids(bytes(record))


@needs_tokenizers
def test_token_files_keep_order_and_ids(spark, scratch):
    texts = [*TEXTS, "a<|endoftext|>b <|endoftext|>\n", "<|endoftext|", "it's 'so'\u2003\xa0 x\u3000 y .. \x1c z\x85\n", "  two  \r\n\t tabs ", "日本, é. ×, 12."]
    texts += ["".join(RNG.choice([" ", "\n", "\xa0", "\u2009", "a", "é", "'s", ",", "|", "<|endoftext|>", "1", "“"], 40)) for _ in range(500)]
    token_files.write_token_files(documents(spark, texts), scratch + "/ids", token_files.tokenizer_path())
    rows = token_files.read_token_files(spark, scratch + "/ids").orderBy("doc_id").collect()
    plain, at = Tokenizer.from_file(token_files.tokenizer_path()), 0
    for row, text in zip(rows, texts, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert row.start == at and zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


@needs_tokenizers
def test_pieces_span_the_original_text(spark):
    model = piece_encoding.model_path()
    texts = [*TEXTS, " two  spaces ▁ mark", "日本 😀"]
    encoded = piece_encoding.encode_pieces(documents(spark, texts), model)
    pieces = piece_encoding.PieceEncoder(model).pieces
    for row in encoded.collect():
        data = (texts[row.doc_id] or "").encode()
        assert row.ids == pieces.encode(texts[row.doc_id] or "")
        assert b"".join(data[a:b] for a, b in zip(row.starts, row.ends)) == data
    decoded = {r.doc_id: r.text for r in piece_encoding.decode_pieces(encoded, model).collect()}
    assert decoded[0] == texts[0] and decoded[TEXTS.index(None)] == ""


@needs_tokenizers
def test_character_map_is_followed_like_the_library_does(tmp_path):
    """A model with an own character map: one letter becomes two, and a tab a space."""
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto.FromString(open(piece_encoding.model_path(), "rb").read())
    # Double array: the root's children start at 256; each key is one byte with a value right below it.
    units = [0] * 1024
    units[0] = 256 << 10
    for key, below, value in ((ord("\t"), 512, 0), (ord("q"), 768, 2)):
        at = 256 ^ key
        units[at] = key | 256 | ((at ^ below) << 10)
        units[below] = value | 0x80000000
    trie = np.array(units, "<u4").tobytes()
    model.normalizer_spec.precompiled_charsmap = len(trie).to_bytes(4, "little") + trie + b" \0kw\0"
    model.normalizer_spec.remove_extra_whitespaces = True
    path = tmp_path / "own.model"
    path.write_bytes(model.SerializeToString())
    encoder = piece_encoding.PieceEncoder(str(path))
    for text in ["quick\t\tquiz ", "", "  ", "aq", "é q"]:
        ids = np.array(encoder.pieces.encode(text), np.int64)
        starts, ends = encoder.spans(text, ids)
        assert len(starts) == len(ids) and encoder.normalise(text.encode())[0].decode() == "".join(encoder.pieces.encode(text, out_type=str))


def test_a_long_run_of_token_starts_is_read_once(spark):
    # Made up for the test: no real token.
    text = "eyJ" * 300_000 + " eyJhbGci.eyJzdWIi.c2lnbmF0dXJl"
    found = secret_scan.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [(s.kind, s.start, s.end) for s in found] == [("web_token", 900_001, len(text))]
