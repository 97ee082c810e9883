"""Encoding, records, packing, rules and licences on small texts made up for the tests."""

import os
import random
import zlib
from itertools import batched

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm.bpe import StreamingBPE, bpe_round_trip
from revlens.llm.checksums import crc32c
from revlens.llm.licenses import LicenseMatcher, scan_licenses
from revlens.llm.packing import pack_documents, plan_packing
from revlens.llm.quality_rules import (apply_quality_rules, binomial_tail, controlled_cutoffs, repeated_window_words)
from revlens.llm.storage import work_folder
from revlens.llm.token_records import arrow_address, frame, read_token_records, token_record_digest, unframe, write_token_records
from revlens.llm.tokenizing import TextEncoder

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line.\nNext line", "\x1c\x85 　x", "<|endoftext|> in text",
             "it's 12½ — ok 😀", "x" * 5000, "word " * 3000, "=-" * 2000, "\r\n\t\x00ÿ"]
SCHEMA = "doc_id long, text string, n_tokens string, length int"


@pytest.fixture(scope="module")
def bpe_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(bpe_file):
    return Tokenizer.from_file(bpe_file)


@pytest.fixture()
def docs(spark):
    """Every odd text, one of them twice, one without an id, with columns that clash with results."""
    rows = [*enumerate(ODD_TEXTS), (3, "a"), (None, "no id")]
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)


def random_texts(n):
    draw, parts = random.Random(1), [" ", "  ", "\n", "\t", "a", "the", "'s", "1", "é", ".", ",", " ", "😀", "|", "½"]
    return ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(n)]


def test_both_encoders_equal_the_library(bpe_file, library):
    words, streaming = TextEncoder(bpe_file, remembered=50), StreamingBPE(bpe_file, remembered=50)
    for text in [t or "" for t in ODD_TEXTS] + random_texts(3000):
        ids = library.encode(text, add_special_tokens=False).ids
        assert words.encode(text).tolist() == ids
        assert streaming.encode(text).tolist() == ids
        assert "".join(streaming.decode(batched(ids, 2))) == library.decode(ids, skip_special_tokens=False)


def test_streamed_piece_is_independent_of_its_chunks(bpe_file, library):
    streaming, draw = StreamingBPE(bpe_file), random.Random(2)
    for letters in ("ab", "theranoi", "aaaab"):
        piece = "".join(draw.choices(letters, k=20_000))
        chunks = [piece[i:i + 777].encode() for i in range(0, len(piece), 777)]
        assert list(streaming.stream(chunks)) == library.encode(piece, add_special_tokens=False).ids


def test_round_trip_keeps_every_row(docs, bpe_file):
    rows = bpe_round_trip(docs, bpe_file).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert bpe_round_trip(docs.limit(0), bpe_file).count() == 0


def test_checksum_known_value_and_damage():
    assert crc32c(b"123456789") == 0xE3069283
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    with pytest.raises(ValueError):
        unframe(record[:-5] + b"x" + record[-4:])


def test_records_round_trip_in_id_order(spark, docs, bpe_file, library):
    folder = work_folder(spark, "test")
    index = write_token_records(docs, folder, bpe_file)
    read = read_token_records(index.orderBy("record_bytes"), folder).collect()
    want = sorted(library.encode(t or "", add_special_tokens=False).ids + [0] for t in [*ODD_TEXTS, "a", "no id"])
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in read) == want
    rows = token_record_digest(index, folder).orderBy("start").collect()
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert write_token_records(docs.limit(0), work_folder(spark, "test"), bpe_file).count() == 0


def test_packing_places_every_id_once(docs, bpe_file, library):
    pieces = pack_documents(docs, bpe_file, window=64).collect()
    assert sum(p["length"] for p in pieces) == sum(
        len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*ODD_TEXTS, "a", "no id"])
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 64 and sorted(filled) == list(range(len(filled)))
    assert {p["ids_crc32"] for p in pieces if p["doc_id"] == 0} == {zlib.crc32(bytes(4))}
    assert pack_documents(docs.limit(0), bpe_file).count() == 0


def test_packing_plan_uses_every_piece_with_little_padding():
    draw = np.random.default_rng(3)
    cuts = np.sort(draw.integers(0, 257, (100_000, 2)), 1)  # sequences without padding, cut in up to three
    pieces = np.stack([cuts[:, 0], cuts[:, 1] - cuts[:, 0], 256 - cuts[:, 1]])
    histogram = np.bincount(pieces.ravel(), minlength=257)
    histogram[0] = 0
    plan, used = plan_packing(histogram), np.zeros(257, int)
    for lengths, n in plan:
        assert sum(lengths) <= 256
        np.add.at(used, lengths, n)
    assert (used == histogram).all()
    assert sum(n for _, n in plan) < 1.02 * len(cuts)


def test_repeated_windows():
    assert repeated_window_words("a b c x a b c".split()) == 6
    assert repeated_window_words("a a a a".split()) == 4
    assert repeated_window_words("a b c d".split()) == repeated_window_words([]) == 0


def test_exact_binomial_tail_and_cutoffs():
    assert binomial_tail(0, 10, 0.1) == pytest.approx(0.9 ** 10)
    assert binomial_tail(7, 10, 0.5) == pytest.approx(1 - 56 / 1024)
    found = controlled_cutoffs({("en", "r"): [0, 0, 400], ("fr", "r"): [0, 0, 0]}, {"en": 1000, "fr": 3}, 0.02, 0.05,
                               (0.9, 0.8, 0.7))
    assert found == {("en", "r"): 0.8}  # three documents confirm nothing


def test_quality_rules_keep_clean_text_and_reject_marks(spark):
    clean = [" ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80)) for i in range(900)]
    rows = [(i, t, "en") for i, t in enumerate(clean)] + [
        (9000, " ".join(f"w{k}###***" for k in range(80)), "en"), (9001, None, None), (9002, "a b c " * 40, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(900)], "doc_id long, quality int")
    kept = {r["doc_id"]: r for r in apply_quality_rules(docs, labels).collect()}
    assert all(kept[i]["kept"] for i in range(900))
    assert [kept[i]["kept"] for i in (9000, 9001, 9002)] == [False] * 3
    assert [kept[i]["base_failed"] for i in (9000, 9001, 9002)] == [False, True, True]


def test_small_strata_get_a_common_cutoff(spark):
    rows = [(i, " ".join(f"word{(i * 7 + k * k) % 997}" for k in range(80)), "fr") for i in range(300)]
    rows.append((9000, " ".join(f"w{k}###***" for k in range(80)), "fr"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    assert [r["doc_id"] for r in apply_quality_rules(docs, labels).filter("not kept").collect()] == [9000]


def test_licences_in_lines_and_paragraphs(spark):
    matcher = LicenseMatcher()
    assert [n for n, _, _ in matcher.scan("Some prose here.\nReleased under the MIT license\nmore prose")] == ["MIT"]
    assert matcher.scan("The license was released") == matcher.scan(None) == matcher.scan("") == []
    wrapped = "Intro text.\n\nThis work is licensed under the\nGNU General Public License,\nversion 3.\n\nEnd."
    assert [n for n, _, _ in matcher.scan(wrapped)] == ["GPL-3.0"]
    rows = scan_licenses(spark.createDataFrame([(1, "All rights reserved."), (2, None)], "doc_id long, text string"))
    assert [(r["license"], r["dice"]) for r in rows.orderBy("doc_id").collect()] == [("Proprietary", 1.0), (None, 0.0)]


@pytest.mark.parametrize("text, names", [
    ("Copyright 2020 Jane Doe. Released under the MIT License.", ["MIT"]),
    ("Copyright 2020 Example Inc. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("Copyright 2020 Acme. All rights reserved.", ["Proprietary"]),
    ("The tool we describe here is licensed under the MIT License and was written in two weeks by a team.", ["MIT"]),
    ("Code: released under the MIT License. Texts: licensed under CC BY 4.0, see below.", ["CC-BY-4.0", "MIT"]),
    ("under the license " * 20_000, [])])
def test_licences_amid_other_words(text, names):
    assert [n for n, _, _ in LicenseMatcher().scan(text)] == names


def test_reserved_rights_come_after_a_licence(spark):
    text = "Copyright 2020 Acme. All rights reserved. Published under the MIT License."
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["license"] == "MIT" and [x["license"] for x in row["licenses"]] == ["MIT", "Proprietary"]


GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any "
              "later version.")
BSD_TWO = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""


@pytest.mark.parametrize("text, name", [
    (GNU_NOTICE.format("program", "General Public License", "2"), "GPL-2.0"),
    (GNU_NOTICE.format("program", "General Public License", "3"), "GPL-3.0"),
    (GNU_NOTICE.format("program", "Affero General Public License", "3"), "AGPL-3.0"),
    (GNU_NOTICE.format("library", "Lesser General Public License", "2.1"), "LGPL-2.1"),
    (GNU_NOTICE.format("program", "Lesser General Public License", "3"), "LGPL-3.0"),
    ("This work is licensed under the GNU General Public License v2.0 only.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License v3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License.", "GPL-1.0-or-later"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    (BSD_TWO, "BSD-2-Clause"),
    (BSD_TWO + "\n3. Neither the name of Acme nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission.", "BSD-3-Clause"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, "
     "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
     "for any purpose, commercial or non-commercial, and by any means.", "Unlicense")])
def test_related_licences_are_told_apart(text, name):
    assert [n for n, _, _ in LicenseMatcher().scan(text)] == [name]


@pytest.mark.parametrize("text, names", [
    ("Released under the Apache 2.0 license.", ["Apache-2.0"]),
    ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
    ("The album was released under the name Blue Sky.", []),
    ("It was released under the", []), ("Licensed under the terms of our contract.", []),
    ("# SPDX-License-Identifier: MIT", ["MIT"]), ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
    ("SPDX-License-Identifier: Something", []), ("# SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"]),
    ("MIT License\n\nCopyright someone", ["MIT"]), ("Some text\n\n  ## MIT License ##\nMore", ["MIT"]),
    ("We compared it with the MIT License and others.", []),
    ("Licensed under CC BY-SA", ["CC-BY-SA"]), ("Licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
     "which is available at the address below.", ["EPL-2.0"])])
def test_short_notices_need_the_words_that_tell_them_apart(text, names):
    assert [n for n, _, _ in LicenseMatcher().scan(text)] == names


def test_licences_keep_every_row_and_ignore_other_columns(spark):
    rows = [(None, "MIT License", "x"), (1, "x " * 50_000 + "Released under the ISC License.", None), (1, None, "y"), (1, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((r["doc_id"] or 0, r["license"] or "") for r in scan_licenses(docs).collect())
    assert got == [(0, "MIT"), (1, ""), (1, ""), (1, "ISC")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_digests_equal_the_library_for_texts_of_any_length(spark, bpe_file, library):
    import hashlib
    draw = random.Random(9)
    words = "".join(draw.choice(["word ", "it's ", "we'll", "  ", "\n\n ", "éü", "漢字", "1234", "!? ", " \t"]) for _ in range(60_000))
    texts = [None, "", words, "a" * 200_000, " " * 70_000 + "x", "<|endoftext|>" + words[:99] + "<|endoftext|>", "é" * 70_001]
    rows = bpe_round_trip(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bpe_file).collect()
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder, address", [
    ("s3a://bucket/run", "s3://bucket/run"), ("wasbs://c@a.blob.core.windows.net/run", "abfss://c@a.dfs.core.windows.net/run"),
    ("dbfs:/run/1", "/dbfs/run/1"), ("hdfs://name/run", "hdfs://name/run"), ("/shared/run", "/shared/run")])
def test_records_open_the_stores_that_spark_names(folder, address):
    assert arrow_address(folder) == address
