"""Every text operator on small rows made up for these tests: nulls, blanks, repeats, clashing columns, empty tables."""

import base64
import hashlib
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from facetspark.llm import license_scan, secret_scan, shared_passages
from facetspark.llm.chat_format import format_chats
from facetspark.llm.components import connected_components
from facetspark.llm.decontaminate import drop_contaminated, find_contamination
from facetspark.llm.near_duplicates import drop_near_duplicates, near_duplicates
from facetspark.llm.repeated_lines import drop_repeated_lines
from facetspark.llm.source_mix import flow, mix_sources, mixed_documents, targets_by_weight
from facetspark.llm.token_counts import SPLIT, attribute, count_tokens, encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, component string, kept string, items int"


def words(seed, n):
    """Invented words, the same for the same seed."""
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


LONG = words(1, 300)
NEAR = LONG[:150] + ["changed"] + LONG[151:]
PASSAGE = words(2, 60)
TEXTS = [
    (0, " ".join(LONG)),
    (1, " ".join(NEAR).upper()),
    (2, None),
    (3, ""),
    (4, " \n\t "),
    (5, "one two"),
    (6, "One  TWO"),
    (7, " ".join(words(3, 80) + PASSAGE + words(4, 80))),
    (8, " ".join(words(5, 20) + PASSAGE + words(6, 90))),
    (9, " ".join(words(7, 50_000))),
    (None, " ".join(LONG)),
]


def table(spark, rows):
    return spark.createDataFrame([(i, t, None if i == 5 else "en", None if i == 6 else "s", 1, 1, "x", "y", 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [*TEXTS, TEXTS[0]])


def test_near_duplicates(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert {(0, 296, 0, True), (1, 296, 0, False), (2, 0, 2, True), (3, 0, 3, True), (4, 0, 4, True), (5, 1, 5, True), (6, 1, 5, False), (None, 296, None, True)} <= got
    assert drop_near_duplicates(docs).columns == docs.columns
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_repeated_lines(spark):
    line = "This line stands in many documents."
    rows = [(1, f"{line}\nfirst\n{line}"), (2, f"  {line.upper()}\t\nsecond"), (3, f"{line}\nthird\n{line}"), (4, "short\nshort"), (5, None), (None, line), (2, f"  {line.upper()}\t\nsecond")]
    got = drop_repeated_lines(table(spark, rows))
    assert got.columns == table(spark, []).columns
    want = [(1, "first"), (2, "second"), (2, "second"), (3, f"{line}\nthird\n{line}"), (4, "short\nshort"), (5, None), (None, line)]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)
    assert drop_repeated_lines(table(spark, [])).isEmpty()


def test_contamination(spark, docs):
    items = [("b1", " ".join(PASSAGE[:20])), ("b2", "ONE two"), ("b3", None), ("b4", "..."), (None, "one two"), ("b1", " ".join(PASSAGE[:20]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in find_contamination(docs, bench).collect()}
    assert (got[7].n_words, got[7].n_hit, got[7].items, got[7].contaminated) == (220, 20, ["b1"], True)
    assert (got[5].n_hit, got[5].items, got[6].items, got[0].n_hit, got[2].n_words) == (2, ["b2"], ["b2"], 0, 0)
    left = [r.doc_id for r in drop_contaminated(docs, bench).collect()]
    assert not {5, 6, 7, 8} & set(left) and len(left) == docs.count() - 4
    assert find_contamination(docs, bench.limit(0)).where("n_hit > 0").isEmpty()


def test_source_mix(spark, docs):
    assert targets_by_weight({"a": 100, "b": 10, "c": 10}, {"a": 1, "b": 5, "c": 1}) == {"a": 60, "b": 30, "c": 30}
    got = mix_sources(docs)
    assert got.count() == docs.count() and got.where("taken > 3 * size or size > 0 and try_mod(taken, size) != 0").isEmpty()
    assert set(mixed_documents(docs).columns) == {*docs.columns, "copies"}
    assert mix_sources(docs.limit(0)).isEmpty()


def test_source_mix_passes_over_documents_that_are_too_long(spark):
    """Of source a, 9,000 words are due: its one long document doesn't fit, 90 of the short ones do."""
    sizes = [("a", 20_000)] + [("a", 100)] * 100 + [("b", 10_500)]
    rows = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    for seed in range(4):
        got = mix_sources(rows, weights=(1, 9), seed=seed).where("sources[0] = 'a'").agg(F.sum("taken")).first()[0]
        assert got == 9_000


def test_flow_prefers_fresh_words_and_reroutes():
    taken = flow({"ab": (100, ["a", "b"]), "a": (100, ["a"]), "b": (10, ["b"])}, {"a": 100.0, "b": 110.0})
    assert taken == {"ab": 100, "a": 100, "b": 10}
    assert flow({"a": (10, ["a"])}, {"a": 25.0}) == {"a": 25}


def test_secrets(spark):
    key = "AKIA" + "Q7" * 8
    random = "hG7kQ2mZx9RtB4vN1sWd"
    text = f"é token = 'abc' password: hunter22 {key} {random} {'0123456789abcdef' * 2}"
    report = {r.doc_id: r for r in secret_scan.secret_report(table(spark, [(1, text), (1, text), (2, None), (3, "token=token:abcdefgh")])).collect()}
    spans = [(s.kind, text[s.start : s.end]) for s in report[1].spans]
    assert spans[:2] == [("assign", "password: hunter22"), ("access", key)] and ("entropy", random) in spans
    assert (report[1].n_assign, report[1].n_access, report[1].n_hex) == (1, 1, 1)
    assert report[2].spans == [] and report[3].spans == []


def test_secrets_beside_harmless_pieces(spark):
    """The keys are made up."""
    key, letters = "hG7kQ2mZx9RtB4vN1sWd", "hGkQmZxRtBvNsWdLpYcJ"
    found = [f"b3BlbnNzaC1rZXktdjEAAAAAAAAA{key}", f"docs/sample/{key}", letters]
    harmless = ["getUserAccountSettingsByName", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "123e4567-e89b-12d3-a456-426614174000"]
    got = {r.doc_id for r in secret_scan.find_secrets(table(spark, list(enumerate(found + harmless)))).where("kind = 'entropy'").collect()}
    assert got == {0, 1, 2}


@pytest.mark.parametrize("n", [19, 20, 21, 100, 119, 120, 250])
def test_entropy_equals_a_plain_count(spark, n):
    text = "".join(np.random.default_rng(n).choice(list("abcdefgh12345"), n))
    windows = [text[i : i + 20] for i in range(n - 19)]
    plain = max((-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows), default=0.0)
    reached = [secret_scan.reaches_entropy(F.lit(text), float(plain + off)) for off in (-1e-9, 1e-9)]
    assert spark.range(1).select(*reached).first()[:] == (n >= 20, False)


def test_very_long_texts(spark):
    """Strings, lines and spaces by the hundred thousand, made up for this test."""
    random = np.random.default_rng(5)
    image = "".join(random.choice(list("ABCDEFGHabcdefgh0123"), 1_000_000))
    hidden = "a1" * 500_000 + "hG7kQ2mZx9RtB4vN1sWd"
    found = secret_scan.find_secrets(table(spark, [(1, image), (2, hidden), (3, "a1" * 500_000)])).where("kind = 'entropy'")
    assert sorted((r.doc_id, r.end) for r in found.select("doc_id", "end").collect()) == [(1, 1_000_000), (2, 1_000_020)]

    line = "This line stands in many documents."
    many = "\n".join(f"line {i}" for i in range(200_000))
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, [(1, f"{line}\n{many}"), (2, line), (3, line)])).collect()}
    assert got == {1: many, 2: "", 3: line}


def test_empty_tables(spark):
    none = table(spark, [])
    assert secret_scan.secret_report(none).isEmpty() and license_scan.find_licenses(none).isEmpty()
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
    assert count_tokens(spark.createDataFrame([], "doc_id long, parts array<string>"), VOCABULARY).isEmpty()


def test_licenses(spark):
    text = " ".join(words(10, 40)) + ".\nReleased under the MIT License.\n" + license_scan.NOTICES[2][1].replace("Redistribution", "Copying")
    got = {r.doc_id: [n.license for n in r.notices] for r in license_scan.find_licenses(table(spark, [(1, text), (2, None), (3, "MIT")])).collect()}
    assert got == {1: ["MIT", "BSD"], 2: [], 3: []}


def test_licenses_that_begin_alike(spark):
    """The two texts of the BSD family, numbered, with bullets, and with a word changed."""
    start = "Copyright (c) 2020, A. N. Author\n\nRedistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
    conditions = [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n",
    ]
    end = '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED.'
    rows = []
    for n in (2, 3):
        numbered = start + "".join(f"{k}. {c}" for k, c in enumerate(conditions[:n], 1)) + end
        rows += [(10 * n, numbered), (10 * n + 1, start + "".join(f"* {c}" for c in conditions[:n]) + end), (10 * n + 2, numbered.replace("documentation", "manual"))]
    got = {r.doc_id: [x.license for x in r.notices] for r in license_scan.find_licenses(table(spark, rows)).collect()}
    assert got == {i: [f"BSD-{i // 10}-Clause"] for i, _ in rows}


def test_licenses_by_version_and_one_after_the_other(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"
    lesser = gnu.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")
    share = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    rows = [(1, gnu), (2, "Released under the MIT License.\n" * 3), (3, lesser), (4, share), (5, gnu.replace("version 2", "version 9"))]
    got = {r.doc_id: [n.license for n in r.notices] for r in license_scan.find_licenses(table(spark, rows)).collect()}
    assert got == {1: ["GPL-2.0"], 2: ["MIT"] * 3, 3: ["LGPL-2.1"], 4: ["CC-BY-SA-4.0"], 5: []}
    every = license_scan.find_licenses(table(spark, [(i, text) for i, (_, text) in enumerate(license_scan.NOTICES)]))
    assert {r.doc_id: {n.license for n in r.notices} for r in every.collect()} == {i: {name} for i, (name, _) in enumerate(license_scan.NOTICES)}


def test_shared_passages(docs):
    got = {r.doc_id: r for r in shared_passages.passage_report(docs).collect()}
    assert set(got) == {0, 1, 7, 8} and got[8].component_id == 7 and got[8].sources == [7]
    span = got[8].spans[0]
    assert abs(span.start - 20) <= 8 and abs(span.end - 80) <= 8
    assert shared_passages.passage_report(docs.limit(0)).isEmpty()


def test_altered_paragraphs_are_found(spark):
    """300 paragraphs of 50 words, each with a copy that has another word in its middle."""
    rows = []
    for i in range(300):
        own = words(1000 + i, 50)
        rows += [(2 * i, " ".join(own)), (2 * i + 1, " ".join([*own[:25], "changed", *own[26:]]))]
    pairs = [(2 * i, 2 * i + 1) for i in range(300)]
    assert sorted((r.a, r.b) for r in shared_passages.shared_passages(table(spark, rows)).collect()) == pairs


def test_passages_hidden_behind_a_common_phrase(spark):
    """All texts share 30 words with the first one; two later ones share the 60 around them."""
    phrase, around = words(50, 30), words(51, 30)
    rows = [(0, words(52, 40) + phrase + words(53, 40))]
    rows += [(i, words(60 + i, 40) + phrase + words(90 + i, 40)) for i in range(1, 9)]
    rows += [(i, words(120 + i, 40) + around[:15] + phrase + around[15:] + words(150 + i, 40)) for i in (10, 11)]
    got = shared_passages.shared_passages(table(spark, [(i, " ".join(x)) for i, x in rows])).collect()
    assert [(r.a, r.b) for r in got] == [(10, 11)]
    span = got[0].spans[0]
    assert abs(span.start - 40) <= 8 and abs(span.end - 100) <= 8


def test_altered_passages_hidden_behind_common_phrases(spark):
    """Two altered copies of a passage; each of its keys also stands in an earlier text that has only a part of it."""
    passage = words(160, 60)
    rows = [(i, words(170 + i, 40) + passage[at : at + 28] + words(180 + i, 40)) for i, at in enumerate(range(0, 36, 4))]
    rows += [(20, words(190, 40) + passage + words(191, 40)), (21, words(192, 40) + [*passage[:30], "changed", *passage[31:]] + words(193, 40))]
    got = shared_passages.shared_passages(table(spark, [(i, " ".join(x)) for i, x in rows])).collect()
    assert [(r.a, r.b) for r in got] == [(20, 21)]


def test_pieces_of_different_paragraphs_are_no_passage(spark):
    one, two = words(70, 25), words(71, 25)
    far, close = [*one, *words(72, 500), *two], [*words(73, 30), *one, *two, *words(74, 30)]
    assert shared_passages.shared_passages(table(spark, [(1, " ".join(far)), (2, " ".join(close))])).isEmpty()


def test_repetitive_passages(spark):
    """A passage that repeats itself, and one that stands twice."""
    rhyme, passage = words(80, 7) * 10, words(81, 60)
    rows = [(1, rhyme + words(82, 50)), (2, words(83, 50) + rhyme), (3, passage + words(84, 90) + passage), (4, words(85, 9) + passage)]
    got = shared_passages.shared_passages(table(spark, [(i, " ".join(x)) for i, x in rows])).collect()
    assert {(r.a, r.b) for r in got} == {(1, 2), (3, 4)}


def test_tokens(spark):
    assert attribute(np.array([2, 2, 3]), np.array([3, 0, 4])).tolist() == [2, 0, 1]
    rows = spark.createDataFrame([(1, ["Hello wor", "ld, é\n", None]), (2, None), (3, []), (4, ["a", " " * 5_000_000, "b"])], "doc_id long, parts array<string>")
    got = {r.doc_id: r for r in count_tokens(rows, VOCABULARY).collect()}
    assert sum(got[1].part_tokens) == got[1].n_tokens > 3 and len(got[1].part_tokens) == 3
    assert got[2].n_tokens == got[3].n_tokens == 0
    assert got[4].part_tokens[0] == 1 and got[4].n_tokens > 3


def test_long_white_space_gives_the_same_tokens():
    with open(VOCABULARY, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encode = encoder(ranks)
    for gap in (" " * 5000, "\n" * 1501, "\t \n" * 700, "\u2003" * 1200, "\x1f" * 1100):
        for text in (f"one{gap}two's{gap}", gap, f"{gap}7", f"a {gap}\n-{gap} b"):
            assert encode(text) == plain.encode_ordinary(text)


def test_chats(spark):
    """The turns are made up."""
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "no"), (4, 0, "user", "hi"), (4, 1, "assistant", "no"), (5, None, None, None), (3, 1, "assistant", "no")]
    got = {r.conv_id: r for r in format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert {i: (r.n_turns, r.copies) for i, r in got.items()} == {2: (2, 1), 3: (2, 2), 5: (1, 1)}
    assert got[2].text == "<|user|>\nhi<|end|>\n<|assistant|>\nyes < |end|><|end|>\n"


def test_line_digest_is_that_of_the_kept_text(spark, tmp_path):
    from facetspark.llm.repeated_lines import run_repeated_lines

    table(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in run_repeated_lines(spark, str(tmp_path)).collect()}
    assert (got[2].n_lines, got[2].n_dropped, got[2].kept_sha256) == (1, 0, hashlib.sha256(b"").hexdigest())
    assert got[4].n_lines == 2
