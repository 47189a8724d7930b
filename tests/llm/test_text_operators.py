"""Operators on texts and URLs against brute force and the tokenizers' own
libraries. All texts are made up for the tests."""

import itertools
import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clinical_lake.llm import byte_bpe, licences, packing, piece_counts, simhash, urls
from clinical_lake.llm.runtime import tokenizer_file
from clinical_lake.operators import components

DOCUMENTS = "doc_id bigint, text string, lang string, id bigint, score double, rows int"
ODD_TEXTS = [
    None, "", " ", "   ", "a", "a ", " a", "a  b", "a\n \tb", "\r\n\r\n x", "a\x1fb \x1c c", "x" * 3000, "ab" * 2000, " " * 300 + "z", "é▁b ▁",
    "Don't 'S we'll 123 4.5!! ,,  ..\t x", "日本語 テキスト 🙂🙂 a b\u3000c", "<|endoftext|> <s> </s>", "e\u0301te\u0301 ﬁn İ Σας", "'" * 50, "٣٤٥ ½ $$$%%%",
]


def _texts(n=400):
    draw = random.Random(5)
    return ODD_TEXTS + ["".join(draw.choice(" \n\tab'É.,1 \x1c世e") for _ in range(draw.randint(0, 60))) for _ in range(n)]


def _documents(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, 7, 0.5, 1) for i, t in enumerate(texts)], DOCUMENTS)


def test_longest_rule_wins_for_every_url(spark):
    draw, rows = random.Random(1), [None, "", "no scheme", "http://", "HTTP://NET/", "http://a.net?x=/", "http://net/" + "p" * 70_000, "x://example.net/en/#/de/"]
    for _ in range(500):
        host = ".".join(draw.choices(["net", "example", "com", "org", "a", "EXAMPLE"], k=draw.randint(1, 4)))
        rows.append(f"http://{host}{draw.choice(['', '/', '/en/', '/de/x', '/fr/a.net/', '?q', '#f', '/en'])}{draw.choice(['', '?a=/en/', 'z'])}")
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    for row in urls.judge_urls(pages, urls.PAGE_RULES).collect():
        url = rows[row.page_id]
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
        host, slash, path = rest[:end].partition("/")
        host, path = host.lower(), slash + path
        fits = [r for r in urls.PAGE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (row.host, row.path) == (host, path)
        assert (row.rule, row.verdict) == ((best.text, best.verdict) if best else (None, "allow"))


def test_wildcards_in_rules():
    rules = (urls.UrlRule("block", "ads*.com"), urls.UrlRule("block", "b.org", "/*/private/"), *[urls.UrlRule("block", f"h{i}.net", "/" + "q" * i) for i in range(60)])
    found = urls.GlobAutomaton(rules).best([b".ads-1.com/", b".x.ads.com/p", b".ads/.com/", b".b.org/a/b/private/c", b".b.org/private/", b".h59.net/" + b"q" * 59, b".h59.net/q"])
    assert found.tolist() == [0, 0, -1, 1, -1, 61, -1]


def _fingerprint(text, n):
    words = (text or "").encode().translate(simhash.LOWER_ASCII).split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    base = [draw.choices(words, k=300) for _ in range(8)]
    texts = _texts(60) + [" ".join(b) for b in base] * 2
    for b in base * 12:
        changed = list(b)
        changed[draw.randrange(300)] = "other"
        texts.append(" ".join(changed))
    prints = [_fingerprint(t, 3) for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        low = [min(low[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(_documents(spark, texts), 3, 2).collect()}
    assert got == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, low))}
    kept = simhash.without_near_duplicates(_documents(spark, texts), 3, 2)
    assert kept.columns == _documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low))


def test_different_texts_of_one_id_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(7, texts[0]), (7, texts[1]), (3, texts[2]), (7, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[0]), (9, texts[1]), (3, texts[2])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(7, texts[0]), (7, texts[1]), (3, texts[2]), (None, texts[3])]))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_every_plan_finds_all_near_fingerprints(spark, distance):
    draw = random.Random(distance)
    values = {draw.getrandbits(64) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for v in list(values) for _ in range(5)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(signed)], "print bigint, id bigint")
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert {(r.a, r.b) for r in simhash.near_pairs(rows, distance).collect()} == want


def test_components_of_a_long_chain_and_of_stars(spark):
    order = random.Random(2).sample(range(100), 100)
    edges = list(zip(order, order[1:])) + [(500, i) for i in range(501, 560)] + [(700, 700), (801, 800), (800, 801)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(100)}, **{i: 500 for i in range(500, 560)}, 800: 800, 801: 800}


def test_token_counts_equal_the_library(spark):
    texts, path = _texts(), tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = piece_counts.count_tokens(_documents(spark, texts), path, limit=20).collect()
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 20) for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows)) == want


def test_byte_pairs_equal_the_library_and_come_back(spark):
    texts, path = _texts(), tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.coder(path).tokens)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, t in enumerate(texts):
        ids = library.encode_ordinary(t or "")
        want.append((i, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((t or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.digest_documents(_documents(spark, texts), path).collect())) == want


def test_long_words_leave_no_memory():
    """Texts without spaces are one word each."""
    texts = [f"{i}日本語の文" * 40 for i in range(30)] + ["a b c", " x y"]
    pieces, words, pairs = piece_counts.counter(tokenizer_file("piece_bpe_32k.model")), packing.word_tokens(tokenizer_file("word_bpe_49k.json")), byte_bpe.coder(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in texts:
        pieces.count(text), words.encode(text.encode()), pairs.encode(text)
    assert all(len(w) <= 64 for kept in (pieces.counts, words.kept, pairs.words, pairs.others) for w in kept)


def test_packing_keeps_every_token_once(spark):
    texts, path = _texts() + ["word " * 5000], os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.tokenized_pieces(_documents(spark, texts), path, 64, 0), packing.Capacity(64)).collect()
    tokenizer, want = Tokenizer.from_file(path), {}
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 64):
            part = np.array(ids[at : at + 64], "<u4")
            want[i, at // 64] = (at, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    total = sum(n for _, n, _ in want.values())
    assert max(ends.values()) <= 64 and len(ends) <= -(-total // 64) + 1


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_all_capacities_hold(by):
    counts = {n: 40 for n in range(1, 100, 7)}
    plan = packing.plan_sequences(counts, packing.Capacity(128, documents=4, attention=10_000, by=by))
    packed = Counter()
    for times, pieces in plan:
        assert sum(pieces) <= 128 and len(pieces) <= 4 and sum(n * n for n in pieces) <= 10_000
        packed.update({n: times * k for n, k in Counter(pieces).items()})
    assert packed == counts


def test_licence_notices(spark):
    ordinary = ["the people of the town met under the bridge", "a general view of this work", "public terms are the same", "it was free of charge for any person"] * 20
    texts = ["Some words.\nReleased under the MIT License.\nMore words", "Licensed under CC BY-NC 4.0.", "the general public is under the law", None, "", "x " * 5000]
    found = licences.scan(_documents(spark, texts), licences.fit(ordinary)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(0, 1, "MIT"), (1, 0, "CC-BY-NC")]


def test_licence_notices_wrapped_over_lines():
    text = """/* Made up for the test.
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
"""
    found = list(licences.fit(["the people of the town met under the bridge"] * 20).notices(text, 0.5, 0.6))
    assert [(n[0], n[1]) for n in found] == [(1, "GPL"), (7, "BSD")]
    assert found[1][4] == text[text.index("Redistribution") :].strip()


def test_reserved_rights_are_a_notice():
    """Also where such lines are among the ordinary paragraphs."""
    model = licences.fit(["the people of the town met under the bridge", "all rights of the town", "All rights reserved."] * 20)
    text = "Some words\nAll rights reserved.\nall the rights were kept\n(c) 2020 A. Name. Alle Rechte vorbehalten."
    assert [(n[0], n[1]) for n in model.notices(text, 0.5, 0.6)] == [(1, "Rights reserved"), (3, "Rights reserved")]


def test_every_notice_of_a_long_line_counts():
    words = "the people of the town met under the bridge "
    text = words * 30 + "Released under the MIT License. Licensed under the Apache License, Version 2.0. " + words * 30 + "Licensed under CC BY-NC 4.0. " + words
    found = licences.fit([words] * 20).notices(text, 0.5, 0.6)
    assert [(n[0], n[1]) for n in found] == [(0, "MIT"), (0, "Apache"), (0, "CC-BY-NC")]


@pytest.fixture(scope="module")
def licence_model():
    return licences.fit(["the people of the town met under the bridge", "a general view of this work", "public terms are the same"] * 20)


@pytest.mark.parametrize("family, text", [
    ("AGPL", "Licensed under the GNU Affero GPL."),
    ("GPL", "This work is licensed under the GNU General Public License, version 2."),
    ("EPL", "This project is licensed under the Eclipse Public License, version 2.0."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-SA", "This work is licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("MIT", "# SPDX-License-Identifier: MIT"),
    ("MIT", "It was not so. Released under the MIT License."),
    (None, "Not licensed under the MIT License."),
    (None, "This project is no longer released under the MIT License."),
    (None, "Licensed under the Riverside Public License, version 2.0."),
    (None, "SPDX-License-Identifier: Riverside-2.0"),
])
def test_each_licence_has_its_own_family(licence_model, family, text):
    assert [n[1] for n in licence_model.notices(f"Some words\n\n{text}\n", 0.5, 0.6)] == ([family] if family else [])


def test_stretches_like_a_wording_against_all_stretches(licence_model):
    draw, wordings = random.Random(3), [text for texts in licences.NOTICES.values() for text in texts]
    for _ in range(60):
        words = []
        for text in draw.choices(wordings, k=4):
            words += [w for w in licences.words_of(text) if draw.random() > 0.1] + draw.choices(["the", "town", "under"], k=15)
        found = set(licence_model.stretches(words, 0.6))
        for start, end in found:
            assert max(len(licences.grams(words[start:end]) & known) / len(known) for _, known in licence_model.wordings) >= 0.6
        for length, known in licence_model.wordings:
            pairs = [at for at in range(len(words) - 1) if " ".join(words[at : at + 2]) in known]
            for start, last in itertools.combinations(pairs, 2):
                if last + 2 - start <= length and len(licences.grams(words[start : last + 2]) & known) >= 0.6 * len(known):
                    assert any(a < last + 2 and start < b for a, b in found)


def test_licensed_paragraphs(spark, odd_dir):
    """Against the exact wordings that the documents hold."""
    exact = {"GNU General Public License, version 3.": "GPL", "CC BY-NC 4.0.": "CC-BY-NC", "the MIT License.": "MIT", "Apache License, Version 2.0.": "Apache"}
    want = set()
    for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect():
        for number, line in enumerate((row.text or "").split("\n"), 1):
            want |= {(row.doc_id, number, family, line) for words, family in exact.items() if f"under the {words}" in line or f"under {words}" in line}
    found = licences.licensed_paragraphs(spark, odd_dir)
    assert found.columns == ["doc_id", "paragraph", "family", "probability", "likeness", "text"]
    assert want and {(r.doc_id, r.paragraph, r.family, r.text) for r in found.collect()} == want


def test_licence_probabilities_are_calibrated():
    draw = np.random.default_rng(2)
    fair = draw.normal(size=(5000, 4)) * 2
    chance = np.exp(fair) / np.exp(fair).sum(axis=1, keepdims=True)
    target = np.array([draw.choice(4, p=p) for p in chance])
    assert abs(licences.temperature(3 * fair, target) - 3) < 0.4


def test_empty_tables(spark):
    none = _documents(spark, [])
    assert simhash.near_duplicates(none, 3, 2).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert piece_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model"), 1).count() == 0
    assert byte_bpe.digest_documents(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    assert licences.scan(none, licences.fit([])).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id int, url string"), urls.PAGE_RULES).count() == 0


def test_ordinary_paragraphs_come_from_whole_texts(spark):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(1, f"one\n\n{long}"), (2, None), (3, ""), (4, "one\nlast words"), (5, long[:-1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = licences.ordinary_paragraphs(documents)
    assert sorted(p for p in found if not p.startswith("w")) == ["last words", "one", "one"]
    stretches = [p for p in found if p.startswith("w")]
    assert len(stretches) == 2 and all(len(p.split()) == licences.STRETCH and p in long for p in stretches)
    assert len(licences.ordinary_paragraphs(documents, most=2)) == 2
    assert licences.ordinary_paragraphs(documents.limit(0)) == []
