"""Each corpus operator against a plain version of it, and on odd and empty tables."""

from __future__ import annotations

import random
import re
import textwrap
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimstar.llm import (
    byte_pairs,
    exact_duplicates,
    language,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_lines,
    secrets,
)
from claimstar.llm.common import read_documents, tokenizer_file
from claimstar.operators import components


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {row.doc_id: row.text or "" for row in read_documents(spark, tables).collect()}


def made(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")


def test_exact_duplicates_equal_a_plain_grouping(spark, tables, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[ \t-\r]", "", text)].append(doc_id)
    expected = {}
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (keep, len(members), i == keep) for i in members}
    found = exact_duplicates.document_copies(spark, tables).collect()
    assert {row.doc_id: (row.keep_id, row.group_size, row.kept) for row in found} == expected


def test_exact_duplicates_of_odd_rows(odd):
    found = exact_duplicates.exact_duplicates(odd).collect()
    assert len(found) == 9 and sum(row.kept for row in found) == 4
    assert Counter((row.keep_id, row.group_size) for row in found) == {(2, 3): 3, (None, 1): 1, (6, 4): 4, (7, 1): 1}
    kept = exact_duplicates.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == 4
    assert exact_duplicates.drop_exact_duplicates(odd.limit(0)).count() == 0


def test_equal_digests_of_different_texts_are_told_apart(spark):
    docs = made(spark, "abc", "xyz", "a bc", "abcd", "xyz")
    found = exact_duplicates.exact_duplicates(docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert {row.id: (row.keep_id, row.group_size) for row in found} == {1: (3, 2), 3: (3, 2), 2: (2, 2), 5: (2, 2), 4: (4, 1)}


def test_a_later_delivery_is_judged_against_earlier_ones(spark, scratch):
    parts = {"first": [(1, "a b"), (2, "c")], "second": [(3, "ab"), (4, "d")], "third": [(0, "a  b"), (5, "d")]}
    for part, ids in parts.items():
        spark.createDataFrame(ids, "doc_id long, text string").write.parquet(f"{scratch}/{part}")

    def deliver(part, *earlier):
        history = spark.read.parquet(*(f"{scratch}/{name}" for name in earlier)) if earlier else None
        docs = spark.read.parquet(f"{scratch}/{part}")
        found = exact_duplicates.exact_duplicates(docs, store=f"{scratch}/store", delivery=part, history=history)
        return {row.id: (row.keep_id, row.kept, row.group_size) for row in found.collect()}

    assert deliver("first") == {1: (1, True, 1), 2: (2, True, 1)}
    assert deliver("second", "first") == {3: (1, False, 2), 4: (4, True, 1)}
    # Arrivals of an interrupted call, which no record names, don't count, nor does a repeated delivery.
    spark.read.parquet(f"{scratch}/store/arrivals/*").withColumn("attempt", F.lit("lost")).write.parquet(f"{scratch}/store/arrivals/lost")
    assert deliver("second", "first") == {3: (1, False, 2), 4: (4, True, 1)}
    # A longer copy comes too late to take the place of one that was kept.
    assert deliver("third", "first", "second") == {0: (1, False, 3), 5: (4, False, 2)}


def test_fingerprint_links_connect_exactly_the_close_pairs(spark):
    chance = random.Random(7)
    values = [chance.getrandbits(64) for _ in range(600)]
    for value in values[:200]:  # near ones, by one to five flipped bits
        for _ in range(chance.randint(1, 5)):
            value ^= 1 << chance.randrange(64)
        values.append(value)
    found = np.unique(np.array(values, dtype=np.uint64))
    label = np.arange(len(found))
    near = [np.flatnonzero(np.bitwise_count(found ^ value) <= 3) for value in found]
    while (lower := np.array([label[n].min() for n in near])).tolist() != label.tolist():
        label = lower
    rows = spark.createDataFrame([(int(x),) for x in found.view(np.int64)], "fingerprint long")
    # Small leaves and blocks make deep trees and compare some leaves in parts.
    links = near_duplicates.fingerprint_links(rows, 3, leaf=16, block=24)
    parent = {row.node: row.parent for row in components(links).collect()}
    own = [parent.get(int(x), int(x)) for x in found.view(np.int64)]
    assert len(set(zip(own, label))) == len(set(own)) == len(set(label)) < len(found)


def test_near_duplicates_of_odd_rows(odd):
    found = near_duplicates.near_duplicates(odd).collect()
    by_id = defaultdict(set)
    for row in found:
        by_id[row.id].add(row.component_id)
    assert len(found) == 9 and by_id[1] == by_id[2] == {1} and by_id[4] == by_id[5] == by_id[6] == {4}
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "node long, parent long")
    assert {row.parent for row in components(chain).collect()} == {0}


def test_languages_of_held_out_documents(spark, data_root, odd):
    docs = read_documents(spark, str(data_root / "sf0.01"))
    known = {row.doc_id: row.lang for row in docs.collect()}
    found = language.document_languages(spark, str(data_root / "sf0.01")).where("held_out").collect()
    assert np.mean([row.lang_pred == known[row.doc_id] for row in found]) > 0.97
    model = language.train(docs)
    by_id = {row.id: row for row in language.identify_languages(odd, model).collect()}
    assert by_id[4].language == by_id[5].language == by_id[6].language == "und"
    signs = [row.language for row in language.identify_languages(made(spark, "½ ²", "①②", "\u0301", "١٢"), model).collect()]
    assert signs == ["und"] * 4 and language.identify_languages(odd.limit(0), model).count() == 0
    nothing = language.train(docs.limit(0))
    assert {row.language for row in language.identify_languages(odd, nothing).collect()} == {"und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    texts = [(f"the house number {i:b}", "en") for i in range(3000)] + [("das Haus", "de"), ("ein Baum", "de")] + [("la maison", "fr")] * 2000
    model = language.train(spark.createDataFrame(texts, "text string, lang string"), rows=20)
    assert model.languages == ["de", "en", "fr"]


def test_secrets_and_their_ledger(spark, odd, scratch):
    # The secrets are made up for this test.
    docs = made(spark, "é token = \"abc123xyz\" secret:abc", "AKIA" + "Q7" * 9, "ab" * 12 + " " + "ab" * 11, "token=a")
    found = {row.id: [(s.kind, s.start, s.end) for s in row.spans] for row in secrets.find_secrets(docs, ledger=f"{scratch}/l").collect()}
    assert found == {1: [("assign", 2, 20)], 2: [("access", 0, 22)], 3: [("hex", 0, 24)], 4: []}
    again = secrets.find_secrets(docs.unionByName(docs), ledger=f"{scratch}/l")
    assert again.count() == 8 and spark.read.parquet(f"{scratch}/l").count() == 4
    newer = (secrets.Rule("assign", secrets.RULES[0].pattern, 2, 1, version=2),)
    assert {row.id: len(row.spans) for row in secrets.find_secrets(docs, ledger=f"{scratch}/l", rules=newer).collect()} == {1: 2, 2: 0, 3: 0, 4: 1}
    assert secrets.find_secrets(odd).count() == 9 and secrets.find_secrets(odd.limit(0)).count() == 0


def test_repeated_passages_go_where_they_occur_again(spark, odd):
    docs = made(spark, "a\nb\nc\nd", "x\nb\n\nc\n d\ny", "b\nc", "q\nq\nq\nq\nq")
    found = {row.doc.doc_id: row.cleaned for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\n\ny", 3: "b\nc", 4: "q\nq\nq"}
    assert repeated_lines.remove_repeated_lines(odd).count() == 9
    assert repeated_lines.remove_repeated_lines(odd.limit(0)).count() == 0


def test_repeated_texts_of_one_or_two_lines_go(spark):
    docs = made(spark, "one", " one", "two\n\nlines", "two\nlines ", "one\ntwo\nlines", "two")
    found = {row.doc.doc_id: row.cleaned for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: "one", 2: "", 3: "two\n\nlines", 4: "", 5: "one\ntwo\nlines", 6: "two"}


def test_repeated_lines_go_even_where_a_new_passage_begins_with_them(spark):
    docs = made(spark, "a\nb\nc", "a\nb\nc\nx\ny", "c\nx\ny")
    found = {row.doc.doc_id: row.cleaned for row in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {1: "a\nb\nc", 2: "x\ny", 3: ""}


def test_each_licence_header_gets_its_own_name(spark):
    gpl_2 = (
        "/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as\n"
        " * published by the Free Software Foundation; either version 2 of the\n * License, or (at your option) any later version. */\nint x;"
    )
    headers = [("GPL-2.0", gpl_2), ("GPL-3.0", gpl_2.replace("version 2", "version 3"))]
    headers += [("AGPL-3.0", headers[1][1].replace("GNU General", "GNU Affero General"))]
    for licence, texts in licenses.TEMPLATES.items():
        headers += [(licence, text) for text in texts]
        headers += [(licence, "\n".join(f"# {line}" for line in textwrap.wrap(text, 72)) + "\nprint(1)") for text in texts]
    files = [(f"{i}/a.py", text, licence) for i, (licence, text) in enumerate(headers)]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string, expected string")).collect()
    assert len(found) == len(files)
    assert [(row.doc.expected, row.licence, row.doc.text) for row in found if row.licence != row.doc.expected] == []


def test_unlisted_licences_get_no_name(spark):
    texts = ["Released under the Zlib License."] * 60 + ["Released under the GNU General Public License."] * 2 + ["Released under the ISC License."]
    files = spark.createDataFrame([(f"{i}/a.txt", text) for i, text in enumerate(texts)], "path string, text string")
    found = Counter((row.doc.text, row.licence) for row in licenses.find_licenses(files).collect())
    assert found == {(texts[0], None): 60, (texts[60], "GPL"): 2, (texts[62], "ISC"): 1}


def test_packing_returns_every_token_once(spark, tables, texts, odd):
    content = tokenizer_file("byte_bpe_50k.json")
    tokenizer, pieces, windows = Tokenizer.from_str(content), defaultdict(list), Counter()
    for row in packing.pack_documents(read_documents(spark, tables), content).collect():
        pieces[row.id].append((row.start, np.frombuffer(row.tokens, "<u4").tolist()))
        windows[row.sequence_id] += row.length
    for doc_id, text in texts.items():
        assert sum((ids for _, ids in sorted(pieces[doc_id])), []) == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert max(windows.values()) <= 1024 and sum(windows.values()) > 0.98 * 1024 * len(windows)
    assert packing.pack_documents(odd, content).where("start = 0").count() == 9
    assert packing.pack_documents(odd.limit(0), content).count() == 0


def test_encoding_equals_that_of_the_tokenizer():
    content = tokenizer_file("byte_bpe_50k.json")
    encoding, tokenizer, chance = packing.byte_pair_encoding(content), Tokenizer.from_str(content), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "é", "1", ".", "<|endoftext|>", " ", "  \n"]
    for _ in range(500):
        text = "".join(chance.choices(parts, k=chance.randrange(12)))
        assert np.frombuffer(packing.encode([text], encoding)[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
    for text in (" " * 1_000_000 + "x", "\n" * 9999, "a" + "\n " * 300_000, "\t" * 4097 + " b"):
        assert np.frombuffer(packing.encode([text], encoding)[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_byte_pairs_equal_the_tokenizer(spark, texts, odd):
    content = tokenizer_file("word_bpe_49k.json")
    pairs, tokenizer = byte_pairs.BytePairs(content), Tokenizer.from_str(content)
    odd_texts = ["", "aaa aaaa aaaaa", "ΟΔΥΣΣΕΥΣ's İ", "a<|startoftext|>b", "\x1cq 日本語 😀 I'LL 12", "é \x85 ​"]
    whole = [*odd_texts, *list(texts.values())[:60]]
    for text, (ids, decoded) in zip(whole, pairs(whole), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == pairs.decode(ids) == tokenizer.decode(expected, skip_special_tokens=False)
    assert byte_pairs.encode_documents(odd, content).count() == 9
    assert byte_pairs.encode_documents(odd.limit(0), content).count() == 0


def test_quality_measurements_equal_a_plain_count(spark, tables, texts):
    for row in quality.document_quality(spark, tables).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^ \t-\r]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        chars, symbols = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text))
        assert (row.word_chars, row.n_symbols) == (chars, symbols)
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        others = (
            100 * symbols > 5 * chars,
            100 * (len(lines) - len(set(lines))) > 50 * len(lines),
            100 * sum(unicodedata.category(c) == "Lu" for c in text) > 50 * chars,
            not 2 * len(words) <= chars <= 15 * len(words),
        )
        assert row.kept == (not row.base_failed and not any(others))


def test_policies_and_ablation_of_odd_rows(odd):
    ledger = quality.quality_ledger(odd)
    assert ledger.where(quality.passes(quality.PRODUCTION)).count() == quality.drop_low_quality(odd).count() == 0
    alone = {row.rule: (row.failed, row.failed_alone) for row in quality.ablation(ledger, quality.PRODUCTION).collect()}
    assert alone["few_words"] == (5, 5) and alone["repeated_words"][0] == 4
    assert quality.drop_low_quality(odd, quality.Policy("all", 1, ())).columns == odd.columns
    nothing = quality.quality_ledger(odd.limit(0))
    assert nothing.count() == 0 and {tuple(row)[1:] for row in quality.ablation(nothing, quality.PRODUCTION).collect()} == {(0, 0)}


def test_personal_data_is_found_confirmed_and_masked(spark, odd):
    # All persons' data here is made up for this test.
    text = "é write to a.b@c.de or call +1 (555) 010-9999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, 10.0.0.256 10.0.0.7"
    kinds = [(s["kind"], text[s["start"] : s["end"]]) for s in personal_data.personal_spans(text)]
    assert kinds == [("email", "a.b@c.de"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7")]
    assert personal_data.mod97("GB82 WEST 1234 5698 7654 32") and not personal_data.mod97("GB83 WEST 1234 5698 7654 32")
    assert personal_data.masked("Mail a@b.c!") == "Mail <email>!"
    found = personal_data.find_personal_data(odd).collect()
    assert len(found) == 9 and not any(row.spans for row in found)
    assert personal_data.find_personal_data(odd.limit(0)).count() == personal_data.mask_personal_data(odd.limit(0)).count() == 0
    masked = personal_data.mask_personal_data(odd)
    assert masked.columns == odd.columns and sorted(map(str, masked.collect())) == sorted(map(str, odd.collect()))


def test_bank_accounts_end_where_their_country_says():
    # These account numbers are published examples, and the text around them is made up for this test.
    text = "IBAN GB82 WEST 1234 5698 7654 32 BIC ABCDEF, REF AB12 3456 DE89 3704 0044 0532 0130 00 EUR 50, NO9386011117947 OSLO"
    assert personal_data.masked(text) == "IBAN <iban> BIC ABCDEF, REF AB12 3456 <iban> EUR 50, <iban> OSLO"
    assert personal_data.masked("IBAN GB83 WEST 1234 5698 7654 32 BIC") == "IBAN GB83 WEST 1234 5698 7654 32 BIC"


def test_licences_of_notices_and_directories(spark, odd):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c.py", "print(1)"),
        ("a/b/d.py", "# Licensed under the Apache License, Version 2.0\nprint(2)"),
        ("e.py", None),
        (None, "nothing"),
    ]
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {row.doc.path: (row.licence, row.inherited_from) for row in found} == {
        "a/LICENSE": ("MIT", None),
        "a/b/c.py": ("MIT", "a"),
        "a/b/d.py": ("Apache-2.0", None),
        "e.py": (None, None),
        None: (None, None),
    }
    assert licenses.find_licenses(odd, path="file").count() == 9
    assert licenses.find_licenses(odd.limit(0), path="file").count() == 0
