"""Operators on all documents of a table against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from claimstar.llm import language, licenses, near_duplicates, personal_data, repeated_lines, secrets
from claimstar.llm.common import read_documents


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {row.doc_id: row.text or "" for row in read_documents(spark, tables).collect()}


def base_spans(text, kinds):
    """Spans of each kind whose match holds, by start and then by the order of kinds."""
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m)]
    return [span for _, _, span in sorted(found)]


def digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_secrets(spark, data_root):
    tables = str(data_root / "sf0.01")  # the smallest table has none
    texts = {row.doc_id: row.text or "" for row in read_documents(spark, tables).collect()}
    kinds = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    expected = {i: base_spans(text, kinds) for i, text in texts.items()}
    assert sum(map(bool, expected.values())) > 3
    assert {row.doc_id: row.base_sha256 for row in secrets.document_secrets(spark, tables).collect()} == {i: digest(spans) for i, spans in expected.items()}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data(spark, tables, texts):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    expected = {i: base_spans(text, kinds) for i, text in texts.items()}
    assert sum(map(bool, expected.values())) > 3
    found = {row.doc_id: row.base_sha256 for row in personal_data.document_personal_data(spark, tables).collect()}
    assert found == {i: digest(spans) for i, spans in expected.items()}


def test_fingerprints_and_their_groups(spark, tables, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(run), seed=42) for run in runs]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        lowest = {i: min(group[k] for k in prints if (prints[i] ^ prints[k]).bit_count() <= 3) for i in prints}
        changed, group = lowest != group, lowest
    found = near_duplicates.document_near_copies(spark, tables).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_repeated_lines(spark, tables, texts):
    first, windows = {}, []
    for i in sorted(texts):
        lines = [(n, line.strip(" \t\x0b\f\r")) for n, line in enumerate(texts[i].split("\n")) if line.strip(" \t\x0b\f\r")]
        for start in range(max(1, len(lines) - 2) if lines else 0):
            window = lines[start : start + 3]
            key, covered = tuple(line for _, line in window), [n for n, _ in window]
            windows.append((i, key, covered))
            first.setdefault(key, (i, covered))
    gone = defaultdict(set)
    for i, key, covered in windows:
        if first[key] != (i, covered):
            gone[i] |= set(covered) - set(first[key][1] if first[key][0] == i else ())
    expected = {i: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i]) for i, text in texts.items()}
    found = {row.doc_id: row.text or "" for row in repeated_lines.document_repeated_lines(spark, tables).collect()}
    assert found == expected and sum(map(bool, gone.values())) > 3


def test_licence_cosines(spark, texts):
    lines = Counter(line.lower() for text in texts.values() for line in text.split("\n") if re.search("licen|version", line, re.I))
    lines.update({"this program comes under the gnu general public license, version 2": 5, "no term in common": 3})
    terms = lambda text: Counter(re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower()))
    files = Counter()
    for line, n in lines.items():
        files.update({term: n for term in terms(line)})
    weighted = lambda text: {term: n * (math.log((1 + lines.total()) / (1 + files[term])) + 1) for term, n in terms(text).items()}
    norm = lambda vector: math.sqrt(sum(x * x for x in vector.values()))
    templates = [(name, weighted(text)) for name, variants in licenses.TEMPLATES.items() for text in variants]
    expected = {}
    for line in lines:
        own = weighted(line)
        best = max((sum(x * t.get(term, 0) for term, x in own.items()) / (norm(own) * norm(t)), name) for name, t in templates)
        if best[0] >= licenses.LEAST_COSINE:
            expected[line] = (best[1], round(best[0], 9))
    rows = [(line, line, n) for line, n in lines.items()]
    found = licenses.match_templates(spark.createDataFrame(rows, "digest string, passage string, n long")).collect()
    assert {row.digest: (row.licence, round(row.cosine, 9)) for row in found} == expected and expected


def test_language_bits(spark, tables, texts):
    docs = read_documents(spark, tables)
    model = language.train(docs)
    names = {row.doc_id: row.lang for row in docs.collect()}
    learned = {(names[i], text) for i, text in texts.items() if names[i] and text}
    codes = language.codewords(len(model.languages))
    counts = {name: Counter() for name in model.languages}
    for name, text in learned:
        counts[name].update(language.ngram_cells(text).tolist())
    documents = Counter(name for name, _ in learned)
    cells = sorted(set().union(*counts.values()))[::97]
    for bit in range(codes.shape[1]):
        share = {}
        for sign in (1, -1):
            side = [name for name, code in zip(model.languages, codes, strict=True) if code[bit] == sign]
            weights = {name: (documents[name] + 1) / sum(documents[x] + 1 for x in side) for name in side}
            total = {name: counts[name].total() + 0.1 * language.CELLS for name in side}
            share[sign] = [sum(weights[name] * (counts[name][cell] + 0.1) / total[name] for name in side) + 1e-9 for cell in cells]
        assert np.allclose(model.weights[cells, bit], np.log(share[1]) - np.log(share[-1]), atol=1e-4)
