"""Search, license, benchmark, passage and personal-data operators against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketmart.llm import (
    decontamination,
    jobs,
    language_id,
    license_scan,
    metric_search,
    personal_data,
    repeated_passages,
)
from basketmart.llm.suffixes import suffix_array

DOCS = "doc_id long, text string, n_words string, spans int, items int"


def documents(spark, texts):
    """Made-up texts with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(symbols):
    order = suffix_array(np.array(symbols, dtype=np.int64))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "PAGE", 8)
    monkeypatch.setattr(metric_search, "TREE_ROWS", 150)
    monkeypatch.setattr(metric_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=6) if i % 3 else np.ones(6)).round(2).tolist() for i in range(600)}
    odd = [(900, None), (901, [1.0, None, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [9.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    table = table.select("vec_id", metric_search.scaled_floor("embedding").alias("vector"))
    found = metric_search.top_k_by_product(table, table.where("vec_id % 50 = 0 OR vec_id > 899"), k=5)
    rows = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 600, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert rows == expected
    assert metric_search.top_k_by_product(table.limit(0), table.limit(0)).count() == 0


def test_notices_are_found_with_changes_and_repeats(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [
        f"Some prose before. {notice} And after, the end of this work.",
        f"{notice} {notice}",
        notice.replace("GNU ", "").replace("work", "book"),
        "the this is under version of a general work",
        "word " * 50_000 + "Released under the\nMIT  License" + " word" * 10,
        "",
        None,
    ]
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    found = sorted((r.doc_id, r.license, r.first_word, r.end_word) for r in rows)
    assert found == [(0, "GPL-3.0", 3, 15), (1, "GPL-3.0", 0, 12), (1, "GPL-3.0", 12, 24), (2, "GPL-3.0", 0, 11), (4, "MIT", 50_000, 50_005)]
    assert {r.doc_id: round(r.coverage, 2) for r in rows}[2] == round(10 / 12, 2)


def test_related_licenses_are_told_apart():
    templates = license_scan.templates_of(license_scan.common_notices())

    def licenses(text):
        return [notice[0] for notice in license_scan.find_notices(decontamination.words_of(text.encode()), templates, 0.8)]

    for license, wordings in license_scan.common_notices().items():
        assert all(licenses(f"Some prose. {wording} More prose.") == [license] for wording in wordings.split("\n\n"))
    assert licenses("This work is licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0"]
    assert licenses("This work is licensed under the GNU General Public License, version 2.") == ["GPL-2.0"]
    assert licenses("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.") == ["CC-BY-4.0", "CC-BY-SA-4.0"]
    assert licenses("Released under the BSD License.") == ["BSD"]
    prose = decontamination.words_of(b"What is there of prose ends. Licensed under CC BY-NC 4.0.")
    assert license_scan.find_notices(prose, templates, 0.8) == [("CC-BY-NC-4.0", 1.0, 6, 13)]
    assert licenses("Released under the Example License.") == []


def _common_words(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for word in a:
        before = row[:]
        for j, other in enumerate(b):
            row[j + 1] = before[j] + 1 if word == other else max(row[j], before[j + 1])
    return row[-1]


def test_tags_titles_and_listed_licenses():
    templates = license_scan.templates_of(license_scan.common_notices())

    def licenses(text):
        return [notice[0] for notice in license_scan.find_notices(decontamination.words_of(text.encode()), templates, 0.8)]

    assert licenses("# SPDX-License-Identifier: MIT") == ["MIT"] and licenses("SPDX-License-Identifier: MIT-0") == ["MIT-0"]
    assert licenses("SPDX-License-Identifier: Apache-2.0 OR MIT") == ["Apache-2.0", "MIT"]
    assert licenses("SPDX-License-Identifier: Unheard-Of-2.0") == []
    assert licenses("This project is MIT licensed.") == ["MIT"] and licenses("It is from MIT and licensed to others.") == []
    assert licenses("Licensed under the MIT License or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert licenses("Licensed under the MIT License. The MIT License is short.") == ["MIT"]
    apache = "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    gnu = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.\nEveryone is permitted to copy and \
distribute verbatim copies of this license document, but changing it is not allowed."
    assert licenses(apache) == ["Apache-2.0"] and licenses(gnu) == ["GPL-3.0"]


def test_coverage_equals_a_plain_alignment():
    wording = license_scan.TEXTS["MIT"][0]
    template = decontamination.words_of(wording.encode())
    templates = license_scan.templates_of({"MIT": wording})
    for step in range(3, 12):
        # Every step-th word is missing, and an unknown one stands before every seventh.
        left = [word for at, word in enumerate(template) if at % step]
        text = [part for at, word in enumerate(left) for part in ([b"unheard", word] if at % 7 == 0 else [word])]
        covered = _common_words(text, template) / len(template) if templates[0].telling.issubset(text) else 0
        found = license_scan.find_notices(text, templates, 0.8)
        assert [round(notice[1], 9) for notice in found] == ([round(covered, 9)] if covered >= 0.8 else [])


def test_notices_may_lack_words_that_stand_elsewhere(spark):
    notice = "This work is licensed under the GNU General Public License, version 3."
    changed = notice.replace("GNU ", "")
    texts = [f"{notice} Some prose. {changed}", "A gnu grazes. " + "word " * 500 + changed, f"{notice} " * 3]
    found = sorted((r.doc_id, r.license, r.first_word, r.end_word) for r in license_scan.scan_licenses(documents(spark, texts)).collect())
    places = [(0, 0, 12), (0, 14, 25), (1, 503, 514), (2, 0, 12), (2, 12, 24), (2, 24, 36)]
    assert found == [(doc, "GPL-3.0", first, end) for doc, first, end in places]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=12), st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=12))
def test_alignment_matches_equal_words_in_order(text, template):
    pairs = license_scan.align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_benchmark_windows_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma", "déjà", "x1", "q"]
    texts = [None, "", "?!", *(", ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(60))]
    items = [("10", " ".join(rng.choices(words, k=30))), ("9", "beta - GAMMA alpha"), ("9", "x1 x1 x1 x1"), ("7", ""), (None, "q")]
    items += [(str(i), " ".join(rng.choices(words[:4], k=14))) for i in range(20, 30)]
    texts += [f"alpha {items[0][1]} q", items[0][1][:-6] + items[0][1]]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def plain(text):
        w = decontamination.words_of((text or "").encode())
        hit, names = set(), set()
        for name, item in items:
            v = decontamination.words_of(item.encode())
            n = min(13, len(v))
            for i in range(len(v) - n + 1 if n and name else 0):
                for j in range(len(w) - n + 1):
                    if w[j : j + n] == v[i : i + n]:
                        hit |= set(range(j, j + n))
                        names.add(name)
        return len(w), len(hit), sorted(names)

    expected = {i: plain(t) for i, t in enumerate(texts)}
    for block_bytes in (decontamination.BLOCK_BYTES, 400):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
        rows = decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
        assert all(r.n_hit == sum(s.end - s.first for s in r.spans) for r in rows)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 100])
def test_every_row_is_searched_by_itself(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    benchmark = spark.createDataFrame([(str(i), f"item{i} text") for i in range(9)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "item1 text"), (1, "a b item2 text"), (None, "c"), (None, "item3 text d")], "doc_id long, text string")
    rows = decontamination.find_benchmark_passages(docs, benchmark).collect()
    found = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in rows)
    assert found == [(0, 1, 0, []), (0, 3, 2, ["3"]), (1, 2, 2, ["1"]), (1, 4, 2, ["2"])]


@pytest.mark.parametrize("frequent", [2_000, 3])
def test_passages_of_earlier_documents_go(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rng = random.Random(5)
    source = [f"w{rng.randint(0, 300)}" for _ in range(2000)]
    texts: list[str | None] = [None, "", "short text", "same " * 400, "same " * 120 + "end"]
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            at = rng.randint(0, 1800)
            part = source[at : at + rng.randint(30, 150)]
            part[rng.randrange(len(part))] = rng.choice([part[0], "edited"])
            words += part
        texts.append("\t".join(words))
    texts += texts[10:40]
    first: dict[tuple, int] = {}
    split = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(split):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, w in enumerate(split):
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert bytes(rows[i].text) == b" ".join(x for j, x in enumerate(w) if j not in gone)


@pytest.mark.parametrize("frequent", [2_000, 0])
def test_passages_go_wherever_their_document_repeats_them(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    a, b, x = (" ".join(f"{name}{i}" for i in range(60)) for name in "abx")
    texts = [f"{a} {x}", " ".join([a, b] * 3), " ".join([b, a] * 2)]
    rows = {r.doc_id: bytes(r.text).decode() for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: " ".join([b] * 3), 2: ""}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    ]
    spans = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            good = [True, max(map(int, m[0].split("."))) <= 255 if kind == 1 else True, 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, 10 <= len(digits) <= 15]
            if good[kind]:
                spans.append((m.start(), m.end(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


@settings(max_examples=500, deadline=None)
@given(st.text("a@b.-_+ ()0123456789é", max_size=60))
def test_patterns_equal_plain_expressions(text):
    assert personal_data.pattern_spans(text) == plain_spans(text)


def test_field_keeps_pattern_spans_and_adds_repetitions(spark, data_root):
    field = personal_data.train_field(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    # Made-up personal data.
    text = "Write to bob.smith7@mail.example.com or ring +1 (555) 234-9876. Room 12. Later: 234-9876 is busy."
    (spans,) = personal_data.find_spans([text], field)
    assert [s[:3] for s in spans if s[3]] == plain_spans(text)
    assert [text[a:b] for a, b, _, certain in spans if not certain] == ["234-9876"]
    docs = documents(spark, [text, None, "", "no data here", "9" * 30_000, text])
    clean = [r[0] for r in docs.select(personal_data.redacted(field)("text")).collect()]
    assert clean[0] == "Write to [EMAIL] or ring [PHONE]. Room 12. Later: [PHONE] is busy." == clean[5]
    assert clean[1:4] == [None, "", "no data here"]


def test_field_follows_numbers_in_other_formats_and_far_away(spark, data_root):
    field = personal_data.train_field(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    # Made-up phone numbers.
    for number, again in [
        ("+1-555-234-9876", "555-234-9876"),
        ("+44 20 7946 0958", "020 7946 0958"),
        ("+1 (555) 234-9876", "555 234 9876"),
    ]:
        text = f"Ring {number} now." + f" Later {again} is busy." * 40
        (spans,) = personal_data.find_spans([text], field)
        assert [text[a:b] for a, b, _, certain in spans if not certain] == [again] * 40


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth.where("lang IS NOT NULL"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows) > 0


def test_language_of_odd_texts(spark):
    model = language_id.fit(["the cat and the dog"] * 20 + ["der hund und die katze"] * 20, ["en"] * 20 + ["de"] * 20)
    docs = documents(spark, [None, "", "123 ?!", "the cat " * 100_000, "и"])
    rows = docs.select(language_id.language_of(model)("text").alias("found")).select("found.*").collect()
    assert [r.lang_pred for r in rows[:4]] == ["und", "und", "und", "en"]
    assert rows[4].lang_pred in ("de", "en") and not any(r.accepted for r in rows[:3])
    empty = language_id.train_language_model(docs.selectExpr("*", "CAST(NULL AS string) AS lang"))
    assert empty.predict("the cat")[0] == "und"


def test_the_field_trains_on_a_sample_that_does_not_grow(spark):
    # Made-up texts: one in a third of all rows, the others different, all with a digit.
    rows = [(i, "call 5 now" if i % 3 == 0 else f"number {i}") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(30)
    sampled = []
    original, personal_data.fit_field = personal_data.fit_field, sampled.extend
    try:
        personal_data.train_field(docs, sample_rows=200)
    finally:
        personal_data.fit_field = original
    assert 100 <= len(sampled) == len(set(sampled)) <= 200


def test_the_field_labels_texts_without_any_pattern():
    # Made-up weights: a token of 10 to 13 digits is a phone number, all others are nothing.
    unary = np.zeros((15, personal_data.OTHER + 1))
    unary[0, personal_data.OTHER], unary[11, personal_data.KINDS.index("phone")] = 5, 10
    none = np.zeros((personal_data.OTHER + 1,) * 2)
    field = personal_data.SkipChainField(unary, none, none)
    # A made-up number that no pattern matches.
    assert personal_data.find_spans(["call 5550100123 now"], field) == [[(5, 15, 3, False)]]
