"""Merge trees, aligned tokens and whitening, each against a plain version of the same result."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmart.llm import jobs, merge_tree, token_alignment, whitening
from basketmart.llm.jobs import tokenizer_file

ODD_TEXT = st.text(st.one_of(st.sampled_from("    \n\t'sreab1é▁🙂\x1c"), st.characters(exclude_categories=["Cs"])))
# Made-up texts: odd spacing, scripts, special-token names and long runs.
TEXTS = [None, "", " ", "a", "Hello world, it's 2024!", "two  spaces \n\n x ", "a▁b", "<s> plain", "naïve 你好，世界 🙂 ﬁ", "x" * 4000, "ab " * 900]
SPECIAL = ["<|endoftext|>", "end<|endoftext|> next<|endoftext|><|endoftext|>\n"]


def definition():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec():
    return merge_tree.ByteLevelCodec(definition())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(definition())


def expected_digests(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    decoded = library.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(ODD_TEXT)
def test_merge_tree_gives_the_ids_of_tokenizers(codec, library, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.permutations([(a, b) for a in range(6) for b in range(6)]))
def test_merges_take_the_leftmost_pair_of_the_lowest_rank(ids, pairs):
    merges = [(a, b, 4 + (a + b) % 2) for a, b in pairs[:12]]
    rank = {pair: r for r, pair in enumerate(pairs[:12])}
    expected = list(ids)
    while found := [(rank[pair], i) for i, pair in enumerate(zip(expected, expected[1:])) if pair in rank]:
        r, i = min(found)
        expected[i : i + 2] = [merges[r][2]]
    assert merge_tree.PairMerger(merges).merge(ids) == expected


def test_digests_of_encoded_documents(spark, library, tmp_path):
    texts = TEXTS + SPECIAL
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(3, "a", None, 2), (None, "no id", None, 3)]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int").write.parquet(f"{tmp_path}/documents.parquet")
    found = Counter(tuple(row) for row in jobs.segment_tree_digests(spark, str(tmp_path)).collect())
    assert found == Counter((i, *expected_digests(library, text)) for i, text, *_ in rows)


def test_operators_accept_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert merge_tree.encode_by_merges(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    aligned = token_alignment.align_tokens(docs, definition(), piece_model())
    assert token_alignment.with_link_support(aligned).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0


class PlainAlignment:
    """Groups and links of one text, found by comparing all token ends."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_str(definition()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
        self.a.encode_special_tokens = True

    def piece_bytes(self, number):
        piece = self.b.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def token_bytes(self, number):
        names = {name: byte for byte, name in enumerate(merge_tree.byte_names())}
        return bytes(names[c] for c in self.a.id_to_token(number))

    def __call__(self, text):
        nothing = [], Counter(), 0, 0
        if not text:
            return nothing
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        bytes_a, bytes_b = list(map(self.token_bytes, a)), list(map(self.piece_bytes, b))
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return nothing
        ends_a, ends_b = (list(accumulate(map(len, tokens))) for tokens in (bytes_a, bytes_b))
        common = sorted({*ends_a} & {*ends_b})
        groups = defaultdict(lambda: ([], []))
        for side, (ids, ends) in enumerate([(a, ends_a), (b, ends_b)]):
            for number, end in zip(ids, ends):
                groups[bisect_left(common, end)][side].append(number)
        groups = [groups[i] for i in range(len(common))]
        return groups, Counter((i, j) for left, right in groups for i in left for j in right), len(a), len(b)


@pytest.fixture(scope="module")
def plain():
    return PlainAlignment()


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.Aligner(definition(), piece_model())


@settings(max_examples=200, deadline=None)
@given(st.lists(ODD_TEXT, max_size=5), st.sampled_from([1, 4096]))
def test_groups_and_links_of_any_text(aligner, plain, texts, large_group):
    token_alignment.LARGE_GROUP, kept = large_group, token_alignment.LARGE_GROUP
    try:
        n_a, n_b, n_groups, n_links, written, pairs, counts = aligner(texts)
    finally:
        token_alignment.LARGE_GROUP = kept
    for i, text in enumerate(texts):
        groups, links, a, b = plain(text)
        assert (n_a[i], n_b[i], n_groups[i], n_links[i]) == (a, b, len(groups), links.total())
        assert written[i] == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        assert dict(zip(pairs[i].as_py(), counts[i].as_py())) == {a << 32 | b: n for (a, b), n in links.items()}


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 900)), st.sets(st.integers(1, 900)))
def test_overlaps_of_any_two_cuts(a, b):
    a, b = sorted({*a, 900}), sorted({*b, 900})
    expected = [(bisect_left(a, end), bisect_left(b, end), end in a and end in b) for end in sorted({*a, *b})]
    assert list(zip(*(column.tolist() for column in token_alignment.overlaps(np.array(a), np.array(b))))) == expected


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 200_000])
def test_link_support_over_the_corpus(spark, plain, tmp_path, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    # Made-up documents: a repeated id, a missing id and a text that many rows share.
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(4, "Hello again, world", None), (None, "Hello", None)] + [(9, "it's the same", None)] * 30
    spark.createDataFrame(rows, "doc_id long, text string, n_best string").write.parquet(f"{tmp_path}/documents.parquet")
    aligned = [(doc_id, *plain(text)) for doc_id, text, _ in rows]
    support = Counter(pair for _, _, links, _, _ in aligned for pair in links)
    highest = defaultdict(int)
    for (a, _), count in support.items():
        highest[a] = max(highest[a], count)
    expected = Counter()
    for doc_id, groups, links, a, b in aligned:
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        best = sum(n for pair, n in links.items() if support[pair] == highest[pair[0]])
        total = sum(n * support[pair] for pair, n in links.items())
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        expected[doc_id, a, b, len(groups), links.total(), best, total, digest] += 1
    assert Counter(tuple(row) for row in jobs.aligned_tokens(spark, str(tmp_path)).collect()) == expected


def plain_whitening(vectors, components):
    """Whitening by an eigendecomposition of the covariance of the distinct vectors."""
    fit = np.unique(vectors, axis=0)
    sums = fit.sum(axis=0)
    centred = fit - sums / len(fit)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-values)[:components]
    explained = values[order] / values.sum()
    return (vectors - sums / len(fit)) @ directions[:, order] / np.sqrt(values[order]), explained, ((len(fit) * vectors - sums) ** 2).sum(axis=1)


def test_whitening_equals_an_eigendecomposition(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(300, 12)) * np.geomspace(1, 900, 12)).astype(int) + 1_000_000
    vectors[50:150] = vectors[7]
    # Made-up odd rows: no vector, an empty one, a missing entry and another length.
    odd = [(900, None), (901, []), (902, [1, None]), (903, [1, 2, 3])]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + odd
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"), components=5).orderBy("vec_id", "component").toPandas()
    assert found[["vec_id", "component"]].to_records(index=False).tolist() == [(i, c) for i in range(300) for c in range(1, 6)]
    whitened, explained, deviation = plain_whitening(vectors, 5)
    got = found["whitened"].to_numpy().reshape(-1, 5)
    signs = np.sign((got * whitened).sum(axis=0))
    np.testing.assert_allclose(got * signs, whitened, atol=1e-9)
    np.testing.assert_allclose(found["explained"][:5], explained, rtol=1e-9)
    assert found["deviation"][::5].tolist() == deviation.tolist()
    assert set(found["n"]) == {200} and found["identity_error"].max() < 1e-9


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(9)] + [(3, [3, 6, 5])], "vec_id long, vector array<long>")
    found = whitening.whiten(rows)
    assert found.where(F.col("component") == 1).count() == found.count() == 10
    same = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, vector array<long>")
    assert whitening.whiten(same).count() == 0


def test_whitening_of_numbers_near_the_limit_of_64_bits(spark):
    rows = [(1, [2**60, 1]), (2, [2**60 + 4, 3]), (3, [-(2**60), 2])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    assert {row["deviation"] for row in found.collect()} == {None}


def test_both_encoders_of_an_aligner_keep_a_bounded_number_of_words(monkeypatch):
    monkeypatch.setattr(token_alignment, "CACHED_WORDS", 10)
    token_alignment.plain_encoder.cache_clear()
    aligner = token_alignment.Aligner(definition(), piece_model())
    for number in range(20):
        aligner([f"word{number} and other{number}"])
    assert len(aligner._encode_a._known) <= 20 and len(aligner._encode_b._known) <= 20
    token_alignment.plain_encoder.cache_clear()
