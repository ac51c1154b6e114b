"""The Jaccard join against all pairs, components, and the stages of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from basketmart.llm import jaccard_join
from basketmart.llm.components import connected_components


def classes_by_all_pairs(sets: list[set], similarity: float) -> list[tuple[int, int]]:
    root, links = list(range(len(sets))), [0] * len(sets)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [(top(i), n) for i, n in enumerate(links)]


@pytest.mark.parametrize("chunk", [400_000, 900])
def test_links_and_classes_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(jaccard_join, "CHUNK_SHINGLES", chunk)
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "two words", "two  words", "one", "same " * 300, "same " * 9]
    for _ in range(12):
        words = [f"w{rng.randint(0, 999)}" for _ in range(rng.randint(40, 200))]
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edited"
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, links int, rep string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_documents(docs).collect()}
    split = [(t or "").split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(sets, 0.8)


def test_no_documents_give_no_classes(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    edges = spark.createDataFrame([*chain, *((7, i) for i in range(200, 260)), (5, 5), (7, 200)], "u long, v long")
    found = {r.u: r.v for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 260)}}


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(None, b), (7, a), (7, a), (None, c), (None, c), (9, b), (3, a), (7, "another text of the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, c), (3, a), (7, rows[-1][1]), (9, b)]


def test_pipeline_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # Made-up rows: a copy, a benchmark text, one without letters and one with an address.
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    keep = docs.orderBy("doc_id").first()
    mail = "the and of with " * 20 + "ann.lee@mail.example.com and that was it"
    made = [(10**6, keep.text), (10**6 + 1, item), (10**6 + 2, "12 34 ??"), (10**6 + 3, mail), (10**6 + 4, None)]
    rows = [(i, t, "en", "made", len(t or "")) for i, t in made]
    docs = docs.unionAll(spark.createDataFrame(rows, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf0001)
        assert result.columns == docs.columns, name
        docs = result.checkpoint()
    left = {r.doc_id: r.text for r in docs.collect()}
    assert keep.doc_id in left and not {10**6, 10**6 + 1, 10**6 + 2, 10**6 + 4} & left.keys()
    assert left[10**6 + 3] == mail.replace("ann.lee@mail.example.com", "[EMAIL]")
    encoded = corpus_pipeline.encode_texts(spark, docs, sf0001)
    assert encoded.count() == len(left)


def test_contaminated_rows_go_by_row_not_by_id(spark, sf0001):
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    # Made-up rows: a clean text that shares the id of a contaminated one, and one of each without an id.
    rows = [(1, item), (1, "a clean text"), (None, item), (None, "another clean text"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, sf0001).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, "a clean text"), (None, "another clean text"), (2, None)], key=str)


def test_many_short_texts_of_one_group_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_TEXTS", 60)
    # Texts that differ in one number at the end: all share most of their n-grams.
    rows = [(i, " ".join(f"w{j}" for j in range(30)) + f" {i}") for i in range(300)]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert set(found.class_id) == {0} and set(found.n_links) == {299}
