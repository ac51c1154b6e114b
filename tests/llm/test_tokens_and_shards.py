"""Token codecs and files against the tokenizer libraries, and balanced shards."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketmart.llm import byte_pair, shard_packing, token_files
from basketmart.llm.jobs import tokenizer_file
from basketmart.llm.word_cache import SPLIT_PATTERN

DOCS = "doc_id long, text string, token_ids string, shard int"
# Made-up texts: odd spacing, scripts, special-token names and control characters.
TEXTS = [
    "Hello world, it's 2024!",
    "  two  spaces\n\n \n and\ttabs   \n",
    "\x1c odd \x1c\x1dseparators 　 wide  ",
    "naïve café ñandú 你好，世界 🙂🙂 á",
    "<|endoftext|> is plain text here #",
    " ",
    "",
    None,
    "word " * 3000,
    "x" * 5000,
]


@cache
def tokenizer(path):
    """The library's own tokenizer, with special tokens as plain text."""
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


@pytest.fixture(scope="module")
def reference():
    tokens = byte_pair.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def codec():
    return byte_pair.BytePairCodec(byte_pair.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


ODD_TEXT = st.text(st.one_of(st.sampled_from("    \n\t'sreab1é🙂\x1c"), st.characters(exclude_categories=["Cs"])))


@settings(max_examples=300, deadline=None)
@given(ODD_TEXT)
def test_file_encoder_gives_the_ids_of_tokenizers(text):
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = token_files.plain_encoder(file.read())
    assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer(path).encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(ODD_TEXT)
def test_codec_gives_the_ids_of_tiktoken(codec, reference, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@pytest.mark.parametrize("before", ["", " word", "\n word"])
def test_ids_do_not_depend_on_earlier_texts(reference, before):
    fresh = byte_pair.BytePairCodec(byte_pair.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    for text in (before, "a \n\nb", "a \n\n\nb", "end \n"):
        assert np.frombuffer(fresh.encode(text), "<u4").tolist() == reference.encode_ordinary(text)


def test_every_vocabulary_entry_keeps_its_own_id(codec, reference):
    for rank, token in enumerate(codec.tokens):
        text = token.decode("utf-8", "ignore")
        if text.encode() == token and len(regex.findall(SPLIT_PATTERN, text)) == 1:
            assert np.frombuffer(codec.encode(text), "<u4").tolist() == [rank]


def test_encoded_documents_round_trip(spark, reference):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] * 2, DOCS)
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_pair.encode_documents(docs, path, decode=True).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_pair.encode_documents(docs.limit(0), path).count() == 0


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 50_000), st.integers(0, 2**32 - 1), st.just(7)), max_size=3000),
    st.floats(0, 1),
    st.integers(0, 3500),
    st.integers(0, 3500),
)
def test_packed_ids_round_trip(ids, covered, start, length):
    ids = np.array(ids, dtype=np.uint32)
    data = token_files.encode_ids(ids, covered)
    assert (token_files.decode_ids(data) == ids).all()
    start = min(start, len(ids))
    assert (token_files.decode_ids(data, start, start + length) == ids[start : start + length]).all()


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i * 7 % 10, TEXTS[i * 7 % 10], "x", 1) for i in range(10)] + [(None, "z", "x", 1)], DOCS)
    token_files.write_token_files(docs.repartition(4), path, f"{tmp_path}/ids", end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        expected = [*tokenizer(path).encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, expected)
        start += len(expected)
    token_files.write_token_files(docs.limit(0), path, f"{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_shards_are_balanced_and_slots_gapless(spark):
    # A third of the rows share one text; the others vary from empty to long.
    rows = [(i, "same words again" if i % 3 == 0 else None if i == 1 else "w " * (i * i % 211) + str(i), "x", 9) for i in range(6000)]
    packed = shard_packing.pack_documents(spark.createDataFrame(rows + rows[:5], DOCS), shards=8).toPandas()
    assert len(packed) == 6005
    for measure in (packed.groupby("shard")["size"].sum(), packed.groupby("shard")["words"].sum(), packed.groupby("shard").size()):
        assert measure.max() - measure.min() < 0.01 * measure.mean()
    for _, slots in packed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    row = packed[packed.doc_id == 2].iloc[0]
    text = ("w " * 4 + "2").encode()
    assert (row["size"], row.text_crc32) == (len(text) + 16, zlib.crc32(text))
    assert packed[packed.doc_id == 1].iloc[0]["size"] == 16


def test_shards_are_balanced_in_given_token_counts(spark):
    rows = [(i, "字" * (i % 90) + str(i), (i * i) % 997 if i else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    packed = shard_packing.pack_documents(docs, shards=8, tokens="n_tokens").toPandas()
    assert packed.set_index("doc_id")["tokens"].to_dict() == {i: n or 0 for i, _, n in rows}
    for measure in (packed.groupby("shard")["size"].sum(), packed.groupby("shard")["tokens"].sum()):
        assert measure.max() - measure.min() < 0.01 * measure.mean()


def test_equal_texts_share_a_shard_unless_heavy(spark):
    rows = [(i, f"text {i // 3}", "x", 1) for i in range(9000)]
    packed = shard_packing.pack_documents(spark.createDataFrame(rows, DOCS), shards=4).toPandas()
    assert packed.groupby(packed.doc_id // 3)["shard"].nunique().max() == 1
    assert shard_packing.pack_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_only_groups_larger_than_a_shard_are_split(spark):
    # Made-up texts: two long ones that fill most of a shard with their copy, and one short text in half of all rows.
    long = [(i, name * 40_000, "x", 1) for i, name in enumerate(["ab ", "ab ", "cd ", "cd "])]
    rows = long + [(10 + i, f"text {i} " * 30, "x", 1) for i in range(2000)] + [(5000 + i, "again", "x", 1) for i in range(2000)]
    packed = shard_packing.pack_documents(spark.createDataFrame(rows, DOCS), shards=3).toPandas()
    shards = packed.groupby("text_crc32")["shard"].nunique()
    assert sorted(shards[shards > 1]) == [3]
    assert packed.groupby("shard")["size"].sum().pipe(lambda sizes: sizes.max() / sizes.min()) < 1.05
