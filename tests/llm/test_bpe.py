import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthfold.llm import queries
from monthfold.llm.bpe import BytePairCodec, decode_ids, encode_texts
from monthfold.llm.merges import MergeTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    run_corpus_sql,
    documents,
    random_text,
)
from tests.support import to_multiset, create_df, physical_plan

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"a s the É ß İ Σ 1 23 . ' 's 'll </w> < 😀 中 \u0301 <|endoftext|> <|startoftext|>".split()
]
TEXT_FRAGMENTS += [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\x85",
    "\x1c",
    "\u2028",
    "\u3000",
    "\0",
]


def assert_matches_library(codec, reference, texts):
    ids, lengths = codec.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]
    ] == expected
    decoded = [reference.decode(part, skip_special_tokens=False) for part in expected]
    assert codec.decode(ids, lengths).to_pylist() == decoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=4,
    )
)
def test_encoding_and_decoding_arbitrary_text_match_reference(tokenizers, name, texts):
    assert_matches_library(*tokenizers[name], texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_long_words_matches_reference(tokenizers, name):
    letters = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    texts = [
        "a" * 5001,
        "=" * 777,
        " " * 300,
        letters,
        *(letters[:n] for n in range(44, 54)),
    ]
    assert_matches_library(*tokenizers[name], texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_reference(tokenizers, name):
    codec, reference = tokenizers[name]
    edge_case_ids = [*range(90, 260), *range(49_400, 49_410), 50_256, 60_000]
    ids = np.random.default_rng(0).choice(edge_case_ids, 500)
    expected = reference.decode(ids.tolist(), skip_special_tokens=False)
    assert codec.decode(ids, np.array([500, 0])).to_pylist() == [expected, ""]


def test_splits_words_at_unmergeable_byte_pairs():
    table = MergeTable(
        {"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, [("a", "b"), ("ab", "c")], ""
    )
    content = np.frombuffer(b"abcbaab", np.uint8)
    assert table.fragment_starts(content, np.array([7])).tolist() == [0, 3, 4, 5]
    assert table.encode(["abcbaab"])[0].tolist() == [4, 1, 0, 3]


def test_rejects_unsupported_tokenizer_config(tokenizers):
    definition = json.loads(tokenizers["byte_bpe_50k.json"][1].to_str())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="add_prefix_space"):
        BytePairCodec(json.dumps(definition))


def test_byte_level_round_trip_preserves_all_rows(spark, tokenizers):
    codec = tokenizers["byte_bpe_50k.json"][0]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 50_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    input_df = documents(spark, rows).withColumn("ids", F.lit("clash"))
    decoded_df = decode_ids(encode_texts(input_df, codec), codec)
    assert to_multiset(decoded_df, "doc_id", "decoded") == to_multiset(
        [(n, text or "") for n, text in rows]
    )
    assert encode_texts(input_df.limit(0), codec).collect() == []
    assert (
        decode_ids(create_df(spark, "ids binary", [(None,)]), codec).first().decoded
        == ""
    )


def test_round_trip_query_matches_reference_digests(spark, sample_dir, tokenizers):
    reference = tokenizers["word_bpe_49k.json"][1]
    result = queries.bpe_round_trip(spark, sample_dir)
    rows = index_by_id(result)
    for doc_id, text in run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents"
    )[1]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        assert rows[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )
    assert "Exchange" not in physical_plan(result)
