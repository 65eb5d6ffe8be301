from __future__ import annotations

import random
import sys
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from forgepulse.llm import bpe, queries
from forgepulse.llm.memo import DirectMappedCache
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    read_texts,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, collect_rows


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load(queries.RANK_FILE)


def build_reference_encoder(tokenizer: bpe.Tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def assert_round_trips(spark, tokenizer: bpe.Tokenizer, texts: list[str]) -> None:
    encoded_df = bpe.encode(make_documents_df(spark, enumerate(texts)), tokenizer)
    rows = sorted(
        collect_rows(
            encoded_df.select(
                "doc_id", "token_ids", bpe.decode_token_ids("token_ids", tokenizer)
            )
        )
    )
    encode = build_reference_encoder(tokenizer)
    assert [
        row[0]
        for row, text in zip(rows, texts, strict=True)
        if row[1:] != (encode(text), text.encode())
    ] == []


def test_query_matches_tiktoken(spark, corpus, tokenizer):
    encode = build_reference_encoder(tokenizer)
    expected = []
    for doc_id, text in sorted(read_texts(corpus).items()):
        token_ids = encode(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.bpe_round_trip(spark, corpus)
    assert "Exchange" not in physical_plan(result_df)
    assert sorted(collect_rows(result_df)) == expected


def test_round_trips_all_assigned_unicode_characters(spark, tokenizer):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "".join(f"a{c}1  {c} {c}  " for c in characters[start::16])
        for start in range(16)
    ]
    assert_round_trips(spark, tokenizer, texts)


def test_round_trips_very_long_words(spark, tokenizer):
    rng = random.Random(5)
    random_words = [
        "".join(rng.choices(alphabet, k=8000))
        for alphabet in ("ACGT", "etaoinshr", "日本語")
    ]
    periodic_words = ["b" + "a" * 100_001, " " * 5000 + "x", "." * 9999, "ab" * 3000]
    assert_round_trips(spark, tokenizer, periodic_words + random_words)


def test_supports_shuffled_ranks_and_regex_capture_groups(spark):
    rng = random.Random(2)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(60)}
    )
    tokens = [bytes([value]) for value in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    shuffled_tokenizer = bpe.Tokenizer(
        {token: rank for rank, token in enumerate(tokens)}, r"(\w)\w*|(\s)"
    )
    texts = [
        "".join(rng.choices("ab ", weights=(50, 50, rng.choice([0, 20])), k=700))
        for _ in range(24)
    ]
    assert_round_trips(spark, shuffled_tokenizer, texts)


def test_handles_nulls_and_invalid_token_ids(spark, tokenizer):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, None), (None, None)]), "token_ids"
    )
    assert collect_rows(bpe.encode(docs_df, tokenizer), "token_ids") == [([],), ([],)]
    assert_columns_preserved(bpe.encode(docs_df, tokenizer))
    token_id = tokenizer.ranks[b"a"]
    ids_df = make_df(
        spark,
        [(None,), ([],), ([token_id, None],), ([token_id, 10**7],), ([token_id] * 2,)],
        "ids array<int>",
    )
    assert collect_rows(ids_df.select(bpe.decode_token_ids(col("ids"), tokenizer))) == [
        (None,),
        (b"",),
        (None,),
        (None,),
        (b"aa",),
    ]


def test_cache_computes_only_new_keys_until_full():
    cache = DirectMappedCache(pa.large_binary(), max_bytes=30)
    computed_keys = []

    def identity_spy(keys: pa.Array) -> pa.Array:
        computed_keys.append(b"".join(keys.to_pylist()))
        return keys

    for batch in (b"a b a", b"b c a", b"c c d"):
        assert (
            cache.apply(
                identity_spy, pa.array(batch.split(), pa.large_binary())
            ).to_pylist()
            == batch.split()
        )
    assert computed_keys == [b"ab", b"c", b"cd"]
