"""Tests for byte-level BPE: parity with the split regex and tiktoken, and exact round trips."""

import cProfile
import pstats
import random
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit

from offerloom.llm import pair_merging
from offerloom.llm.bpe import Tokenizer, count_tokens, decode, encode
from offerloom.llm.pretokenizer import split_into_pieces
from tests.builders import make_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_prose,
    make_texts_df,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library(tokenizer) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )


def encode_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return tokenizer.encode(pa.array(texts)).field("token_ids").to_pylist()


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("' \nsrel1!", repeat=n)
    ]
    pieces, offsets = split_into_pieces(pa.array(texts))
    pieces = pieces.cast(pa.string()).to_pylist()
    actual = [pieces[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(regex.compile(PATTERN).findall, texts))


def test_token_ids_match_tiktoken_across_unicode_planes(tokenizer, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x110000, 61),
    ]
    texts = [f"a{chr(cp)}1{chr(cp)}! {chr(cp)} 'm" for cp in code_points]
    assert encode_token_ids(tokenizer, texts) == list(
        map(library.encode_ordinary, texts)
    )


def test_merge_ties_and_long_pieces_match_tiktoken_with_full_cache(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(pair_merging, "CACHED_PIECES", 10)
    rng = random.Random(1)
    texts = [char * n for char in "a =é" for n in range(70)]
    texts += ["".join(rng.choices("aent", k=n)) for n in [*range(70), 20_000]]
    for _ in range(2):
        assert encode_token_ids(tokenizer, texts) == list(
            map(library.encode_ordinary, texts)
        )


@pytest.mark.parametrize("slot_bits", [1, 20])
def test_cache_distinguishes_pieces_with_common_prefix(
    tokenizer, library, monkeypatch, slot_bits
):
    monkeypatch.setattr(pair_merging, "_SLOT_BITS", slot_bits)
    new_tokenizer = Tokenizer(tokenizer.ranks)
    texts = [
        ("internationalisation" * 2)[:n] + suffix for n in range(40) for suffix in "aeé"
    ]
    texts += [prefix + "\0" * n for prefix in ("", "!") for n in range(20)]
    for batch in (texts[::2], texts, texts[::-1], []):
        assert new_tokenizer.encode(pa.array(batch, pa.string())).field(
            "token_ids"
        ).to_pylist() == [library.encode_ordinary(text) for text in batch]


def test_count_makes_far_fewer_function_calls_than_distinct_words(tokenizer, library):
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("aeinorst", k=9)) for _ in range(100_000))
    tokenizer.count(pa.array(["builds the tables"]))
    with cProfile.Profile() as profile:
        counts = tokenizer.count(pa.array([text, None, ""]))
    assert counts.to_pylist() == [len(library.encode_ordinary(text)), 0, 0]
    assert pstats.Stats(profile).total_calls < 20_000


def test_piece_in_vocabulary_encodes_as_single_token_without_merge_path():
    long_token = b"q" * 40
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        long_token: 257,
    }
    assert encode_token_ids(Tokenizer(ranks), ["abc", "abcd", long_token.decode()]) == [
        [256],
        list(b"abcd"),
        [257],
    ]


def test_round_trip_preserves_edge_case_and_long_texts(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        make_prose(random.Random(2), 250_000, "bb"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts)).withColumn(
        "token_ids", lit("old")
    )
    result = count_tokens(decode(encode(docs, tokenizer), tokenizer), tokenizer)
    assert_conflicting_columns_preserved(result)
    for row, text in zip(
        result.orderBy("doc_id").toArrow().to_pylist(), texts, strict=True
    ):
        expected_ids = library.encode_ordinary(text or "")
        token_lengths = map(len, library.decode_tokens_bytes(expected_ids))
        assert row["token_ids"] == expected_ids and row["n_tokens"] == len(expected_ids)
        assert row["token_offsets"] == [0, *accumulate(token_lengths)][:-1]
        assert row["decoded"] == (text or "").encode()


def test_invalid_utf8_is_encoded_as_replacement_character(spark, tokenizer):
    # Synthetic bytes that are intentionally invalid UTF-8.
    docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert (
        decode(encode(docs, tokenizer), tokenizer).first().decoded == "a\ufffd".encode()
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [0, None], [10**6], [-1], [], [0]]
    result = decode(
        make_df(spark, [(ids,) for ids in id_lists], "token_ids array<int>"), tokenizer
    )
    assert [row.decoded for row in result.collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
