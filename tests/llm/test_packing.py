"""Tests for best-fit packing: comparison with a linear scan of bins, invariants and edge cases."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from offerloom.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "doc_id long, n_tokens long, source string, cluster_id long"


def test_assigns_each_chunk_to_fullest_compatible_bin():
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, *"abcdefghijk"]
    clusters = [None, 0, 0, *range(200)]
    chunks = [
        (rng.randint(1, 100), rng.choice(sources), rng.choice(clusters))
        for _ in range(600)
    ]
    chunks.sort(key=lambda chunk: -chunk[0])
    bins, expected = [], []
    for length, *group_keys in chunks:
        candidates = [
            (-sum(other[0] for other in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(other[0] for other in bin_chunks) + length <= 100
            and not any(
                a == b and a is not None
                for _, *other_keys in bin_chunks
                for a, b in zip(other_keys, group_keys)
            )
        ]
        neg_offset, bin_id = min(candidates)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append((length, *group_keys))
        expected.append((bin_id, -neg_offset))
    assert pack_best_fit(*zip(*chunks), capacity=100) == expected


def test_packs_each_token_once_with_high_utilization_across_shards(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            rng.randint(1, 150),
            "hot" if n % 3 == 0 else f"s{n % 20}",
            n % 700 if n % 4 else -1,
        )
        for n in range(3000)
    ]
    docs = make_df(spark, [*rows, (3000, 100_001, "hot", None)], SCHEMA)
    chunks = pack_documents(docs, capacity=100, pieces_per_shard=1000).collect()
    by_bin = defaultdict(list)
    by_doc = defaultdict(list)
    for chunk in chunks:
        by_bin[chunk.bin_id].append((chunk.bin_offset, chunk.n_tokens, *chunk[-2:]))
        by_doc[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
    for doc_id, length, *_ in docs.collect():
        assert sorted(by_doc[doc_id]) == [
            (n, min(100, length - n)) for n in range(0, length, 100)
        ]
    for bin_chunks in by_bin.values():
        offsets, lengths, sources, clusters = zip(*sorted(bin_chunks))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 100
        assert len(set(sources)) == len(set(clusters)) == len(bin_chunks)
    assert sum(chunk.n_tokens for chunk in chunks) > 0.98 * 100 * len(by_bin)
    assert_same_rows(
        pack_documents(docs.repartition(7), 100, pieces_per_shard=1000), chunks
    )


def test_handles_nulls_non_positive_lengths_and_duplicates(spark):
    rows = [(1, None, "a", 1), (2, 0, "a", 1), (3, -5, None, None)]
    rows += [(None, 2, None, None), (4, 2, None, None), (5, 3, "a", 9), (5, 3, "a", 9)]
    result = pack_documents(
        with_conflicting_columns(make_df(spark, rows, SCHEMA)), capacity=10
    )
    expected = [(1, 0, None, None), (2, 0, None, None), (3, 0, None, None)]
    expected += [(5, 3, 0, 0), (5, 3, 1, 0), (4, 2, 0, 3), (None, 2, 0, 5)]
    assert_same_rows(
        result.select("doc_id", "n_tokens", "bin_id", "bin_offset"), expected
    )


def test_identical_rows_spread_across_shards_and_fill_bins_when_unconstrained(spark):
    docs = make_df(spark, [(1, 5, "a", 1)] * 2048, SCHEMA)
    result = pack_documents(
        docs, 10, source_col=None, cluster_col=None, pieces_per_shard=256
    )
    bin_ids = {bin_id for (bin_id,) in collect_rows(result, "bin_id")}
    assert len(bin_ids) == 1024 and len({bin_id >> 32 for bin_id in bin_ids}) > 4


def test_sequences_concatenate_chunk_tokens_in_order(spark):
    tokens = {1: [1, 2, 3, 4, 5, 6], 2: [7], 3: [], 4: None}
    docs = make_df(spark, list(tokens.items()), "doc_id long, token_ids array<int>")
    docs_with_counts = docs.selectExpr("*", "array_size(token_ids) AS n_tokens")
    chunks = pack_documents(
        docs_with_counts, capacity=4, source_col=None, cluster_col=None
    )
    expected = [(0, [1, 2, 3, 4], [1], [0]), (1, [5, 6, 7], [1, 2], [0, 2])]
    assert collect_rows(assemble_sequences(chunks, docs, capacity=4)) == expected


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(make_df(spark, [], SCHEMA), capacity=0)
