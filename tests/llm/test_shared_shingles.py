"""Compare shared shingle counts with a pure Python count over all shingle sets."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from offerloom.llm import segments, shared_shingles
from offerloom.llm.columns import configure_session
from offerloom.llm.shared_shingles import with_shared_shingle_fields, store_shingles
from offerloom.llm.shingles import build_shingle_sets
from tests.llm.made_up import EDGE_CASE_TEXTS, make_prose, make_texts_df


@pytest.mark.parametrize("share", [0.35, 1.0])
def test_counts_are_exact_across_small_chunks_and_multiple_partitions(
    spark, monkeypatch, share
):
    monkeypatch.setattr(shared_shingles, "SHINGLES_PER_CHUNK", 200)
    monkeypatch.setattr(shared_shingles, "SHINGLES_PER_SHARD", 100)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"everywhere {make_prose(rng, rng.randrange(90))}" for _ in range(300)),
    ]

    def to_list_fields(_, shared):
        return {
            "tokens": segments.to_lists(shared.tokens, shared.offsets),
            "counts": segments.to_lists(shared.counts, shared.offsets),
        }

    configure_session(spark)
    shingles_df = store_shingles(make_texts_df(spark, texts), n_words=1, share=share)
    assert shingles_df.groupBy("chunk").count().filter("count > 25").isEmpty()
    result_df = with_shared_shingle_fields(
        shingles_df.repartition(3),
        to_list_fields,
        "tokens array<long>, counts array<long>",
    )
    shingle_sets = (
        build_shingle_sets(pa.array(texts), 1, share).field("shingles").to_pylist()
    )
    counts = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    expected = [
        sorted((counts[s], s) for s in shingles if counts[s] > 1)
        for shingles in shingle_sets
    ]
    assert [
        list(zip(row.counts, row.tokens)) for row in sorted(result_df.collect())
    ] == expected
