"""Tests for exact deduplication against a dict-based reference, and for its Bloom prefilter."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, count, count_if, xxhash64

from offerloom.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from offerloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "max_filter_bytes", [1, MAX_FILTER_BYTES], ids=["saturated", "roomy"]
)
def test_keeps_max_doc_id_per_text(spark, max_filter_bytes):
    rng = random.Random(1)
    long_text = "long " * 400_000
    texts = [
        rng.choice(["hot", f"Text {rng.randrange(900)}", f"TEXT {n}"])
        for n in range(900)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "x ",
        f"{long_text}a",
        f"{long_text}A",
        f"{long_text}b",
    ]
    rows = [
        *enumerate(texts),
        (None, "hot"),
        (None, "no id"),
        (5000, "twice"),
        (5000, "twice"),
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    max_ids = {
        digest: max(set(ids) - {None}, default=None)
        for digest, ids in ids_by_digest.items()
    }
    expected = [
        (doc_id, max_ids[digest], len(ids), doc_id == max_ids[digest], digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]

    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string")
    ).repartition(5)
    assert_same_rows(
        mark_exact_duplicates(docs, max_filter_bytes=max_filter_bytes), expected
    )
    deduplicated_df = drop_exact_duplicates(docs, max_filter_bytes=max_filter_bytes)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in max_ids.values()]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000, numPartitions=7).union(spark.range(0, 200_000, 20))
    bloom = build_bloom_filter(df, xxhash64("id"), repeated_only=True)
    candidates_df = spark.range(200_000).filter(bloom.might_contain(xxhash64("id")))
    n_duplicates, n_candidates = candidates_df.agg(
        count_if(col("id") % 20 == 0), count("*")
    ).first()
    assert n_duplicates == 10_000 and n_candidates < 11_000


def test_broadcast_bloom_filter_respects_max_bytes(spark):
    bloom = build_bloom_filter(spark.range(200_000), xxhash64("id"), max_bytes=4096)
    assert bloom.shards.value.nbytes <= 4096
    assert spark.range(200_000).filter(~bloom.might_contain(xxhash64("id"))).isEmpty()
