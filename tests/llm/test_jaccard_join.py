"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from offerloom.llm import jaccard_join, set_join
from offerloom.llm.jaccard_join import JaccardJoin
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_prose,
    make_texts_df,
    with_conflicting_columns,
)


def brute_force_clusters(
    texts: list[str | None], threshold: str = "0.8", n_words: int = 5
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    min_similarity = Fraction(threshold)
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels = labels
        labels = [
            min(prev_labels[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), labels[i], len(adjacency[i]))
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_texts(seed: int, vocabulary_size: int = 40) -> list[str | None]:
    """Generate successively edited texts of varied lengths, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(vocabulary_size)]
    texts = [*EDGE_CASE_TEXTS, "X", "É", "é", "a b", "A \t b", "b a", "a\xa0b"]
    for length in [*range(1, 14), *rng.sample(range(14, 160), 22)]:
        words = rng.choices(vocabulary, k=length)
        for _ in range(rng.randint(2, 14)):
            texts.append(" ".join(words))
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words = (
                words[:position]
                + rng.choices(vocabulary, k=rng.randrange(3))
                + words[position + 1 :]
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("boundary, block_sets", [(None, 512), (0, 3), (5, 1), (64, 3)])
def test_matches_brute_force_across_boundaries_and_block_sizes(
    spark, boundary, block_sets
):
    texts = make_near_duplicate_texts(seed=1)
    join = JaccardJoin(boundary=boundary, block_sets=block_sets)
    assert_same_rows(
        join.components(make_texts_df(spark, texts)), brute_force_clusters(texts)
    )


@pytest.mark.parametrize("threshold, n_words", [("0.5", 1), ("0.3", 2), ("1", 3)])
def test_matches_brute_force_across_thresholds_and_shingle_sizes(
    spark, threshold, n_words
):
    texts = make_near_duplicate_texts(seed=2, vocabulary_size=300)
    join = JaccardJoin(float(threshold), n_words, boundary=4, block_sets=2)
    expected = brute_force_clusters(texts, threshold, n_words)
    assert_same_rows(join.components(make_texts_df(spark, texts)), expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    long_text = make_prose(rng, 60_000)
    suffix = make_prose(rng, 20_000)
    texts = ["a b c d e f g h", "a b c d e f g h i", "j k l m n o p", "j k l m n o p q"]
    texts += [long_text, f"{long_text} end", f"{long_text} {suffix}"]
    result = JaccardJoin().components(make_texts_df(spark, texts))
    assert [row[2] for row in sorted(result.collect())] == [0, 0, 2, 3, 4, 4, 6]


def test_keeps_one_complete_row_per_cluster(spark):
    text = make_prose(random.Random(4), 80)
    rows = [(7, text), (7, text), (None, text), (5, f"{text} more"), (None, "alone")]
    rows += [(None, "no id"), (None, "no id"), (1, None), (2, ""), (2, "")]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    deduplicated_df = JaccardJoin().drop_near_copies(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [*rows[3:6], *rows[7:]])
    expected = [(7, 5, 3), (7, 5, 3), (None, 5, 3), (5, 5, 3), (None, None, 0)]
    expected += [(None, None, 1), (None, None, 1), (1, 1, 0), (2, 2, 0), (2, 2, 0)]
    assert_same_rows(JaccardJoin().components(docs).drop("n_shingles"), expected)


def test_collapses_large_near_duplicate_cluster_before_join(spark, monkeypatch):
    set_counts = []

    def spy_link_sets(sets_df, *args):
        set_counts.append(sets_df.count())
        return set_join.link_sets(sets_df, *args)

    monkeypatch.setattr(jaccard_join, "link_sets", spy_link_sets)
    text = concat_ws(" ", lit(make_prose(random.Random(5), 30)), col("id") % 15_000)
    docs = spark.range(20_000).select(col("id").alias("doc_id"), text.alias("text"))
    result = JaccardJoin().components(docs).groupBy("component_id", "n_links").count()
    assert collect_rows(result) == [(0, 19_999, 20_000)] and set_counts == [1]


def replace_random_words(rng: random.Random, words: list[str], n_edits: int) -> str:
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"x{rng.randrange(99)}" if n in positions else word
        for n, word in enumerate(words)
    )


def test_finds_all_links_among_near_duplicates_of_varying_similarity(spark):
    rng = random.Random(7)
    words = make_prose(rng, 150).split()
    texts = [replace_random_words(rng, words, n % 5) for n in range(300)]
    result = JaccardJoin(block_sets=16).components(make_texts_df(spark, texts))
    assert_same_rows(result, brute_force_clusters(texts))


def test_links_distinct_near_duplicates_without_pairwise_block_comparison(
    spark, monkeypatch
):
    row_counts = []

    def spy_link_sets(*args):
        links = set_join.link_sets(*args)
        row_counts.append(links.count())
        return links

    monkeypatch.setattr(jaccard_join, "link_sets", spy_link_sets)
    rng = random.Random(8)
    words = make_prose(rng, 240).split()
    docs = make_texts_df(
        spark, [replace_random_words(rng, words, 2) for _ in range(8000)]
    )
    result = (
        JaccardJoin(block_sets=50)
        .components(docs)
        .groupBy("component_id", "n_links")
        .count()
    )
    # Comparing all 160 blocks pairwise would emit every set 160 times.
    assert collect_rows(result) == [(0, 7999, 8000)] and row_counts[0] < 8000 * 25


def test_boundary_separates_small_sets_of_common_tokens_from_large_sets(
    spark, monkeypatch
):
    boundaries = []
    original_cheapest_boundary = set_join.cheapest_boundary

    def spy_cheapest_boundary(*args):
        boundaries.append(original_cheapest_boundary(*args))
        return boundaries[-1]

    monkeypatch.setattr(set_join, "cheapest_boundary", spy_cheapest_boundary)
    rng = random.Random(6)
    texts = [" ".join(rng.sample("abcdefghijklmnopqrst", 6)) for _ in range(150)]
    long_text = " ".join(f"w{n}" for n in range(300))
    texts += [long_text, f"{long_text} more"]
    result = JaccardJoin(shingle_words=1, block_sets=1).components(
        make_texts_df(spark, texts)
    )
    assert_same_rows(result, brute_force_clusters(texts, n_words=1))
    assert 6 < 2 ** boundaries[0] <= 300


def test_counts_shingles_without_explode(spark, monkeypatch, capsys):
    original_materialize = jaccard_join.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(jaccard_join, "materialize", explain_and_materialize)
    texts = make_near_duplicate_texts(seed=9)
    assert_same_rows(
        JaccardJoin().components(make_texts_df(spark, texts)),
        brute_force_clusters(texts),
    )
    plans = capsys.readouterr().out
    assert "shingles" in plans and "explode(shingles" not in plans


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
