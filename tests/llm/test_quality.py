"""Tests for text statistics, boosted-tree inference and quality scoring on held-out synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from offerloom.llm.boosted_trees import fit_forest
from offerloom.llm.quality import features, score_quality, train_quality_model
from offerloom.llm.text_statistics import compute_text_statistics
from offerloom.llm.training import sigmoid
from tests.builders import make_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_prose,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(pa.array(["Go go, é 12.\n\n## ##\n## ##"]))
    expected = {
        "n_chars": 25,
        "upper_case_share": 1 / 25,
        "lower_case_share": 4 / 25,
        "digit_share": 2 / 25,
        "symbol_share": 8 / 25,
        "word_count": 8,
        "word_mean_length": 17 / 8,
        "word_distinct_share": 5 / 8,
        "word_top_share": 4 / 8,
        "word_stutter_share": 3 / 8,
        "line_count": 3,
        "line_max_length": 12,
        "line_sentence_end_share": 1 / 3,
        "line_distinct_share": 2 / 3,
    }
    assert {name: statistics[name][0] for name in expected} == expected


def test_statistics_do_not_depend_on_the_rest_of_the_batch():
    unbatched_features = [
        features(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert (
        np.array_equal(features(pa.array(EDGE_CASE_TEXTS)), unbatched_features)
        and not unbatched_features[0].any()
    )


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    samples = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (samples[:, 0] > 0.3) != (samples[:, 1] > -0.5)
    forest = fit_forest(samples[:3000], labels[:3000])
    probabilities = forest.predict(samples[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.97
    for sample, probability in zip(samples[3000:3020], probabilities):
        margin = forest.bias
        for split_features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(thresholds):
                node = 2 * node + (
                    2 if sample[split_features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(thresholds)]
        assert probability == pytest.approx(sigmoid(margin))


def corrupt_text(rng: random.Random, text: str) -> str:
    words = text.split()
    repeated_words = (word for word in words[:20] for _ in range(6))
    return rng.choice(
        [" | ".join(words), "### ".join(words), " ".join(repeated_words), text.upper()]
    )


def test_separates_corrupted_text_from_prose_and_handles_edge_case_and_long_rows(spark):
    rng = random.Random(2)
    texts = [make_prose(rng, rng.randint(20, 300)) for _ in range(600)]
    texts = [text if n % 3 else corrupt_text(rng, text) for n, text in enumerate(texts)]
    texts += [
        f"{make_prose(rng, 2000)} {'### '.join(make_prose(rng, 200_000).split())}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts)).withColumn(
        "score", lit("old")
    )
    labels = make_df(spark, [(n, int(n % 3 > 0)) for n in range(400)], LABELS_SCHEMA)
    result = score_quality(docs, train_quality_model(docs, labels))
    assert_conflicting_columns_preserved(result)
    scores = [row.score for row in result.orderBy("doc_id").select("score").collect()]
    assert [score >= 0.7 for score in scores[400:601]] == [
        n % 3 > 0 for n in range(400, 601)
    ]
    null_score, empty_score, _, original_score, duplicate_score, *_ = (
        edge_case_scores
    ) = scores[601:]
    assert (
        null_score == empty_score
        and original_score == duplicate_score
        and all(0 <= score <= 1 for score in edge_case_scores)
    )


@pytest.mark.parametrize("labels, sign", [([], 0), ([0, None], -1), ([1, 1], 1)])
def test_training_without_labels_or_with_one_class(spark, labels, sign):
    docs = make_texts_df(spark, ["one text", None, "another"])
    forest = train_quality_model(
        docs, make_df(spark, list(enumerate(labels)), LABELS_SCHEMA)
    )
    assert {
        np.sign(row.score - 0.5) for row in score_quality(docs, forest).collect()
    } == {sign}
