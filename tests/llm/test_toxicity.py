"""Test the toxicity index against brute-force search, and scoring on held-out synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from offerloom.llm.block_max_index import BlockMaxIndex, SparseVectors
from offerloom.llm.segments import lengths_to_offsets
from offerloom.llm.toxicity import count_cues, score_toxicity, train_toxicity_model
from offerloom.llm.training import fit_platt, sample_labelled_documents, sigmoid
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_prose,
    make_texts_df,
    with_conflicting_columns,
    add_insults,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[rows, terms], lengths_to_offsets((matrix != 0).sum(axis=1))
    )


@pytest.mark.parametrize("block_size, k", [(1, 3), (8, 5), (64, 400)])
def test_index_search_matches_brute_force_top_k(block_size, k):
    rng = np.random.default_rng(1)
    # Small integer weights avoid rounding errors and produce many ties.
    corpus, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (300, 80)
    )
    rows, scores = BlockMaxIndex(to_sparse_vectors(corpus), block_size).search(
        to_sparse_vectors(queries), k
    )
    for actual_rows, actual_scores, dot_products in zip(
        rows, scores, queries @ corpus.T
    ):
        top_k = sorted(
            (-score, row) for row, score in enumerate(dot_products) if score
        )[:k]
        assert list(zip(-actual_scores, actual_rows)) == top_k + [(0, -1)] * (
            k - len(top_k)
        )


def test_search_prunes_blocks_that_cannot_improve_top_k(monkeypatch):
    corpus = np.hstack([np.repeat(np.eye(50), 8, axis=0), np.full((400, 1), 0.3)])
    index = BlockMaxIndex(to_sparse_vectors(corpus).normalized(), block_size=8)
    block_counts = []
    score_runs = index.score_runs

    def score_runs_spy(runs, weights, targets, n_blocks):
        block_counts.append(n_blocks)
        return score_runs(runs, weights, targets, n_blocks)

    monkeypatch.setattr(index, "score_runs", score_runs_spy)
    rows, _ = index.search(to_sparse_vectors(corpus[[80]]).normalized(), k=3)
    assert rows.tolist() == [[80, 81, 82]] and block_counts == [1]


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(2)
    raw_scores = rng.random(50_000)
    coefficients = fit_platt(
        raw_scores, rng.random(len(raw_scores)) < sigmoid(8 * raw_scores - 5)
    )
    assert coefficients == pytest.approx([8, -5], abs=0.2)


@pytest.fixture(scope="module")
def examples() -> list[str]:
    """Return synthetic texts in which every fifth text is toxic."""
    rng = random.Random(3)
    texts = [make_prose(rng, rng.randint(10, 200)) for _ in range(400)]
    return [text if n % 5 else add_insults(rng, text) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark, examples):
    labels_df = make_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    docs_df = with_conflicting_columns(make_texts_df(spark, examples))
    return train_toxicity_model(docs_df, with_conflicting_columns(labels_df))


def test_detects_unseen_inflections_with_toxic_examples_as_evidence(spark, model):
    rng = random.Random(4)
    clean_texts = [make_prose(rng, rng.randint(3, 300)) for _ in range(100)]
    toxic_texts = [
        add_insults(rng, text, endings=("ovat", "issimo")).upper()
        for text in clean_texts
    ]
    rows = (
        score_toxicity(make_texts_df(spark, clean_texts + toxic_texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [False] * 100 + [True] * 100
    for row in rows[100:]:
        similarities = [entry.similarity for entry in row.evidence]
        assert similarities == sorted(similarities, reverse=True)
        assert row.evidence[0].example_id % 5 == 0 and row.evidence[0].toxic == 1


def test_common_words_in_short_insults_are_not_selected_as_cues(spark):
    texts = ["you oaf"] * 10 + [f"you {n}" if n % 9 else str(n) for n in range(90)]
    labels_df = make_df(spark, [(n, int(n < 10)) for n in range(100)], LABELS_SCHEMA)
    model = train_toxicity_model(
        make_texts_df(spark, [t + "!" * n for n, t in enumerate(texts)]), labels_df
    )
    n_dimensions = count_cues(pa.array(["you", "oaf"]), model.cues).value_lengths()
    assert n_dimensions.to_pylist() == [1, 2]


def test_insult_that_only_cooccurs_with_stronger_cues_is_selected(spark):
    # The insults are synthetic test data.
    stronger_insults = " ".join(f"{letter}grobling" for letter in "abcdefghijkl")
    texts = [f"{stronger_insults} {'snarvig' * (n < 8)} {n}" for n in range(20)]
    texts += [f"fine {n}" for n in range(20, 200)]
    labels_df = make_df(spark, [(n, int(n < 20)) for n in range(200)], LABELS_SCHEMA)
    model = train_toxicity_model(make_texts_df(spark, texts), labels_df)
    n_dimensions = count_cues(pa.array(["fine", "snarvig"]), model.cues).value_lengths()
    assert n_dimensions.to_pylist() == [1, 5]


def test_idf_includes_unlabelled_documents(examples, model):
    terms = count_cues(pa.array(examples), model.cues).flatten().field("term")
    assert model.idf == pytest.approx(1 + np.log(401 / (1 + np.bincount(terms))))


def test_edge_case_texts_score_low_and_long_text_is_not_truncated(spark, model):
    rng = random.Random(5)
    toxic_suffix = " ".join(add_insults(rng, "") for _ in range(500))
    texts = [*EDGE_CASE_TEXTS, f"{make_prose(rng, 200_000)} {toxic_suffix}"]
    docs_df = with_conflicting_columns(make_texts_df(spark, texts)).withColumn(
        "score", lit("old")
    )
    result_df = score_toxicity(docs_df, model)
    assert_conflicting_columns_preserved(result_df)
    *edge_case_scores, long_text_score = (
        row.score for row in result_df.orderBy("doc_id").select("score").collect()
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 <= edge_case_scores[0] < 0.1
        and long_text_score > 0.5
    )


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([0, 0], False), ([1, 1], True)]
)
def test_training_without_labels_or_with_one_class(spark, labels, is_toxic):
    docs_df = make_texts_df(spark, ["one text", None, "another"])
    model = train_toxicity_model(
        docs_df, make_df(spark, list(enumerate(labels)), LABELS_SCHEMA)
    )
    assert {row.score >= 0.5 for row in score_toxicity(docs_df, model).collect()} == {
        is_toxic
    }


def test_sample_drops_invalid_rows_deduplicates_texts_and_respects_limit(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")]
    docs_df = make_df(spark, rows, "doc_id long, text string")
    labels = [(1, 0), (2, 1), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (99, 1)]
    args = docs_df, make_df(spark, labels, LABELS_SCHEMA), "toxic"
    sample_df = sample_labelled_documents(*args, 10, "doc_id", "text")
    assert collect_rows(sample_df, "id", "label", "text") == [(2, 1, "a"), (3, 1, "")]
    assert sample_labelled_documents(*args, 1, "doc_id", "text").count() == 1
