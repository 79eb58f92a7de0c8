"""Tests for Kneser-Ney models against a recursive reference, and language ID on synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from offerloom.llm import kneser_ney, language_id
from offerloom.llm.kneser_ney import N_SYMBOLS, CharacterModel, extract_character_ngrams
from offerloom.llm.language_id import identify_language, train_language_identifier
from tests.builders import make_df
from tests.compare import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_prose,
    make_texts_df,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"


def fit_character_model(texts: list[str]) -> CharacterModel:
    ngrams, _ = extract_character_ngrams(pa.array(texts))
    return CharacterModel.estimate(*np.unique(ngrams, return_counts=True))


def plain_grams(text: str) -> list[str]:
    padded = "   " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_ngram_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / N_SYMBOLS
    lower_order_prob = reference_ngram_probability(
        ngram[1:], Counter(seen[1:] for seen in counts)
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_recursive_reference():
    rng = random.Random(1)
    training_texts = [make_prose(rng, 40, "bb") for _ in range(5)]
    texts = [
        make_prose(rng, 8, "bb").title(),
        "a",
        "",
        "-- 12 ge!",
        make_prose(rng, 5, "cc"),
        "zu",
    ]
    counts = Counter(ngram for text in training_texts for ngram in plain_grams(text))
    expected = [
        sum(
            -math.log2(reference_ngram_probability(ngram, counts)) / len(ngrams)
            for ngram in ngrams
        )
        for ngrams in map(plain_grams, texts)
    ]
    entropies, _ = kneser_ney.compute_cross_entropies(
        [fit_character_model(training_texts)], pa.array(texts)
    )
    assert entropies[:, 0] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("context", ["kak", "zzz", "zka"])
def test_conditional_probabilities_sum_to_one(context):
    model = fit_character_model([make_prose(random.Random(2), 500)])
    encoded_context = extract_character_ngrams(pa.array([context]))[0][-1] >> np.uint64(
        16
    )
    continuations = encoded_context | np.arange(
        N_SYMBOLS, dtype=np.uint64
    ) << np.uint64(48)
    (probabilities,) = kneser_ney.iter_ngram_probabilities([model], continuations)
    assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1, rel=1e-5)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(3)
    rows = [
        (lang, make_prose(rng, rng.randint(1, 80), lang))
        for lang in SYLLABLES
        for _ in range(100)
    ]
    rows += [
        (None, "unlabelled text"),
        ("aa", None),
        ("dd", "123"),
        ("cc", "언어 𝔞𝔟"),
        rows[0],
    ]
    return with_conflicting_columns(make_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def identifier(training):
    return train_language_identifier(training)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(4)
    rows = [
        (lang, make_prose(rng, n, lang)) for lang in SYLLABLES for n in range(2, 60)
    ]
    rows += [
        ("new", "Μια γλώσσα που κανείς δεν έμαθε. " * 3),
        ("new", "Plain English words. " * 5),
    ]
    for row in identify_language(make_df(spark, rows, SCHEMA), identifier).collect():
        assert row.rejected == (row.lang == "new")
        assert row.rejected or (row.lang_pred == row.lang and 0.5 < row.score <= 1)


def test_rejects_unseen_related_language_and_accepts_known_languages(spark):
    rng = random.Random(7)

    def make_known_language_rows(n_per_language: int) -> list[tuple[str, str]]:
        return [
            (lang, make_prose(rng, 100, lang))
            for lang in SYLLABLES
            for _ in range(n_per_language)
        ]

    # Pick one mislabelled synthetic text that falls in the calibration set.
    mislabelled_df = make_df(
        spark, [("aa", "Plain English words. " * n) for n in range(20, 99)], SCHEMA
    )
    mislabelled_row = tuple(mislabelled_df.where(xxhash64("text") % 10 == 0).first())
    identifier = train_language_identifier(
        make_df(spark, [*make_known_language_rows(1000), mislabelled_row], SCHEMA)
    )
    related_rows = [
        ("new", make_prose(rng, 300, "aa").replace("ku", "ko")) for _ in range(50)
    ]
    result = identify_language(
        make_df(spark, make_known_language_rows(50) + related_rows, SCHEMA), identifier
    )
    actual = collect_rows(result.select("lang", "rejected").distinct())
    assert actual == [("aa", False), ("bb", False), ("cc", False), ("new", True)]


@pytest.mark.parametrize("n_each", [15, 8000])
def test_calibration_is_exact_over_full_training_set(spark, many_partitions, n_each):
    rng = random.Random(8)
    languages = sorted(SYLLABLES)
    rows = [
        (lang, make_prose(rng, rng.randint(3, 9), lang)) for lang in languages * n_each
    ]
    # Add label noise so that the optimal sharpness depends on which texts are used.
    rows += [("aa", make_prose(rng, 5, "bb")) for _ in range(n_each // 15)]
    docs = make_df(spark, rows + rows[:5], SCHEMA)
    rule = train_language_identifier(docs, reject_rate=0.05).rule

    texts = docs.withColumn("half", pmod(xxhash64("text"), lit(2))).toPandas()
    fold_results = []
    for fold, held_out in texts.drop_duplicates().groupby("half"):
        train = texts[texts.half != fold]
        models = [
            fit_character_model(train.text[train.lang == lang].tolist())
            for lang in languages
        ]
        entropies, lengths = kneser_ney.compute_cross_entropies(
            models, pa.array(held_out.text.tolist())
        )
        fold_results.append((entropies, lengths, held_out.lang.map(languages.index)))
    entropies, lengths, labels = map(np.concatenate, zip(*fold_results))

    def log_loss(sharpness: float) -> float:
        probabilities = language_id._compute_posteriors(entropies, lengths, sharpness)[
            np.arange(len(labels)), labels
        ]
        return round(-np.log(probabilities + 1e-6).mean(), 4)

    median_entropies = np.array(
        [np.median(entropies[labels == n, n]) for n in range(len(languages))]
    )
    anomaly_scores = language_id._compute_anomaly_scores(
        entropies, lengths, median_entropies
    )
    quantile = np.quantile(anomaly_scores, 0.95, method="lower")
    assert rule.usual_bits == pytest.approx(median_entropies, rel=1e-9)
    assert rule.max_strangeness == pytest.approx(
        quantile + 2 / math.sqrt(len(set(rows))), rel=1e-9
    )
    assert rule.sharpness == min(language_id._SHARPNESS_GRID, key=log_loss)


def test_texts_without_letters_are_undetermined_and_long_text_is_not_truncated(
    spark, identifier
):
    rng = random.Random(5)
    long_text = f"{make_prose(rng, 30_000, 'aa')} {make_prose(rng, 150_000, 'cc')}"
    docs = make_texts_df(spark, [None, "", " \n", "12 + 3", "😀\u0301", long_text])
    result = identify_language(
        with_conflicting_columns(docs).withColumn("score", lit("x")), identifier
    )
    assert_conflicting_columns_preserved(result)
    columns = "lang_pred", "score", "cross_entropy", "rejected"
    *edge_case_rows, long_text_row = result.orderBy("doc_id").select(*columns).collect()
    assert (
        edge_case_rows == [("und", 0.0, None, True)] * 5
        and long_text_row.lang_pred == "cc"
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0)), ([("zz", "same text"), ("yy", "same text")], ("yy", 0.5))],
)
def test_handles_empty_training_set_and_ties(spark, rows, expected):
    identifier = train_language_identifier(make_df(spark, rows, SCHEMA))
    result = identify_language(make_texts_df(spark, ["same"]), identifier)
    assert collect_rows(result, "lang_pred", "score") == [expected]


def test_models_too_large_to_broadcast_give_same_predictions(
    spark, training, identifier
):
    distributed_identifier = train_language_identifier(
        training, max_broadcast_ngrams=90
    )
    frequent_ngrams = distributed_identifier.models.frequent
    assert frequent_ngrams.hashes.nbytes + frequent_ngrams.values.nbytes <= 90 * 32

    rng = random.Random(6)
    texts = [make_prose(rng, n, lang) for lang in SYLLABLES for n in (1, 2, 30, 3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:3],
        "Μια γλώσσα που κανείς δεν έμαθε. " * 3,
        "언어 𝔞𝔟",
        "ka",
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts)).withColumn(
        "_HEAD", lit(1)
    )
    result, expected = (
        identify_language(docs, model) for model in (distributed_identifier, identifier)
    )
    assert result.dtypes == expected.dtypes
    assert sorted(result.collect()) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(expected.collect())
    ]
    assert (
        identify_language(docs.where("false"), distributed_identifier).collect() == []
    )


def test_rejects_too_many_distinct_languages(spark):
    rows = [(f"lang{n}", "text") for n in range(5)]
    with pytest.raises(ValueError, match="more languages"):
        train_language_identifier(make_df(spark, rows, SCHEMA), max_broadcast_ngrams=4)
