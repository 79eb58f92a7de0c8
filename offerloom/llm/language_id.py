"""Language identification using one character-level language model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per symbol).
N-gram counts are pre-aggregated within each batch and then summed by Spark. The models use every
n-gram of every training document (see :mod:`offerloom.llm.language_models`).

Confidence and rejection are calibrated on all training texts by two-fold cross-validation: each
fold is scored by models trained on the other fold, and Spark computes exact medians, losses and a
quantile over the out-of-fold scores. The final models use all counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from offerloom.llm import segments
from offerloom.llm.columns import apply_in_batches, configure_session, sanitize_text
from offerloom.llm.kneser_ney import extract_character_ngrams
from offerloom.llm.language_models import LanguageModels, estimate_models
from offerloom.operators.keyed import lookup
from offerloom.operators.ordered import number_rows
from offerloom.sources.scratch import (
    materialize,
    read_materialized_parts,
    release,
    scratch_scope,
)

UNDETERMINED = "und"
MAX_BROADCAST_NGRAMS = 2_000_000
REJECT_RATE = 0.001

# Small calibration sets underestimate the quantile, so _MARGIN / sqrt(n_texts) is added to it.
_MARGIN = 2.0
# Smooth anomaly scores with this many typical symbols, so one unusual word does not cause rejection.
_PRIOR_SYMBOLS = 30
_SHARPNESS_GRID = np.geomspace(0.01, 10, 40)


@dataclass(frozen=True)
class DecisionRule:
    """Converts cross-entropies for the alphabetically sorted ``languages`` into predictions.

    A text's anomaly score is the smoothed ratio of its cross-entropy to the language's median,
    ``usual_bits``. Texts that score above ``max_strangeness`` are rejected.
    """

    languages: list[str]
    usual_bits: np.ndarray
    sharpness: float = 1.0
    max_strangeness: float = np.inf

    def decide(self, cross_entropies: np.ndarray, lengths: np.ndarray) -> pa.Array:
        is_scorable = (lengths > 0) & bool(self.languages)
        lang_indices = np.full(len(lengths), len(self.languages))
        score, min_cross_entropy = np.zeros((2, len(lengths)))
        rejected = ~is_scorable
        if is_scorable.any():
            cross_entropies = cross_entropies[is_scorable]
            lengths = lengths[is_scorable]
            lang_indices[is_scorable], min_cross_entropy[is_scorable] = (
                cross_entropies.argmin(axis=1),
                cross_entropies.min(axis=1),
            )
            score[is_scorable] = _compute_posteriors(
                cross_entropies, lengths, self.sharpness
            ).max(axis=1)
            rejected[is_scorable] = (
                _compute_anomaly_scores(cross_entropies, lengths, self.usual_bits)
                > self.max_strangeness
            )
        return segments.to_structs(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=score,
            cross_entropy=pa.array(min_cross_entropy, mask=~is_scorable),
            rejected=rejected,
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their calibrated decision rule."""

    models: LanguageModels
    rule: DecisionRule


def train_language_identifier(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
    reject_rate: float = REJECT_RATE,
) -> LanguageIdentifier:
    """Train on every row with a language label, including duplicate rows.

    ``max_broadcast_ngrams`` affects the query plan, not the result. About ``reject_rate`` of
    in-distribution texts will be rejected. The threshold is calibrated on every distinct text that
    contains a letter and whose language also appears in the other fold. If there are no such
    texts, no text containing a letter is rejected.
    """
    configure_session(docs.sparkSession)
    train_df = docs.select(col(lang_col).cast("string"), sanitize_text(text_col)).toDF(
        "lang", "text"
    )
    # Split by text hash so that duplicates land in the same fold.
    is_even = pmod(xxhash64("text"), lit(2)) == 0
    train_df = train_df.where(isnotnull("lang")).withColumn("is_even", is_even)
    counts = materialize(
        train_df.mapInArrow(
            _count_ngrams, "lang string, gram long, n long, n_even long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum("n_even").alias("n_even"))
    )
    models = estimate_models(counts.drop("n_even"), max_broadcast_ngrams)

    with scratch_scope():
        fold_scores, n_even = [], col("n_even")
        for holdout_filter, n_train in ("is_even", col("n") - n_even), (
            "NOT is_even",
            n_even,
        ):
            train_counts = counts.select("lang", "gram", n_train.alias("n")).where(
                "n > 0"
            )
            fold_models = estimate_models(train_counts, max_broadcast_ngrams)
            fold_scores.append(
                _measure(train_df.where(holdout_filter), fold_models, models.languages)
            )
        rule = _calibrate(
            models.languages, read_materialized_parts(fold_scores), reject_rate
        )
    release(counts)
    return LanguageIdentifier(models, rule)


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

    ``score`` is the posterior probability of ``lang_pred`` among the trained languages; ties are
    broken alphabetically. ``rejected`` flags a text that is an outlier even for that language.
    Null and empty texts, texts without letters, and all texts if no language was trained are
    labelled ``und`` and rejected, with score 0. Long texts are not truncated, and every row is
    scored independently, including duplicates.
    """
    configure_session(docs.sparkSession)
    result_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return identifier.models.apply(
        docs, sanitize_text(text_col), identifier.rule.decide, result_schema
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.select(["lang", "is_even"]).to_pandas().groupby(["lang", "is_even"])
        )
        for (lang, is_even), row_indices in groups.indices.items():
            ngrams, _ = extract_character_ngrams(batch["text"].take(row_indices))
            ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            columns = [pa.repeat(lang, len(counts)), ngrams, counts, counts * is_even]
            yield pa.record_batch(columns, names=["lang", "gram", "n", "n_even"])


def _measure(
    holdout_df: DataFrame, fold_models: LanguageModels, languages: list[str]
) -> DataFrame:
    """Materialize each distinct text's ``length`` and per-language cross-entropies (``bits``).

    ``truth`` is the index of its language label. Languages missing from ``fold_models`` get
    infinite cross-entropy.
    """
    fold_lang_indices = [languages.index(lang) for lang in fold_models.languages]

    def pad_missing_languages(
        cross_entropies: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        padded = np.full((len(lengths), len(languages)), np.inf)
        padded[:, fold_lang_indices] = cross_entropies
        return segments.to_structs(bits=segments.from_matrix(padded), length=lengths)

    known_lang_df = holdout_df.where(col("lang").isin(fold_models.languages))
    result_schema = "bits array<double>, length long"
    scored_df = fold_models.apply(
        known_lang_df, col("text"), pad_missing_languages, result_schema
    )
    deduped_df = (
        scored_df.where("length > 0").withColumn("text", xxhash64("text")).distinct()
    )
    label_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    return materialize(
        deduped_df.select(
            "text", label_index.cast("int").alias("truth"), "bits", "length"
        )
    )


def _calibrate(
    languages: list[str], scored_df: DataFrame, reject_rate: float
) -> DecisionRule:
    n_texts = scored_df.count()
    if not n_texts:
        return DecisionRule(languages, np.ones(len(languages)))
    median_bits = _median_cross_entropies(scored_df, len(languages))
    # Round the rank down, or a small sample would yield its worst outlier, which may be mislabelled.
    quantile = _anomaly_score_at_rank(
        scored_df, median_bits, int((n_texts - 1) * (1 - reject_rate)) + 1
    )
    return DecisionRule(
        languages,
        median_bits,
        sharpness=_fit_sharpness(scored_df, n_texts),
        max_strangeness=quantile + _MARGIN / np.sqrt(n_texts),
    )


def _median_cross_entropies(scored_df: DataFrame, n_languages: int) -> np.ndarray:
    """Return each language's median cross-entropy on its own texts, defaulting to the max median."""
    label_scores = scored_df.select(
        "truth", "text", get("bits", col("truth")).alias("bits")
    )
    ranked_df = number_rows(label_scores, "rank", ["bits", "text"], ["truth"])
    with_counts = lookup(
        ranked_df, label_scores.groupBy("truth").count(), ["truth"], "left"
    )
    median_rows = with_counts.where(F.abs(2 * col("rank") - col("count") - 1) <= 1)
    medians = dict(median_rows.groupBy("truth").avg("bits").collect())
    return np.array([medians.get(i, max(medians.values())) for i in range(n_languages)])


def _anomaly_score_at_rank(
    scored_df: DataFrame, median_bits: np.ndarray, rank: int
) -> float:
    """Return the anomaly score at the 1-based ``rank``, in ascending order."""

    def score_batch(batch: pa.Array) -> pa.Array:
        cross_entropies, lengths = batch.flatten()
        return pa.array(
            _compute_anomaly_scores(
                segments.to_matrix(cross_entropies), lengths.to_numpy(), median_bits
            )
        )

    anomaly_score = apply_in_batches(score_batch, struct("bits", "length"), "double")
    anomaly_df = materialize(
        scored_df.select(anomaly_score.alias("strangeness"), "text")
    )
    ranked_df = number_rows(anomaly_df, "rank", ["strangeness", "text"])
    return ranked_df.where(col("rank") == rank).first().strangeness


def _fit_sharpness(scored_df: DataFrame, n_texts: int) -> float:
    """Grid-search for the lowest sharpness (inverse temperature) that minimizes mean log loss."""

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_SHARPNESS_GRID))
        for batch in batches:
            cross_entropies = segments.to_matrix(batch["bits"])
            lengths = batch["length"].to_numpy()
            label_indices = np.arange(len(batch)), batch["truth"].to_numpy()
            for i, sharpness in enumerate(_SHARPNESS_GRID):
                losses[i] -= np.log(
                    _compute_posteriors(cross_entropies, lengths, sharpness)[
                        label_indices
                    ]
                    + 1e-6
                ).sum()
        yield pa.record_batch({"sharpness": _SHARPNESS_GRID, "loss": losses})

    partition_losses = scored_df.mapInArrow(sum_losses, "sharpness double, loss double")
    total_losses = dict(partition_losses.groupBy("sharpness").sum("loss").collect())
    return min(
        _SHARPNESS_GRID, key=lambda value: round(total_losses[value] / n_texts, 4)
    )


def _compute_posteriors(
    cross_entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return softmax posteriors. Logits scale with sqrt(length), as symbols are not independent."""
    deltas = cross_entropies - cross_entropies.min(axis=1, keepdims=True)
    odds = np.exp(-sharpness * np.sqrt(lengths)[:, None] * deltas)
    return odds / odds.sum(axis=1, keepdims=True)


def _compute_anomaly_scores(
    cross_entropies: np.ndarray, lengths: np.ndarray, median_bits: np.ndarray
) -> np.ndarray:
    ratio = cross_entropies.min(axis=1) / median_bits[cross_entropies.argmin(axis=1)]
    return (ratio * lengths + _PRIOR_SYMBOLS) / (lengths + _PRIOR_SYMBOLS)
