"""Shared model training utilities: deterministic folds, bounded sampling and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, desc, xxhash64

from offerloom.llm.columns import configure_session, sanitize_text
from offerloom.operators.keyed import first_per_key


def is_in_fold(doc_id: Column | str, n_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for a null id."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample the rows with the lowest ``id`` hashes. Assumes unique ids."""
    id_hash = xxhash64("id")
    return (
        df.filter(is_low_hash(id_hash, max_rows, df.count()))
        .orderBy(id_hash)
        .limit(max_rows)
    )


def is_low_hash(hash_col: Column, sample_size: int, n_rows: int) -> Column:
    """Check whether a 64-bit hash may be among the ``sample_size`` lowest of ``n_rows``.

    The threshold includes a wide safety margin. Without this pre-filter, a limit sends
    ``sample_size`` rows from every partition to a single task.
    """
    fraction = min(1.0, (2 * sample_size + 100) / max(n_rows, 1))
    return hash_col <= int(fraction * 2**64) - 2**63 - 1


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample at most ``max_rows`` documents by id hash, returning ``id``, ``label`` and ``text``.

    Null ids and labels other than 0 or 1 are ignored. Texts are deduplicated so that copies are not
    overweighted, and a text is labelled 1 if any of its labels is 1. The sampled ids are broadcast
    to avoid shuffling the remaining documents.
    """
    configure_session(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    sampled_labels = sample_by_id(valid_labels, max_rows)
    sample = texts.join(broadcast(sampled_labels), "id").withColumn(
        "digest", xxhash64("text")
    )
    return first_per_key(sample, ["digest"], [desc("label"), "id"]).drop("digest")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_platt(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a slope and intercept so ``sigmoid(slope * score + intercept)`` estimates P(label = 1).

    Targets are smoothed as in Platt, "Probabilistic outputs for support vector machines", so the
    coefficients stay finite when the classes are perfectly separable.
    """
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    features = np.stack([scores, np.ones(len(scores))], axis=1)
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        coefs += step / max(1.0, np.abs(step).max())
    return coefs
