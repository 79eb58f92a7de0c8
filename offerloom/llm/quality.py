"""Document quality scoring with gradient-boosted trees over full-text statistics.

The model is trained on statistics, rather than raw text, from a bounded sample of labelled
documents. Scoring requires no shuffle, and the model is only a few kilobytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from offerloom.llm import segments
from offerloom.llm.boosted_trees import DEPTH, N_TREES, Forest, fit_forest
from offerloom.llm.columns import (
    apply_in_batches,
    configure_session,
    sanitize_text,
    with_struct_fields,
)
from offerloom.llm.text_statistics import compute_text_statistics
from offerloom.llm.training import sample_labelled_documents

MAX_EXAMPLES = 30_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = N_TREES,
    depth: int = DEPTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Forest:
    """Fit a forest on at most ``max_examples`` of the ``docs`` labelled 0 or 1 in ``labels``.

    See :func:`offerloom.llm.training.sample_labelled_documents` for how null and duplicate labels
    are handled. With no training examples, the model always predicts 0.5.
    """
    sample_df = sample_labelled_documents(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    features_df = sample_df.withColumn(
        "text", apply_in_batches(_extract_features_batch, "text", "array<double>")
    )
    examples = features_df.orderBy("id", "label").limit(max_examples).toArrow()
    n_features = features(pa.array([""])).shape[1]
    feature_matrix = segments.to_matrix(examples["text"].combine_chunks(), n_features)
    return fit_forest(feature_matrix, examples["label"].to_numpy(), n_trees, depth)


def score_quality(docs: DataFrame, forest: Forest, text_col: str = "text") -> DataFrame:
    """Add a ``score`` column with the probability that the text is high quality.

    Null text is scored as an empty string, whose statistics are all 0. Long texts are not
    truncated. Rows are scored independently, so identical texts get identical scores.
    """
    configure_session(docs.sparkSession)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(forest.predict(features(texts)))

    score = apply_in_batches(predict, sanitize_text(text_col), "double")
    return with_struct_fields(docs, struct(score.alias("score")))


def features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of statistics per text."""
    return np.stack(list(compute_text_statistics(texts).values()), axis=1)


def _extract_features_batch(texts: pa.Array) -> pa.Array:
    return segments.from_matrix(features(texts))
