"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are compared by the exact cosine similarity of their TF-IDF vectors. Abusive words make up
only a few percent of a text, so using the full vocabulary would match examples by topic instead.
The vector space therefore has one dimension per *cue* (a term associated with the toxic label) and
one out-of-vocabulary (OOV) dimension for all other terms, so that cue density affects similarity.
Terms include words and their stems, so unseen inflections of an insult still match. There is no
built-in word list.

Cues and examples come from a bounded sample of the labelled rows, and document frequencies from the
whole corpus. The example index is broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, sqrt

from offerloom.llm import segments
from offerloom.llm.block_max_index import BlockMaxIndex, SparseVectors
from offerloom.llm.characters import (
    LETTER,
    NUMBER,
    utf8_byte_offsets,
    character_classes,
    to_code_points,
)
from offerloom.llm.columns import (
    apply_in_batches,
    configure_session,
    sanitize_text,
    with_struct_fields,
)
from offerloom.llm.training import fit_platt, sample_labelled_documents, sigmoid
from offerloom.operators.keyed import lookup, top_per_key
from offerloom.sources.scratch import materialize, release

MAX_EXAMPLES = 20_000
N_NEIGHBOURS = 10
# Word prefixes of these lengths are counted as stems, in addition to the full word.
STEM_LENGTHS = (4, 5, 6)
# Number of top terms each toxic example proposes, and the proposals a term needs to become a cue.
CUES_PER_EXAMPLE, MIN_PROPOSALS = 8, 3
# A term is predictive if it multiplies the odds of toxicity by at least this factor.
MIN_ODDS_RATIO = 3
# A term needs no proposals if the lower confidence bound of its toxic rate exceeds both this
# threshold and the rate implied by MIN_ODDS_RATIO.
HIGH_TOXICITY_THRESHOLD = 0.5

# Smooths the vote weight, 1 / (cosine distance + _NEAR)², so an exact match cannot take it all.
_NEAR = 0.05
# Calibration used when there are no labelled examples. It scores every text as 0.
_UNTRAINED_CALIBRATION = np.array([0.0, -np.inf])
_SCORE_SCHEMA_TEMPLATE = "score double, evidence array<struct<example_id: {}, similarity: double, toxic: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model over labelled examples. Examples with the same vector share one index entry."""

    cues: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    id_type: str
    n_examples: np.ndarray
    n_toxic: np.ndarray
    n_neighbours: int
    calibration: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        vectors = tf_idf(count_cues(texts, self.cues), self.idf)
        neighbours, similarities = self.index.search(vectors, self.n_neighbours)
        is_match = neighbours >= 0
        match_indices = neighbours[is_match]
        n_examples, n_toxic = np.zeros((2, *neighbours.shape))
        n_examples[is_match], n_toxic[is_match] = (
            self.n_examples[match_indices],
            self.n_toxic[match_indices],
        )
        evidence = segments.to_structs(
            example_id=self.example_ids.take(match_indices),
            similarity=similarities[is_match],
            toxic=n_toxic[is_match] / n_examples[is_match],
        )
        votes = _weighted_knn_vote(similarities, n_examples, n_toxic, self.n_neighbours)
        return segments.to_structs(
            score=sigmoid(np.polyval(self.calibration, votes)),
            evidence=segments.to_lists(
                evidence, segments.lengths_to_offsets(is_match.sum(axis=1))
            ),
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    n_neighbours: int = N_NEIGHBOURS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a k-NN model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Null and duplicate labels are handled as in
    :func:`offerloom.llm.training.sample_labelled_documents`. If there are no examples, every score
    is 0. Scores are calibrated using leave-one-out votes on the training examples.
    """
    sample = materialize(
        sample_labelled_documents(
            docs, labels, label_col, max_examples, id_col, text_col
        )
    )
    cues = _select_toxic_terms(sample)
    idf = _inverse_document_frequencies(docs.select(sanitize_text(text_col)), cues)
    cue_counts = apply_in_batches(
        partial(count_cues, cues=cues), "text", "array<struct<term:long,n:long>>"
    )
    entries = (
        sample.select("id", "label", cue_counts.alias("counts"))
        .groupBy("counts")
        .agg(
            F.min("id").alias("id"),
            F.sum("label").alias("n_toxic"),
            count("*").alias("n"),
        )
        .orderBy("counts")
        .limit(max_examples)
        .toArrow()
    )
    release(sample)
    vectors = tf_idf(entries["counts"].combine_chunks(), idf)
    n_toxic = entries["n_toxic"].to_numpy()
    n_examples = entries["n"].to_numpy()
    ids = entries["id"].combine_chunks()
    id_type = sample.schema["id"].dataType.simpleString()
    model = ToxicityModel(
        cues,
        idf,
        BlockMaxIndex(vectors),
        ids,
        id_type,
        n_examples,
        n_toxic,
        n_neighbours,
        _UNTRAINED_CALIBRATION,
    )
    return (
        replace(model, calibration=_calibrate(model, vectors))
        if len(n_examples)
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and the supporting ``evidence``.

    The evidence lists the nearest examples, each with its ``example_id``, cosine ``similarity`` and
    the ``toxic`` fraction of the examples sharing that vector. Ties are broken by index order.
    Null and empty texts score the same as any text without cues. Long texts are not truncated, and
    every row is scored independently, including duplicates.
    """
    configure_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = _SCORE_SCHEMA_TEMPLATE.format(model.id_type)
    scores = apply_in_batches(
        lambda texts: broadcast_model.value.score(texts),
        sanitize_text(text_col),
        schema,
    )
    return with_struct_fields(docs, scores)


def count_cues(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    """Return each text's count ``n`` per ``term`` (a cue index, or ``len(cues)`` for OOV terms)."""
    terms, offsets = _hash_terms(texts)
    cue_indices = pd.Index(cues).get_indexer(terms)
    hits = np.flatnonzero(cue_indices >= 0)
    hit_offsets = np.searchsorted(hits, offsets)
    matched_cues, counts, cue_offsets = segments.count_values(
        cue_indices[hits], hit_offsets
    )
    # Texts without cues all normalise to the same unit vector, so give them the same OOV count.
    n_hits = np.diff(hit_offsets)
    n_oov = np.maximum((np.diff(offsets) - n_hits) * (n_hits > 0), 1)
    entries = segments.to_structs(
        term=np.insert(matched_cues, cue_offsets[1:], len(cues)),
        n=np.insert(counts, cue_offsets[1:], n_oov),
    )
    return segments.to_lists(entries, cue_offsets + np.arange(len(cue_offsets)))


def tf_idf(counts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised vectors with weights ``(1 + ln tf) * idf``."""
    terms, tf = (field.to_numpy() for field in counts.flatten().flatten())
    offsets = segments.lengths_to_offsets(counts.value_lengths().to_numpy())
    return SparseVectors(terms, (1 + np.log(tf)) * idf[terms], offsets).normalized()


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and stems, with per-text offsets."""
    texts = pc.utf8_lower(texts)
    code_points, offsets = to_code_points(texts)
    char_classes = character_classes().take(code_points)
    starts, ends, word_offsets = segments.runs(
        (char_classes == LETTER) | (char_classes == NUMBER), offsets
    )
    n_terms = 1 + np.searchsorted(STEM_LENGTHS, ends - starts)
    term_offsets = segments.lengths_to_offsets(n_terms)
    term_starts = np.repeat(starts, n_terms)
    term_ends = term_starts + np.take(
        STEM_LENGTHS, segments.concat_ranges(0, n_terms), mode="clip"
    )
    term_ends[term_offsets[1:] - 1] = ends
    utf8_bytes, _ = segments.from_strings(texts)
    byte_offsets = utf8_byte_offsets(utf8_bytes)
    hashes = segments.hash_slices(
        utf8_bytes, byte_offsets.take(term_starts), byte_offsets.take(term_ends)
    )
    return hashes.view(np.int64), term_offsets[word_offsets]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    terms, _, offsets = segments.count_values(*_hash_terms(texts))
    return segments.to_lists(terms, offsets)


def _select_toxic_terms(sample: DataFrame) -> np.ndarray:
    """Select the terms most predictive of toxicity, ordered by descending proposal count.

    Each toxic example proposes only its strongest terms, which excludes harmless words that merely
    co-occur with insults. High-confidence toxic terms are selected regardless of their rank.
    """
    term = explode(apply_in_batches(_distinct_terms, "text", "array<long>"))
    terms = sample.select("id", "label", term.alias("term"))
    term_counts = terms.groupBy("term").agg(
        F.sum("label").alias("n_toxic"), count("*").alias("n")
    )
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    min_toxic_rate = (
        MIN_ODDS_RATIO * base_rate / (1 - base_rate + MIN_ODDS_RATIO * base_rate)
    )
    predictive_terms = materialize(
        term_counts.where(col("n_toxic") >= MIN_PROPOSALS)
        .where(col("n_toxic") / col("n") >= min_toxic_rate)
        .select("term", _wilson_lower_bound(col("n_toxic"), col("n")).alias("strength"))
    )
    scored_terms = lookup(
        terms.where(col("label") == 1), predictive_terms, ["term"], "left"
    )
    top_terms = top_per_key(
        scored_terms, ["id"], [desc("strength"), "term"], CUES_PER_EXAMPLE, "rank"
    )
    proposal_counts = top_terms.groupBy("term").agg(count("strength").alias("n"))
    is_high_confidence = col("strength") > max(HIGH_TOXICITY_THRESHOLD, min_toxic_rate)
    candidates = predictive_terms.join(proposal_counts, "term", "left")
    cues = candidates.where(is_high_confidence | (col("n") >= MIN_PROPOSALS)).toArrow()
    release(predictive_terms)
    return cues.sort_by([("n", "descending"), ("term", "ascending")])["term"].to_numpy()


def _wilson_lower_bound(successes: Column, n: Column, z: float = 2.0) -> Column:
    """Return the Wilson score lower bound for ``successes / n``, which penalises small samples."""
    return (
        successes + z**2 / 2 - z * sqrt(successes * (n - successes) / n + z**2 / 4)
    ) / (n + z**2)


def _inverse_document_frequencies(texts: DataFrame, cues: np.ndarray) -> np.ndarray:
    """Compute each dimension's smoothed IDF, ``1 + ln((1 + N) / (1 + df))``, over all texts."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(cues) + 1, np.int64)
        for batch in batches:
            terms = count_cues(batch[0], cues).flatten().field("term")
            totals += np.bincount(terms, minlength=len(totals))
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    sums = (
        texts.mapInArrow(count_document_frequencies, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    frequencies = np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(cues) + 1)
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def _weighted_knn_vote(
    similarities: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray, k: int
) -> np.ndarray:
    """Return the distance-weighted toxic fraction of the ``k`` nearest examples.

    ``n_examples`` holds the number of examples that each index entry represents.
    """
    n_votes = np.clip(k - (np.cumsum(n_examples, axis=1) - n_examples), 0, n_examples)
    weights = n_votes / (1 - similarities + _NEAR) ** 2
    toxic_weights = weights * n_toxic / np.maximum(n_examples, 1)
    return toxic_weights.sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _calibrate(model: ToxicityModel, vectors: SparseVectors) -> np.ndarray:
    """Fit Platt scaling to the leave-one-out votes of the training examples."""
    n_examples = model.n_examples
    n_toxic = model.n_toxic
    k = model.n_neighbours
    neighbours, similarities = (
        np.repeat(arr, n_examples, axis=0) for arr in model.index.search(vectors, k + 1)
    )
    labels = segments.concat_ranges(0, n_examples) < np.repeat(n_toxic, n_examples)
    is_self = neighbours == np.repeat(np.arange(len(n_examples)), n_examples)[:, None]
    loo_counts = (n_examples[neighbours] - is_self) * (neighbours >= 0), n_toxic[
        neighbours
    ] - (is_self & labels[:, None])
    return fit_platt(_weighted_knn_vote(similarities, *loo_counts, k), labels)
