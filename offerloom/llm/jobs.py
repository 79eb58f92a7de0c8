"""Jobs that run each corpus operator on its table in ``data_dir``, as ``job(spark, data_dir)``.

Jobs that train a model hold out one fold of the documents and flag it in the output, so that
accuracy can be evaluated from the same run.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, sha2

from offerloom.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    segments,
    toxicity,
)
from offerloom.llm.columns import apply_in_batches
from offerloom.llm.exact_dedup import mark_exact_duplicates
from offerloom.llm.html_extraction import extract_main_text
from offerloom.llm.language_id import identify_language, train_language_identifier
from offerloom.llm.pivot_search import quantize, top_k_by_inner_product
from offerloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, WEB_PAGES
from offerloom.llm.training import is_in_fold


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums to verify both directions."""
    tokenizer = bpe.Tokenizer.load(rank_file)
    decoded = bpe.decode(
        bpe.encode(DOCUMENTS.read(spark, data_dir), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        array_size("token_ids").cast("long").alias("n_tokens"),
        apply_in_batches(_hash_token_ids, "token_ids", "string").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    threshold: float = jaccard_join.THRESHOLD,
    shingle_words: int = jaccard_join.SHINGLE_WORDS,
) -> DataFrame:
    """Cluster near-duplicate documents by word shingle similarity and count their links."""
    join = jaccard_join.JaccardJoin(threshold, shingle_words)
    return join.components(DOCUMENTS.read(spark, data_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, excluding menus, ads and comments."""
    pages = extract_main_text(WEB_PAGES.read(spark, data_dir))
    return pages.select("page_id", "url", "text", "n_chars")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    max_examples: int = toxicity.MAX_EXAMPLES,
) -> DataFrame:
    """Score each document's toxicity and list the labelled examples that support the score."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_in_fold("doc_id", n_folds=5, fold=0)
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    model = toxicity.train_toxicity_model(docs, labels, max_examples=max_examples)
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold, "evidence"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.CAPACITY,
    rank_file: str | None = None,
) -> DataFrame:
    """Pack all documents' tokens into sequences, each free of repeated sources and near-duplicates."""
    docs = DOCUMENTS.read(spark, data_dir)
    tokenizer = bpe.Tokenizer.load(rank_file)
    token_counts = jaccard_join.JaccardJoin().with_clusters(
        docs, condense=lambda rows: bpe.count_tokens(rows, tokenizer).drop("text")
    )
    return packing.pack_documents(token_counts, capacity)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = EMBEDDINGS.read(spark, data_dir).withColumn(
        "vector", quantize("embedding")
    )
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents that match no trained language."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", is_in_fold("doc_id", 4, fold=2)
    )
    identifier = train_language_identifier(docs.filter(~col("held_out")))
    return identify_language(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    max_examples: int = quality.MAX_EXAMPLES,
) -> DataFrame:
    """Score how likely each document is to be high-quality prose."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = is_in_fold("doc_id", n_folds=4, fold=2)
    labels = LABELS.read(spark, data_dir).filter(~held_out)
    model = quality.train_quality_model(docs, labels, max_examples=max_examples)
    return _select_predictions(quality.score_quality(docs, model), held_out, threshold)


def texts_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = line_dedup.MAX_RATIO,
    min_pages: int = line_dedup.MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear in too many documents from the same source."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate_lines(
        docs, max_ratio=max_ratio, min_pages=min_pages
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return mark_exact_duplicates(DOCUMENTS.read(spark, data_dir))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def _hash_token_ids(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each id list, encoded as little-endian uint32 values."""
    ids, offsets = segments.from_lists(id_lists)
    ids, spans = ids.astype("<u4"), zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array(
        [hashlib.sha256(ids[start:end]).hexdigest() for start, end in spans],
        pa.string(),
    )
