"""Tests for the corpus pipeline on synthetic documents with injected data quality issues."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from offerloom.llm.bpe import Tokenizer
from offerloom.llm.tables import DOCUMENTS
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_paragraphs,
    make_prose,
    with_conflicting_columns,
    apply_random_edit,
    add_insults,
    write_corpus,
)

FOOTER = "kaki mami nora, sata toyo."


@pytest.fixture(scope="module")
def clean() -> list[str]:
    rng = random.Random(1)
    return [make_prose(rng, rng.randint(60, 300)) for _ in range(200)] + [
        make_prose(rng, 5000)
    ]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, clean) -> str:
    """Write a corpus of clean texts, half with a footer, followed by documents to be filtered out."""
    rng = random.Random(2)
    toxic_texts = [add_insults(rng, make_prose(rng, 100)) for _ in range(40)]
    duplicates = [
        clean[0],
        clean[1].upper(),
        f"{clean[2]} kaki",
        clean[3].split(" ", 1)[1],
        FOOTER,
    ]
    texts = [text if n % 2 else f"{text}\n{FOOTER}" for n, text in enumerate(clean)]
    docs = [dict(text=text, lang="aa") for text in texts + toxic_texts + duplicates]
    docs += [dict(text=text) for text in (None, "", "123", "Μια άγνωστη γλώσσα. " * 9)]
    docs = [doc | dict(doc_id=n, source=f"s{n % 5}") for n, doc in enumerate(docs)]
    labels = [
        dict(doc_id=n, toxic=int(n >= len(clean)))
        for n in range(0, len(texts + toxic_texts), 2)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_packs_exactly_the_clean_texts(spark, corpus, clean):
    packed_df = corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("n_tokens")
    assert_same_rows(
        packed_df, enumerate(Tokenizer.load().count(pa.array(clean)).to_pylist())
    )


def test_keeps_one_complete_document_per_large_exact_or_near_duplicate_cluster(
    spark, tmp_path
):
    rng = random.Random(3)
    originals = [make_paragraphs(rng, 3) for _ in range(62)]
    texts = (
        originals
        + [originals[0]] * 59
        + [apply_random_edit(rng, originals[1]) for _ in range(59)]
    )
    docs = [
        dict(doc_id=n, text=f"{text}\n{FOOTER}", lang="aa", source=f"s{n % 2}")
        for n, text in enumerate(texts)
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=docs))
    token_counts = Tokenizer.load().count(pa.array(originals)).to_pylist()
    assert_same_rows(
        packed_df.groupBy("doc_id").sum("n_tokens"), enumerate(token_counts)
    )


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        ("toxicity", [1, 1, 2, 3, None, None]),
        ("language_id", [1, 1, None]),
        ("line_dedup", [1, 1, 2, 3, None, None]),
        ("jaccard_join", [1, 2, 3, None, None]),
        ("best_fit_packing", [1, 1, 2, 3, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, corpus, clean, stage, kept_ids
):
    rows = [(1, clean[0], "aa", "s", 1)] * 2 + [
        (2, "", "aa", "s", 0),
        (3, None, "aa", "s", None),
    ]
    rows += [(None, clean[1], None, None, None), (None,) * 5]
    docs = with_conflicting_columns(make_df(spark, rows, DOCUMENTS.schema))
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus)
    assert stage == "best_fit_packing" or result.dtypes == docs.dtypes[:5]
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id in kept_ids])


def test_empty_corpus_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
