"""Test corpus builders. All languages, words and insults are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from offerloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, WEB_PAGES
from tests.builders import make_df

SYLLABLES = {
    "aa": "ka ki ku ma mi no ra ri sa ta to yo".split(),
    "bb": "ber den ein ge heit lich sch ung ver zu ö ß".split(),
    "cc": "да ко ли ма не по ра ст то ул".split(),
}
INSULT_STEMS = ("grobl", "snarv", "pfuxx")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "x",
    "12 34",
    "\0",
    "😀 漢字 é",
    "'s 'll\r\n",
]
# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "count",
    "label",
    "lines",
    "host",
    "rank",
    "cell",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "_fields",
    "_digest",
    "_rank",
    "_key",
    "_group",
    "_site",
    "_common",
    "_KEPT",
]


def make_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


def make_paragraphs(rng: random.Random, n_lines: int) -> str:
    return "\n".join(make_prose(rng, 80) for _ in range(n_lines))


def apply_random_edit(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    words.insert(rng.randint(0, len(words)), make_prose(rng, 1))
    return " ".join(words)


def add_insults(
    rng: random.Random, text: str, endings: tuple[str, ...] = ("", "er", "ig")
) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(
            rng.randint(0, len(words)), rng.choice(INSULT_STEMS) + rng.choice(endings)
        )
    return " ".join(words)


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    values = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert values == [("mine",) * len(CONFLICTING_COLUMNS)]
    assert len({name.lower() for name in result.columns}) == len(result.columns)


def write_corpus(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all corpus tables (empty unless rows are given) and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (DOCUMENTS, WEB_PAGES, LABELS, EMBEDDINGS):
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(table.name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)
