"""Tests for running aggregates and row numbering across block boundaries."""

import random

import pytest
from pyspark.sql.functions import desc

from offerloom.operators.keyed import lookup, top_per_key
from offerloom.operators.ordered import (
    number_rows,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tests.builders import make_df
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

_RANDOM = random.Random(4)
_KEYS = ["hot"] * 12 + [None, None, "a", "b", "z"]
ROWS = [
    (_RANDOM.choice(_KEYS), position, _RANDOM.choice([None] * 30 + [-4, 1, 7]))
    for position in _RANDOM.sample(range(1000), 400)
]
SCHEMA = "key string, place int, value int"


def test_running_aggregates_match_python_reference(spark):
    result = with_running_aggregates(
        make_df(spark, ROWS, SCHEMA),
        ["key"],
        [desc("place")],
        total=running_sum("value"),
        highest=running_max("value"),
        lowest=running_min("value"),
    )
    expected = []
    for key, position, value in ROWS:
        preceding = [
            v for k, p, v in ROWS if k == key and p > position and v is not None
        ]
        extremes = max(preceding, default=None), min(preceding, default=None)
        expected.append((key, position, value, sum(preceding), *extremes))
    assert_same_rows(result, expected)


def test_global_row_numbers_are_consecutive(spark):
    sorted_rows = sorted(ROWS, key=lambda row: row[1])
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_same_rows(
        number_rows(make_df(spark, ROWS, SCHEMA), "number", ["place"]), expected
    )


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_per_key_with_and_without_salting(spark, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    result = top_per_key(
        make_df(spark, ROWS, SCHEMA).repartition(4), ["key"], ["place"], 3, "rank"
    )
    ranked = [
        (*row, sum(k == row[0] and p <= row[1] for k, p, _ in ROWS)) for row in ROWS
    ]
    assert_same_rows(result, [row for row in ranked if row[-1] <= 3])


def test_lookup_matches_null_keys(spark):
    df = make_df(spark, [("a", 1), (None, 2), ("b", 3)], "key string, n int")
    lookup_df = make_df(spark, [("a", "A"), (None, "none")], "key string, label string")
    expected = [("a", 1, "A"), (None, 2, "none"), ("b", 3, None)]
    assert_same_rows(lookup(df, lookup_df, ["key"], "left"), expected)
