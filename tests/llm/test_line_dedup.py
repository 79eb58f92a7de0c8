"""Tests for per-host line deduplication against a pure-Python reference."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit

from offerloom.llm.line_dedup import extract_host, remove_boilerplate_lines
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_paragraphs,
    with_conflicting_columns,
    apply_random_edit,
)

SCHEMA = "source string, text string"


def test_matches_reference_on_random_sites_with_edge_cases_and_duplicates(
    spark, many_partitions, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)

    def make_line() -> str:
        content = rng.choice(["", f"line {int(rng.paretovariate(0.4))}"])
        return rng.choice(["", " "]) + content + rng.choice(["", "\r"])

    hosts = ["hot"] * 4 + ["a", "b", None, ""]
    rows = [
        (rng.choice(hosts), "\n".join(make_line() for _ in range(n % 30)))
        for n in range(400)
    ]
    rows += [("a", None), (None, None), ("lone", "line 1"), *rows[:20]]
    lines_by_page = {
        page: [line.strip() for line in (page[1] or "").split("\n")] for page in rows
    }
    pages_per_host = Counter(host for host, _ in lines_by_page)

    def find_frequent_lines(pages) -> set:
        counts = Counter(
            (page[0], content)
            for page in pages
            for content in set(lines_by_page[page])
            if content
        )
        return {
            key
            for key, n in counts.items()
            if n >= 3 and n / pages_per_host[key[0]] > 0.04
        }

    repeated_lines = find_frequent_lines(lines_by_page)
    repeated_ratios = {}
    for page, lines in lines_by_page.items():
        repeated_chars = sum(
            len(content) for content in lines if (page[0], content) in repeated_lines
        )
        repeated_ratios[page] = repeated_chars and repeated_chars / len("".join(lines))
    boilerplate = find_frequent_lines(
        page for page in lines_by_page if repeated_ratios[page] < 0.8
    )
    high_confidence_boilerplate = find_frequent_lines(
        page for page in lines_by_page if repeated_ratios[page] <= 0.5
    )
    expected = []
    for host, text in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        if text and (len(text) - len("\n".join(retained_lines))) / len(text) >= 0.8:
            retained_lines = [
                line
                for line in lines
                if (host, line.strip()) not in high_confidence_boilerplate
            ]
        expected.append(
            (
                host,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )

    pages = with_conflicting_columns(make_df(spark, rows, SCHEMA)).withColumn(
        "n_lines", lit("old")
    )
    result = remove_boilerplate_lines(pages, max_ratio=0.04, min_pages=3)
    assert_conflicting_columns_preserved(result)
    assert len(boilerplate) > 40
    assert_same_rows(result.select("source", "text", "n_lines", "n_dropped"), expected)


def test_ratio_threshold_is_exclusive_and_per_host(spark):
    page_counts = {
        "http://small.example/a": 9,
        "https://LARGE.example:8/b": 10,
        "not a url": 9,
    }
    rows = [
        (url, "menu\n" * (n < 5) + f"page {n}")
        for url in page_counts
        for n in range(page_counts[url])
    ]
    pages = make_df(spark, rows, "url string, text string")
    result = remove_boilerplate_lines(pages, extract_host("url"), max_ratio=0.5)
    result = result.where(col("text").contains("menu"))
    assert collect_rows(result.select(extract_host("url"))) == [("large.example",)] * 5


def test_removes_site_footer_and_preserves_body_of_duplicate_pages(spark):
    rng = random.Random(2)
    exact_dup_body, near_dup_body = (make_paragraphs(rng, 3) for _ in range(2))
    bodies = (
        [exact_dup_body] * 20
        + [near_dup_body]
        + [apply_random_edit(rng, near_dup_body) for _ in range(19)]
    )
    bodies += [make_paragraphs(rng, 2) for _ in range(20)]
    rows = [("a", f"{body}\nfooter") for body in bodies] + [("a", "footer")]
    result = remove_boilerplate_lines(make_df(spark, rows, SCHEMA))
    assert_same_rows(
        result.select("text", "n_dropped"), [(body, 1) for body in [*bodies, ""]]
    )


def test_processes_long_pages_without_python_udfs_or_text_shuffle(spark, capsys):
    boilerplate = "\n".join(f"line {n}" for n in range(40_000))
    bodies = [str(n) * len(boilerplate) for n in range(5)]
    result = remove_boilerplate_lines(
        make_df(spark, [("a", f"{boilerplate}\n{body}") for body in bodies], SCHEMA)
    )
    assert collect_rows(result, "text", "n_dropped") == [
        (body, 40_000) for body in bodies
    ]
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
