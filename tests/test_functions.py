"""Test column expressions on fixed cases and against Python implementations on random inputs.

The malformed pages, response bodies and records in this module are synthetic test data.
"""

import csv
import io
import random
import re
from datetime import date, datetime
from xml.etree import ElementTree

from pyspark.sql.functions import array, col, size, struct, transform

from offerloom.functions import (
    codes,
    csv_fields,
    markup,
    prices,
    response_xml,
    sellers,
    text,
    times,
)
from tests.builders import INFINITY, NAN, UPC_A, body, evaluate, item

NBSP = "\N{NO-BREAK SPACE}"


def assert_function_results(
    spark, function, cases: dict, value_type: str = "string"
) -> None:
    results = evaluate(spark, function(col("value")), cases, value_type)
    assert dict(zip(cases, results)) == cases


def test_extract_code_after_label(spark):
    cases = {
        f"x UPC:\n{UPC_A}          zz": UPC_A,
        f"UPC:\n{UPC_A}\n\nBrand X": "not a number",
        "UPC Does not apply": "not a number",
        "nope": "not in text",
        f"upc: {UPC_A}": "not in text",
        f"UPC guide UPC: {UPC_A}": "not a number",
        "CUPCAKE": "not a number",
        "UPC:": "not a number",
        "UPC:12 34": "not a number",
        "UPC:\t0123\r\v": "0123",
        f"UPC{NBSP}0123": "not a number",
        "UPC١٢٣": "not a number",
        "🔥é UPC1:2\n3": "123",
        "UPC" + "1" * 25: "1" * 20,
    }
    assert_function_results(
        spark, lambda value: codes.extract_code_after_label(value, "UPC"), cases
    )


def test_extract_first_labelled_code(spark):
    cases = {
        f"UPC guide UPC{UPC_A}Brand": UPC_A,
        f"cupc:{NBSP}\n:{UPC_A}": UPC_A,
        f"UPC {'1' * 15} UPC 12345678": "12345678",
        "UPC 1234567": None,
    }
    assert_function_results(
        spark, lambda value: codes.extract_first_labelled_code(value, "UPC"), cases
    )


def test_code_validation_and_normalization(spark):
    invalid_codes = [
        "1234567",
        "12345678\n",
        " 12345678",
        "not a number",
        "not in text",
        "no upc",
        None,
    ]
    assert_function_results(
        spark,
        codes.is_valid_code,
        {"00000000": True, **dict.fromkeys(invalid_codes, False)},
    )
    assert_function_results(
        spark,
        codes.product_code,
        {"0" + UPC_A: UPC_A[1:], "00000001": "1", "00000000": None},
    )


def test_code_validation_statuses(spark):
    cases = {
        **dict.fromkeys([UPC_A, UPC_A[1:], "0" + UPC_A, "96385074"], "ok"),
        " ": "sentinel",
        "": "not_digits",
        "1234567": "bad_length",
        "0" * 15: "bad_length",
        "0" * 12: "all_zeros",
        "012345678906": "bad_check_digit",
    }
    assert_function_results(spark, codes.code_verdict, cases)


def test_parse_amount_and_is_finite(spark):
    invalid_amounts = [
        "10d",
        "NaN",
        "Infinity",
        "1,249.00",
        "1_0",
        "0x10",
        "1e999",
        ".",
        "",
        f"1{NBSP}",
        None,
    ]
    valid_cases = {"10": 10.0, "\t+1.5\n": 1.5, "-.5": -0.5, "5.": 5.0, "125E-1": 12.5}
    assert_function_results(
        spark, prices.parse_amount, {**valid_cases, **dict.fromkeys(invalid_amounts)}
    )
    values = [0.0, -1e308, NAN, INFINITY, -INFINITY]
    assert (
        evaluate(spark, prices.is_finite("value"), values, "double")
        == [True] * 2 + [False] * 3
    )


def test_feedback_score_parsing(spark):
    invalid_cases = dict.fromkeys(["unfound", "+5", "5.0", " 5", "9" * 19, None])
    assert_function_results(
        spark, sellers.feedback_score, {"007": 7, "-3": -3, **invalid_cases}
    )


def test_words_split_on_ascii_whitespace_only(spark):
    title = f" Größe\tA{NBSP}b,\vgröße ΟΔΟΣ İ "
    assert_function_results(
        spark,
        text.words,
        {title: ["größe", f"a{NBSP}b,", "οδος", "İ".lower()], "": [], None: None},
    )
    assert_function_results(spark, text.plain_form, {"  A \n b a ": "a b a"})


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    invalid_timestamps = [
        "202402300000",
        "202403102400",
        "000001010000",
        "20240310023",
        "2024031002300",
    ]
    assert_function_results(
        spark,
        times.parse_minute_stamp,
        {"202403100230": dst_gap_time, **dict.fromkeys(invalid_timestamps)},
    )
    assert_function_results(
        spark,
        times.to_minute,
        {dst_gap_time.replace(second=59): dst_gap_time},
        "timestamp_ntz",
    )
    week_starts = {
        dst_gap_time: date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert_function_results(spark, times.week_start, week_starts, "timestamp_ntz")


def test_html_to_text(spark):
    cases = {
        b"<title>T</title>\n<p a='1'>a</p><BR/>b": "T\nab",
        b"a<SCRIPT>if(a<b){'</p>'}</script >b<style x>c</STYLE>d": "abd",
        b"<scripture>a</scripture><!-- <script> -->b<script><!--</script>c": "abc",
        b"1 < 2 <3 <\xc3\xa9 <?x?><": "1 < 2 <3 <é <",
        b"a<!-- open > b": "a",
        b"a<script>open": "a",
        b"a<p open": "a",
        b"U\xffP\xe2\x82C\xed\xa0\x80 \xef\xbf\xbd\x011": "UPC \N{REPLACEMENT CHARACTER}\x011",
        b"&amp;amp; &amp;#39; &#38;lt; &lt;b&gt; &a<i>mp;": "&amp; &#39; &lt; <b> &",
        b"&nbsp;&copy;&middot;&quot;&apos;": f"{NBSP}©·\"'",
        b"&#x2605;&#128230;&#X41;&#0000065;&#xFEFF;": "★📦AA\N{ZERO WIDTH NO-BREAK SPACE}",
        b"&#xD800; &#1114112; &#99999999999; &#65 &euro; &AMP; &#;": (
            "&#xD800; &#1114112; &#99999999999; &#65 &euro; &AMP; &#;"
        ),
        b"": "",
        b"<!--" + b"x" * 300_000 + b"-->" + b"<i>&amp;</i>" * 20_000: "&" * 20_000,
    }
    assert_function_results(spark, markup.html_to_text, cases, "binary")


def _reference_strip_html(html: str) -> str:
    """Strip HTML markup with a left-to-right scan."""
    lower_html, stripped, pos = html.lower(), "", 0

    def index_after(delimiter: str, start: int) -> int:
        return (
            lower_html.index(delimiter, start) + len(delimiter)
            if delimiter in lower_html[start:]
            else len(html)
        )

    def is_tag(name: str, start: int) -> bool:
        end = start + len(name)
        return (
            lower_html.startswith(name, start) and lower_html[end : end + 1] in " \n/>"
        )

    while pos < len(html):
        element = next(
            (name for name in ("script", "style") if is_tag(f"<{name}", pos)), None
        )
        if lower_html.startswith("<!--", pos):
            pos = index_after("-->", pos + 4)
        elif element:
            search_range = range(index_after(">", pos), len(html))
            pos = index_after(
                ">",
                next((n for n in search_range if is_tag(f"</{element}", n)), len(html)),
            )
        elif re.match("<[a-z/!?]", lower_html[pos:]):
            pos = index_after(">", pos)
        else:
            stripped, pos = stripped + html[pos], pos + 1
    return stripped


def test_markup_is_stripped_from_left_to_right(spark):
    rng = random.Random(18)
    fragments = [
        *"<<>> \n/!?aé1",
        "<!--",
        "-->",
        "<script",
        "</SCRIPT",
        "<Style>",
        "</style>",
        "<p>",
    ]
    pages = ("".join(rng.choices(fragments, k=14)) for _ in range(5000))
    assert_function_results(
        spark,
        markup.strip_markup,
        {page: _reference_strip_html(page) for page in pages},
    )


def test_lenient_decoding_matches_python(spark):
    rng = random.Random(1)
    fragments = [b"a", b"0", b"1", b"\x01", b"\xef\xbf\xbd"]
    fragments += [
        bytes([continuation_byte]) for continuation_byte in b"\x80\x90\xa0\xbd\xbf"
    ]
    fragments += [
        bytes([lead_byte]) for lead_byte in b"\xc0\xc3\xe0\xed\xef\xf0\xf4\xf5\xff"
    ]
    byte_strings = (b"".join(rng.choices(fragments, k=8)) for _ in range(5000))
    assert_function_results(
        spark,
        markup.decode_leniently,
        {b: b.decode("utf-8", "ignore") for b in byte_strings},
        "binary",
    )


def _parse_with_element_tree(document: str) -> tuple:
    def get_child_text(element, path: str):
        for name in path.lower().split("/"):
            element = next(
                (child for child in element if child.tag.lower() == name), []
            )
        return getattr(element, "text", None) or ""

    try:
        root = ElementTree.fromstring(document)
    except ElementTree.ParseError:
        return False, None, []
    total_match = re.fullmatch(
        r"\s*([0-9]{1,18})\s*",
        get_child_text(root, "paginationOutput/totalEntries"),
        re.A,
    )
    raw_items = (
        [get_child_text(child, path) for path in response_xml.ITEM_FIELDS.values()]
        for child in root
        if child.tag.lower() == "item"
    )
    items = [
        [value if value.strip(" \t\r\n") else None for value in row]
        for row in raw_items
    ]
    return True, total_match and int(total_match[1]), items


def test_parse_body_matches_element_tree(spark):
    rng = random.Random(2)
    fragments = [
        item(
            "U1",
            title=" A &amp; <![CDATA[</searchResponse><item>]]>&#233; ",
            seller=NBSP,
        ),
        item("u2", shipping_text="\n", seller="null").replace(
            "<title>", '<title lang="a>b">'
        ),
        item("u3").upper(),
        item("u4").replace("><", ">\n  <"),
        "<item/>",
        "<item>text<other><title>no</title></other><title>a<!-- c -->b</title></item>",
        f"<related>{item('u5')}</related>",
        "<!-- </searchResponse> -->",
        "<ack/> loose text",
    ]
    documents = ["", " ", "Bad gateway", "<a/>", "<html><hr></html>"]
    documents += ["<a>&nbsp;</a>", "<a>\x01</a>"]
    for _ in range(600):
        full_body = body(
            *rng.choices(fragments, k=rng.randrange(5)),
            total=rng.choice([7, " 8\n", "x", None]),
        )
        prolog = rng.choice(
            ["", "\n", '<?xml version="1.0"?>', "<!DOCTYPE a><!-- <a> -->"]
        )
        suffix = rng.choice(["", "", "", " \n<!-- end -->", "junk", full_body])
        documents += [
            prolog + full_body + suffix,
            full_body[: rng.randrange(len(full_body))],
        ]

    def to_field_array(element):
        return array(*(element[name] for name in response_xml.ITEM_FIELDS))

    parsed = response_xml.parse_body("value")
    result_col = struct(
        response_xml.is_well_formed(parsed),
        response_xml.total_entries(parsed),
        transform(response_xml.items(parsed), to_field_array),
    )
    for document, result in zip(documents, evaluate(spark, result_col, documents)):
        assert tuple(result) == _parse_with_element_tree(document), document
    total_only_col = response_xml.total_entries(
        response_xml.parse_body("value", with_items=False)
    )
    expected_totals = [_parse_with_element_tree(document)[1] for document in documents]
    assert evaluate(spark, total_only_col, documents) == expected_totals


def test_large_body_is_parsed_without_truncation(spark):
    n_items = size(response_xml.items(response_xml.parse_body("value")))
    assert evaluate(spark, n_items, [body(*[item("u")] * 5000)]) == [5000]


def test_csv_fields_round_trip(spark):
    rng = random.Random(3)
    cases = dict.fromkeys(['a"b', '"open', '"a"b,c', ' "a"', '"a""'])
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"\n\\é', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        cases[buffer.getvalue().removesuffix("\r\n")] = fields
    cases['"' + 'a""' * 50_000 + '"'] = ['a"' * 50_000]
    assert_function_results(
        spark,
        lambda value: transform(csv_fields.split_record(value), csv_fields.unquote),
        cases,
    )
